"""Tests for table upserts, retries and compaction, and for the scratch data location."""

from glob import glob
from os.path import basename
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import SparkRuntimeException

from plantwatch.concurrency import run_concurrently
from plantwatch.operators import keyed
from plantwatch.storage import commits, folders, tables
from plantwatch.storage.scratch import materialize_with_metrics, new_scratch_path
from plantwatch.storage.tables import KeyedTable, RevisableTable, Table
from tests.compare import to_sorted_rows
from tests.samples import make_df

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(spark, SCHEMA, values.items())


@pytest.fixture
def early_folds(monkeypatch):
    monkeypatch.setattr(tables, "FOLD_WIDTH", 2)


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), SCHEMA)
    assert not table.is_written()
    assert table.read().columns == ["key", "value"]
    assert to_sorted_rows(table.read()) == []


def test_upsert_is_last_write_wins_with_snapshot_isolation(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"])
    table.upsert(rows(a=9, b=2))
    snapshot_df = table.read()
    table.upsert(rows(a=None, c=3))
    assert to_sorted_rows(table.read()) == [("a", None), ("b", 2), ("c", 3)]
    assert to_sorted_rows(table.read(matching=rows(b=0).select("key"))) == [("b", 2)]
    assert to_sorted_rows(snapshot_df) == [("a", 9), ("b", 2)]


def test_order_column_takes_precedence_over_write_order(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"], order=["value"])
    table.upsert(rows(a=9).union(rows(a=4)))
    table.upsert(rows(a=1))
    assert to_sorted_rows(table.read()) == [("a", 9)]


def test_retried_batch_replaces_previous_attempt(spark, tmp_path, rows, early_folds):
    table = Table(spark, str(tmp_path), SCHEMA)
    for batch_id in "0112233":
        table.append(rows(a=int(batch_id)), batch_id)
    table.compact()
    table.append(rows(a=30), "3")
    assert to_sorted_rows(table.read()) == [("a", 0), ("a", 1), ("a", 2), ("a", 30)]
    assert to_sorted_rows(table.read(before="3")) == [("a", 0), ("a", 1), ("a", 2)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(a=1))
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "IF(id < 7, 1, raise_error('lost')) AS value"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert to_sorted_rows(table.read()) == [("a", 1)]


def test_compaction_skips_bulk_load_and_only_unused_folders_are_obsolete(
    spark, tmp_path, rows, early_folds
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"])
    bulk_load_files = table.upsert(rows(old=0, shared=0)).inputFiles()
    for batch_id in range(10):
        table.upsert(
            rows(shared=batch_id, **{f"own{batch_id}": batch_id}), str(batch_id)
        )
    per_batch_rows = [(f"own{n}", n) for n in range(10)]
    assert to_sorted_rows(table.read()) == [("old", 0), *per_batch_rows, ("shared", 9)]
    assert set(bulk_load_files) <= set(table.read().inputFiles())
    in_use = {Path(file).parent.name for file in table.read().inputFiles()}
    obsolete = {Path(folder).name for folder in table.obsolete_folders()}
    assert len(in_use) == 4
    assert obsolete == {folder.name for folder in tmp_path.glob("*/*")} - in_use


def test_filesystem_calls_per_write_stay_bounded_over_many_commits(
    spark, tmp_path, monkeypatch
):
    class StubTable(Table):
        def _rows(self, *_):
            return MagicMock()

        def _write(self, df, commit):
            (tmp_path / commit.folder).mkdir(parents=True)
            (tmp_path / commit.folder / "_SUCCESS").touch()

    table = StubTable(spark, str(tmp_path), SCHEMA)
    calls = []
    monkeypatch.setattr(
        folders, "exists", lambda _, path: calls.append(path) or Path(path).exists()
    )
    monkeypatch.setattr(
        folders, "names", lambda _, pattern: map(basename, sorted(glob(pattern))[::-1])
    )
    for batch_id in range(600):
        calls.clear()
        table.append(None, str(batch_id))
        assert len(calls) < 100
    assert [
        commit.span for commit in commits.list_active_commits(spark, table.location)[:3]
    ] == [1, 512, 64]


def test_concurrent_commit_is_not_listed_as_obsolete(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, str(tmp_path), SCHEMA)
    for batch_id in "012":
        table.append(rows(a=1), batch_id)
    all_commits = list(commits.history(spark, table.location))
    history_snapshots = iter([all_commits[2:], all_commits[1:], all_commits])
    for module in (tables, commits):
        monkeypatch.setattr(module, "history", lambda *_: iter(next(history_snapshots)))
    assert table.obsolete_folders() == []


@pytest.mark.parametrize("listed_keys", [1, 10])
def test_read_matching_returns_same_rows_with_in_list_and_range_filters(
    spark, tmp_path, monkeypatch, listed_keys
):
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", listed_keys)
    table = Table(spark, str(tmp_path), SCHEMA)
    expected = [(None, 1), ("a", None), ("c", 3)]
    table.append(make_df(spark, SCHEMA, [*expected, ("a", 3), ("b", 1), ("d", 3)]))
    assert (
        to_sorted_rows(table.read(matching=make_df(spark, SCHEMA, expected * 2)))
        == expected
    )


def test_revise_writes_only_changed_rows(spark, tmp_path, rows):
    table = RevisableTable(spark, str(tmp_path), SCHEMA, key=["key"])
    table.revise(None, rows(a=1, b=2, c=3), "0")
    table.revise(rows(a=1), rows(), "1")
    table.revise(rows(a=1), rows(a=1), "1")
    table.revise(rows(a=1, b=2, c=3), rows(a=1, b=5, d=4), "2")
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 5), ("d", 4)]
    assert table.rows.read().count() == 5
    assert to_sorted_rows(table.withdrawals.read().drop("revision")) == [
        ("b", 2),
        ("c", 3),
    ]


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df, total = materialize_with_metrics(spark.range(5), "sum(id)")
    assert (materialized_df.count(), total) == (5, 10)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
