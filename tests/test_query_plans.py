"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from plantwatch.jobs.replay import replay_export
from plantwatch.operators import keyed
from plantwatch.operators.keyed import (
    join_skewed,
    materialize_keys,
    build_key_filter,
    filter_by_keys,
    get_top_n_per_key,
)
from plantwatch.plans import health
from plantwatch.plans.inputs import Inputs
from plantwatch.reports.dashboard import get_ancestors, answer_request, get_descendants
from plantwatch.storage.warehouse import Warehouse
from tests.compare import to_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, data_dirs):
    return Inputs(spark, data_dirs["awkward"])


def test_rollup_prunes_columns_and_avoids_python_udfs(data, plan_of):
    plan = plan_of(health.upstream_health(data.spark, data.data_dir))
    assert not re.search("serl_nbr|poll_time|model_name|latitude", plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_each_line_is_split_only_once(data, plan_of):
    assert plan_of(data.message_readings().filter("mer_flag = 1")).count("split(") == 1


def test_keys_are_deduplicated_before_shuffle(data, plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(data.devices()))
    assert "partial_max_by" in plan_of(data.house_modems())


def test_single_device_queries_push_down_filters(data, plan_of):
    lookup_df = data.flagged_warehouse().lookup.read()
    pushed_filters = re.findall(
        "PushedFilters: .*", plan_of(answer_request(lookup_df, "root"))
    )
    assert pushed_filters and all(
        re.search(r"Equal(To|NullSafe)\(id,root\)", scan) for scan in pushed_filters
    )
    pushed_filters = re.findall(
        "PushedFilters: .*", plan_of(get_ancestors(lookup_df, "line0"))
    )
    assert pushed_filters and all(
        "In(id, [line0,root])" in scan for scan in pushed_filters
    )
    assert "hashpartitioning" not in plan_of(get_descendants(lookup_df, "root"))


def test_replay_returns_all_red_devices_with_one_scan_per_table(
    data, plan_of, tmp_path
):
    red_df = replay_export(
        data.table("modem_polls"), data.table("topology_rows"), str(tmp_path)
    )
    lookup_df = Warehouse(data.spark, str(tmp_path / "warehouse")).lookup.read()
    assert (
        to_sorted_rows(red_df)
        == to_sorted_rows(lookup_df.filter("mer_flag = 1").select(red_df.columns))
        != []
    )
    assert len(re.findall(r"\(\d+\) Scan parquet", plan_of(red_df))) == 2


def test_small_batch_does_not_shuffle_large_state(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    links_df = session.range(10_000).selectExpr("id AS hse_id", "id DIV 4 AS device_id")
    affected_df = links_df.transform(build_key_filter(session.range(2).toDF("hse_id")))
    siblings_df = filter_by_keys(
        links_df, materialize_keys(affected_df.select("device_id"))
    )
    assert siblings_df.count() == 4
    for df in (siblings_df, links_df.transform(build_key_filter(siblings_df))):
        assert "SortMergeJoin" not in plan_of(df)


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_small_key_set_is_not_broadcast_when_keys_are_long(
    spark, plan_of, monkeypatch, length, is_broadcast
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_IDS", 100)
    df = spark.range(5).selectExpr("id", f"repeat(string(id), {length}) AS note")
    for result_df in (
        filter_by_keys(df, materialize_keys(df)),
        df.transform(build_key_filter(df)),
    ):
        assert ("BroadcastHashJoin" in plan_of(result_df)) == is_broadcast
        assert result_df.count() == 5


def test_top_n_salts_hot_key_when_limit_exceeds_map_side_threshold(spark, plan_of):
    df = spark.range(30_000).selectExpr("IF(id % 100 > 0, NULL, 1) AS key", "id")
    top_df = get_top_n_per_key(df, ["key"], ["id"], 1500)
    assert re.search(r"hashpartitioning\(key#\d+, _w\d+#", plan_of(top_df))
    hot_rows = [(None, n) for n in range(30_000) if n % 100][:1500]
    cold_rows = [(1, n) for n in range(0, 30_000, 100)]
    expected = {
        (*row, rank)
        for key_rows in (hot_rows, cold_rows)
        for rank, row in enumerate(key_rows, 1)
    }
    assert set(map(tuple, top_df.collect())) == expected


def test_skew_join_splits_hot_key_despite_downstream_aggregation(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 50_000, 1, 8).selectExpr("IF(id % 9 > 0, 0, id) AS key", "id")
    counts_df = df.groupBy("key").count()
    result_df = join_skewed(df, counts_df, ["key"]).groupBy("key").max("id", "count")
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
