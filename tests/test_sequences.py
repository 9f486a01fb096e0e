"""Tests for the per-key operators that must stay distributed under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plantwatch.operators import sequences
from plantwatch.operators.keyed import (
    join_skewed,
    get_latest_per_key,
    get_top_n_per_key,
)
from plantwatch.operators.sequences import (
    First,
    Lead,
    Lag,
    RunningSum,
    with_window_measures,
)
from plantwatch.plans import counters, counters_sql, modems, modems_sql
from tests.compare import to_sorted_rows, assert_results_equal, run_sql
from tests.samples import make_df


@pytest.fixture
def short_pieces(monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_PIECE", 16)


@pytest.mark.parametrize("order", [["id"], ["tick", "id"]])
def test_chunked_window_measures_match_single_window_per_key(
    spark, short_pieces, order
):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 200) END AS key",
        "pmod(hash(id), 50) AS tick",
        "pmod(hash(id, 1), 9) AS value",
    )
    measures = {
        "total": RunningSum("value"),
        "before": Lag("value"),
        "after": Lead("value"),
        "opening": First("value"),
    }
    key_window = Window.partitionBy("key").orderBy(*order)
    window_columns = [
        function("value").over(key_window)
        for function in (F.sum, F.lag, F.lead, F.first)
    ]
    expected_df = df.withColumns(dict(zip(measures, window_columns, strict=True)))
    assert_results_equal(
        with_window_measures(df, ["key"], order, measures), expected_df
    )


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (modems.modem_moves, modems_sql.HOUSE_ASSIGNMENT_HISTORY),
        (modems.modem_red_episodes, modems_sql.RED_EPISODES),
        (counters.house_state_changes, counters_sql.COUNTER_CHANGES),
    ],
    ids=["stays", "episodes", "counters"],
)
def test_history_queries_are_independent_of_chunk_boundaries(
    spark, data_dirs, short_pieces, query, definition
):
    assert_results_equal(
        query(spark, data_dirs["awkward"]), run_sql(data_dirs["awkward"], definition)
    )


@pytest.mark.parametrize(("kind", "value"), [("int", 5), ("string", "five")])
def test_latest_per_key_returns_entire_row_including_nulls(spark, kind, value):
    rows = [
        ("a", 1, value),
        ("a", 2, None),
        ("a", 2, None),
        (None, 3, None),
        (None, 4, value),
    ]
    latest_df = get_latest_per_key(
        make_df(spark, f"key string, seq int, value {kind}", rows), ["key"], ["seq"]
    )
    assert to_sorted_rows(latest_df) == [(None, 4, value), ("a", 2, None)]


def test_join_skewed_is_null_safe(spark):
    df = make_df(spark, "key string, n int", [(None, 1), ("", 2), ("a", 3)])
    labels_df = make_df(
        spark, "key string, label string", [(None, "none"), ("a", "letter")]
    )
    expected = [(None, 1, "none"), ("", 2, None), ("a", 3, "letter")]
    assert to_sorted_rows(join_skewed(df, labels_df, ["key"], "left")) == expected


def test_top_n_rejects_limit_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        get_top_n_per_key(spark.range(1), ["id"], ["id"], 0)
