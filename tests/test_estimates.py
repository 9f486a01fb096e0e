"""Tests comparing sketch-based estimates with exact counts."""

import numpy as np
import pytest

from plantwatch.plans import estimates, watch
from plantwatch.plans.inputs_sql import (
    MESSAGE_CTES,
    POLL_CTES,
    TRAVERSAL_CTES,
    statement,
)
from plantwatch.reports.estimates import MEASURES, PERCENTILES, estimate_distinct_modems
from plantwatch.sources.topics import FolderTopic
from plantwatch.streaming.watch import HeavyHitterJob
from tests.compare import to_sorted_rows, run_sql
from tests.samples import make_message, messages

MODEMS_PER_SCOPE_SQL = """
    SELECT ['node_day', 'node', '', 'all'][grouping(node, poll_day) + 1], node, poll_day,
        count(DISTINCT equip_addr), count(DISTINCT equip_addr) FILTER (snr < 32)
    FROM (SELECT *, poll_time::DATE AS poll_day FROM poll_readings)
    WHERE node IS NOT NULL AND poll_day IS NOT NULL GROUP BY ROLLUP (node, poll_day)
"""
ACCOUNTS_PER_DEVICE_SQL = """
    SELECT at_id, count(DISTINCT acct_nbr), count(DISTINCT acct_nbr) FILTER (snr < 32)
    FROM devices JOIN walk USING (id) JOIN poll_readings ON hse_id = house_id
    WHERE acct_nbr IS NOT NULL GROUP BY at_id
"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def assert_counts_near(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that keys match exactly and each row's two trailing counts are within tolerance."""
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    estimated, exact = (
        np.array([row[-2:] for row in rows]) for rows in (actual, expected)
    )
    error = abs(estimated - exact)
    assert (error <= np.maximum(0.05 * exact, 2)).mean() >= 0.95
    assert (error <= np.maximum(0.2 * exact, 4)).all()
    assert not estimated[exact == 0].any()


def test_distinct_modems_per_scope(spark, data_dir):
    expected = run_sql(data_dir, statement(MODEMS_PER_SCOPE_SQL, POLL_CTES))
    actual_df = estimates.node_distinct_modems_approx(spark, data_dir)
    assert_counts_near(to_sorted_rows(actual_df), to_sorted_rows(expected))


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    readings_df = spark.range(60_000).selectExpr(
        "string(id) AS equip_addr",
        "'N1' AS node",
        "timestamp_seconds(id % 2 * 86400) AS poll_time",
        "int(id % 3 = 0) AS mer_flag",
    )
    actual = to_sorted_rows(estimate_distinct_modems(readings_df))
    expected = [(60_000, 20_000)] * 2 + [(30_000, 10_000)] * 2
    assert_counts_near([row[-2:] for row in actual], expected)
    assert (
        to_sorted_rows(
            estimate_distinct_modems(readings_df.union(readings_df).repartition(3))
        )
        == actual
    )


def test_affected_accounts_per_device(spark, data_dir):
    expected = run_sql(
        data_dir, statement(ACCOUNTS_PER_DEVICE_SQL, POLL_CTES, TRAVERSAL_CTES)
    )
    assert_counts_near(
        to_sorted_rows(estimates.affected_accounts_approx(spark, data_dir)),
        to_sorted_rows(expected),
    )


def test_percentile_rank_error_is_at_most_one_percent(spark, data_dir):
    readings_df = run_sql(
        data_dir, statement("FROM poll_readings", POLL_CTES)
    ).to_pandas()
    readings_by_node = dict(list(readings_df.groupby(readings_df.node.fillna(""))))
    actual = to_sorted_rows(estimates.signal_quantiles_approx(spark, data_dir))
    assert len(actual) == len(readings_by_node) * len(MEASURES) * len(PERCENTILES)
    for node, measure, percentile, count, estimate in actual:
        values = readings_by_node[node or ""][measure].astype(float)
        assert count == len(values)
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (percentile + 1) / 100 * count + 1
        assert (values <= estimate).sum() >= (percentile - 1) / 100 * count - 1


def test_reports_all_heavy_hitters_and_no_infrequent_sources(spark, data_dir):
    readings_df = run_sql(
        data_dir, statement("FROM message_readings", MESSAGE_CTES)
    ).to_pandas()
    actual = to_sorted_rows(watch.chatty_sources_approx(spark, data_dir))
    error_bound = 0.0025 * len(readings_df)
    for kind, column in {"house": "hse_id", "modem": "equip_addr"}.items():
        exact = readings_df[column].value_counts()
        estimated = {
            source: count
            for source_kind, source, count in actual
            if source_kind == kind
        }
        assert set(exact.index[exact >= 2 * error_bound]) <= set(estimated)
        assert set(estimated) <= set(exact.index[exact >= error_bound])
        assert all(
            abs(count - exact[source]) <= error_bound
            for source, count in estimated.items()
        )


def test_detects_heavy_hitter_when_sources_exceed_sketch_capacity(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    rows = [
        make_message(n, 0, "loud" if n % 200 == 0 else f"M{n}", "")
        for n in range(20_000)
    ]
    for batch in (rows[:10_000], rows[10_000:]):
        topic.append(messages(spark, *batch))
        HeavyHitterJob(warehouse).catch_up(topic.read_stream(spark))
    expected = ("modem", "loud", pytest.approx(100, abs=0.0025 * len(rows)))
    assert to_sorted_rows(HeavyHitterJob(warehouse).result()) == [expected]
