"""Tests for strict batch validation with duplicate, malformed and late messages. All data is synthetic."""

import random

import pytest

from plantwatch.streaming.slots import BatchValidationJob
from tests.compare import to_sorted_rows
from tests.costs import collect_stage_metrics
from tests.samples import make_message, messages


def run(spark, job: BatchValidationJob, *rows: tuple) -> None:
    job.process(messages(spark, *rows), "any")
    job.close_all_slots()


def collect_job_results(job: BatchValidationJob) -> tuple[list, list, list]:
    """Return per-batch statistics in time order, the accepted offsets and the rejected offsets."""
    batch_stats = [row[1:4] for row in to_sorted_rows(job.result())]
    accepted, rejected = (
        to_sorted_rows(t.read().select("msg_offset"))
        for t in (job.readings, job.held_back)
    )
    return (
        batch_stats,
        [offset for (offset,) in accepted],
        [offset for (offset,) in rejected],
    )


def test_shuffles_lines_only_for_slots_with_duplicates(spark, warehouse):
    rng = random.Random(1)
    job = BatchValidationJob(warehouse)
    rows = [make_message(n, n, serl_nbr=rng.randbytes(1_000).hex()) for n in range(400)]
    metrics = collect_stage_metrics(
        spark, lambda: run(spark, job, *rows, rows[15], make_message(400, 5, snr="?"))
    )
    batch_stats, accepted, rejected = collect_job_results(job)
    assert batch_stats == [(11, 1, 400), *[(10, 0, None)] * 39]
    assert (accepted, rejected) == (list(range(10, 400)), [*range(10), 400])
    assert metrics.shuffled_bytes < sum(len(line) for *_, line in rows) / 4


def test_validates_large_slot_without_shuffling_a_row_per_message(spark, warehouse):
    job = BatchValidationJob(warehouse)
    rows = [make_message(offset, 0) for offset in range(20_000)]
    metrics = collect_stage_metrics(spark, lambda: run(spark, job, *rows))
    assert collect_job_results(job) == (
        [(len(rows), 0, None)],
        list(range(len(rows))),
        [],
    )
    assert metrics.shuffled_bytes < 3 * len(rows)


@pytest.mark.parametrize("copied", [-(2**63), 0, 4096])
def test_detects_duplicate_among_extreme_and_unordered_offsets(
    spark, warehouse, copied
):
    job = BatchValidationJob(warehouse)
    offsets = [4096, -1, 2**63 - 1, 0, -4096, 4095, -(2**63), 2**40]
    invalid_rows = [
        make_message(offset, 10, snr="?") for offset in (9000, -9000, None, 5)
    ]
    run(
        spark,
        job,
        *[make_message(offset, 0) for offset in offsets],
        *invalid_rows,
        make_message(copied, 0),
    )
    batch_stats, accepted, rejected = collect_job_results(job)
    assert batch_stats == [(8, 0, None), (4, 4, -9000)]
    assert (sorted(accepted), set(rejected)) == (
        sorted(offsets),
        {9000, -9000, None, 5},
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_counts_duplicates_once_and_distinct_messages_with_same_offset_separately(
    spark, warehouse, monkeypatch, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr("plantwatch.operators.keyed.MAX_BROADCAST_IDS", 0)
    job = BatchValidationJob(warehouse)
    duplicates = [make_message(1, 0)] * 3
    same_offset = [
        make_message(2, 10),
        make_message(2, 10, "M2"),
        make_message(2, 11),
        make_message(2, 20),
    ]
    missing_lines = [(3, make_message(3, 30)[1], None)] * 2 + [
        (4, make_message(4, 30)[1], ""),
        make_message(5, 31),
    ]
    null_offsets = [
        make_message(None, 40),
        make_message(None, 40),
        make_message(None, 40, snr="?"),
    ]
    null_timestamp = (0, None, make_message(0, 0)[2])
    run(
        spark,
        job,
        *duplicates,
        *same_offset,
        *missing_lines,
        *null_offsets,
        null_timestamp,
        make_message(6, 50),
    )
    assert collect_job_results(job) == (
        [
            (1, 0, None),
            (3, 0, None),
            (1, 0, None),
            (3, 2, 3),
            (2, 1, None),
            (1, 0, None),
        ],
        [1, 2, 2, 2, 2, 6],
        [None, None, 3, 4, 5],
    )


def test_late_duplicate_is_ignored_and_late_invalid_line_fails_its_batch(
    spark, warehouse
):
    job = BatchValidationJob(warehouse)
    run(spark, job)
    assert collect_job_results(job) == ([], [], [])
    run(
        spark,
        job,
        make_message(1, 0),
        make_message(2, 10),
        make_message(3, 20, snr="?"),
    )
    run(
        spark,
        job,
        make_message(1, 0),
        make_message(3, 20, snr="?"),
        make_message(4, 11, snr="?"),
    )
    assert collect_job_results(job) == (
        [(1, 0, None), (2, 1, 4), (1, 1, 3)],
        [1],
        [2, 3, 4],
    )
