"""Tests for token allocation against exhaustive search and document selection against targets."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from plantwatch.llm.mixing import Mixer
from plantwatch.llm.quotas import (
    STEPS_PER_EPOCH,
    allocate_capped_quotas,
    allocate_tokens,
)
from tests.compare import to_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df

SCHEMA = "doc_id long, text string, tokens long, tags array<string>"


def make_mixer(docs) -> Mixer:
    return Mixer(docs, F.col("tokens"), F.col("tags"))


def test_quota_above_cap_is_redistributed():
    weights = {"a": 5, "b": 2, None: 1, "unwanted": 0}
    caps = {"a": 10, "b": 50, None: 99}
    assert allocate_capped_quotas(100, weights, caps) == {
        "a": 10,
        "b": 50,
        None: 40,
        "unwanted": 0,
    }


@pytest.mark.parametrize("seed", range(12))
def test_allocation_maximizes_flow_with_minimal_repetition(seed):
    rng = random.Random(seed)
    capacity = STEPS_PER_EPOCH
    patterns = [("a",), ("a", "b"), ("b", "c")]
    rng.shuffle(patterns)
    quotas = {source: rng.randrange(12) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = max(outflow.values()) <= capacity and all(
            inflow[s] <= quotas[s] for s in quotas
        )
        return is_feasible, sum(amounts), -sum(amount**2 for amount in outflow.values())

    flows = allocate_tokens(dict.fromkeys(patterns, capacity), quotas, max_repeats=1)
    candidate_flows = product(
        *(range(min(capacity, quotas[source]) + 1) for _, source in arcs)
    )
    actual_flow = [flows[pattern][source] for pattern, source in arcs]
    assert score_flow(actual_flow) == max(map(score_flow, candidate_flows))


def test_overlapping_sources_meet_their_targets_with_whole_documents(spark):
    rng = random.Random(7)
    patterns = [
        ["web"],
        ["web"],
        ["web", "news"],
        ["news", "web"],
        ["news", None],
        [],
        None,
    ]
    rows = [
        (doc_id, None, rng.choice([None, 0, 5, 9, 20]), rng.choice(patterns))
        for doc_id in range(900)
    ]
    mixer = make_mixer(make_df(spark, SCHEMA, rows))
    targets = {"web": 1500, "news": 3000, None: 700}
    selection = to_sorted_rows(mixer.select(targets, max_repeats=2).drop("sources"))
    tokens_by_source = Counter()
    for _, size, assigned_sources, copies in selection:
        assert copies == len(assigned_sources) <= (2 if size else 0)
        for source in assigned_sources:
            tokens_by_source[source] += size
    assert len(selection) == len(rows)
    assert tokens_by_source == pytest.approx(targets, abs=2 * 20)
    assert all(
        copies < 2 for doc_id, *_, copies in selection if rows[doc_id][3] == ["web"]
    )

    reordered_mixer = make_mixer(make_df(spark, SCHEMA, rows[::-1]).repartition(3))
    assert (
        to_sorted_rows(reordered_mixer.select(targets, 2).drop("sources")) == selection
    )
    assert to_sorted_rows(mixer.select(targets, 2, seed=1).drop("sources")) != selection


def test_mix_upsamples_whole_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "x", 4, ["a"]),
        (1, "x", 4, ["a"]),
        (1, "y", 4, ["b"]),
        (None, None, 4, ["c"]),
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "copies", "size", "content", "row"
    )
    mixed = make_mixer(docs).mix({"a": 99, "b": 0, "c": 4}, max_repeats=2)
    assert mixed.columns == docs.columns
    assert to_sorted_rows(mixed.select("doc_id", "text")) == [
        (None, None),
        *[(1, "x")] * 4,
    ]


def test_empty_input_returns_empty_mix(spark):
    mixer = make_mixer(make_df(spark, SCHEMA, []))
    assert mixer.mix(mixer.targets({"web": 1}, 1.5, 2), 2).collect() == []
