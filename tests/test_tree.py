"""Test paths and votes against plain recursion, lowering limits to exercise the large-data code."""

from random import Random

import pytest

from plantwatch.operators import keyed, paths
from plantwatch.operators.votes import propagate_votes
from plantwatch.plans import topology, topology_sql
from tests.compare import to_sorted_rows, assert_results_equal, run_sql
from tests.samples import make_df


@pytest.fixture(params=["one piece", "many pieces", "many pieces, no broadcast"])
def session(request, spark, monkeypatch):
    session = spark.newSession()
    if "many" in request.param:
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        monkeypatch.setattr(paths, "ARROW_BATCHES_PER_PIECE", 2)
    if "no broadcast" in request.param:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(keyed, "MAX_BROADCAST_IDS", 0)
    return session


def walk_upstream(parents: dict, start_id: str) -> tuple[list[str], str | None]:
    path = [start_id]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]]


def test_paths_stop_at_missing_parents_and_cycles_at_any_depth(session):
    rng = Random(5)
    parents = {"own": "own", "cut": "missing", "top": None}
    parents |= {f"ring{n}": f"ring{(n + 1) % 23}" for n in range(23)}
    parents |= {f"line{n}": f"line{n - 1}" for n in range(170)}
    for n in range(120):
        parents[str(n)] = rng.choice(list(parents))
    rows = [
        (name, parent, str(rng.randrange(9)), len(name))
        for name, parent in parents.items()
    ]
    schema = "id string, upstream_device_id string, node_number string, letters int"

    paths_df = paths.with_paths(make_df(session, schema, rows), carry="letters")

    expected = []
    for name in sorted(parents):
        path, stop_id = walk_upstream(parents, name)
        expected.append(
            (
                name,
                path[1:],
                [*map(len, path)],
                stop_id,
                stop_id == name,
                stop_id in path,
            )
        )
    actual_df = paths_df.select(
        "id", "path", "carried", "stop_id", paths.is_on_cycle(), paths.ends_in_loop()
    )
    assert to_sorted_rows(actual_df) == expected


def test_household_map_is_independent_of_chunking(session, data_dirs):
    actual_df = topology.household_topology_map(session, data_dirs["awkward"])
    assert_results_equal(
        actual_df, run_sql(data_dirs["awkward"], topology_sql.HOUSEHOLD_MAP)
    )


@pytest.mark.parametrize("max_subtree", [1000, 12])
def test_votes_propagate_through_large_and_small_subtrees(spark, max_subtree):
    rng = Random(8)
    parents = {"big": None, "small": None, "twig": "small"}
    for n in range(300):
        parents[str(n)] = rng.choice(["big", *map(str, range(n))])
    direct_votes = {name: rng.choice([(0, 0), (1, 0), (1, 1)]) for name in parents}

    def count_votes(name):
        child_counts = [
            count_votes(child) for child, parent in parents.items() if parent == name
        ]
        child_votes = [
            2 * red_voters >= voters for voters, red_voters in child_counts if voters
        ]
        return direct_votes[name][0] + len(child_votes), direct_votes[name][1] + sum(
            child_votes
        )

    rows = [
        (name, walk_upstream(parents, name)[0], *direct_votes[name]) for name in parents
    ]
    forest_df = make_df(
        spark, "id string, line array<string>, voters bigint, red_voters bigint", rows
    )
    expected = [
        (name, *count_votes(name)) for name in sorted(parents) if count_votes(name)[0]
    ]
    assert to_sorted_rows(propagate_votes(forest_df, max_subtree)) == expected
