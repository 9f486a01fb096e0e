"""Compute the path from each device to its root.

A path lists the devices reached by following `upstream_device_id`, nearest first. It stops before
an id that is null, unknown, the starting id or already visited, so dangling references and cycles
in the export end the path without failing the job. `line` is the device's id followed by its path.

Cables rarely cross node boundaries, so devices are shuffled once by node, and each task traverses
the links within bounded-size chunks (pieces); a node too large for one task is split. Only paths
that cross chunk boundaries are then completed with joins. The node is only a partitioning hint:
its value does not affect the resulting paths.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.operators.keyed import can_broadcast, broadcast_if_small, row_size_sql
from plantwatch.operators.walk import walk_pieces
from plantwatch.storage.scratch import materialize, materialize_with_metrics

# Device columns required by `with_paths`.
LINK_COLUMNS = ("id", "upstream_device_id", "node_number")

ARROW_BATCHES_PER_PIECE = 100
HOPS_PER_PASS = 3


def with_feeder(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the first device of each row's path: `feeder_id`, `feeder_type`, `feeder_upstream`."""
    feeders = devices.selectExpr(
        "id AS feeder_id",
        "device_type AS feeder_type",
        "upstream_device_id AS feeder_upstream",
    )
    # Null-safe for the same reason as in `keyed.join_skewed`: one feeder may be a hot key.
    join_condition = "feeder_id <=> upstream_device_id AND NOT feeder_id <=> id"
    return rows.join(feeders, F.expr(join_condition), "left")


def with_two_upstream(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Like `with_feeder`, but also add the second device of the path as `second_id`."""
    join_condition = "second_id <=> feeder_upstream AND NOT second_id <=> id AND second_id <> feeder_id"
    device_ids = devices.selectExpr("id AS second_id")
    return with_feeder(rows, devices).join(device_ids, F.expr(join_condition), "left")


def with_paths(devices: DataFrame, carry: str | None = None) -> DataFrame:
    """Add each device's `path` and `line`, and the `stop_id` before which they end, if any.

    All columns are checkpointed, so select only the required ones first, and do any joins before
    this call to avoid shuffling the arrays. If `carry` names a column, the `carried` array holds
    its value for each device in `line`. This avoids exploding the paths and joining them back,
    where the root of a large tree would be a hot key.

    Ids must be unique. A row with a null id gets a path, but never appears in another path.
    """
    arrays = {"line": "id", "carried": carry} if carry else {"line": "id"}
    paths, chunk_count, unfinished_count = materialize_with_metrics(
        _traverse_by_node(devices, arrays),
        "count_if(opens_piece)",
        "count_if(unfinished)",
    )
    if chunk_count > 1 and unfinished_count:
        paths = _merge_partial_paths(paths, unfinished_count, list(arrays))
    return paths.selectExpr(
        *devices.columns, *arrays, "slice(line, 2, size(line)) AS path", "stop_id"
    )


def is_on_cycle() -> Column:
    """Return whether a device in the output of `with_paths` is part of a cycle."""
    return F.expr("stop_id <=> id")


def ends_in_loop() -> Column:
    """Return whether a device in the output of `with_paths` is on or downstream of a cycle."""
    return F.expr("coalesce(array_contains(line, stop_id), false)")


def _traverse_by_node(devices: DataFrame, arrays: dict[str, str]) -> DataFrame:
    # Used only for its schema; the NULL makes the array elements nullable.
    output_template = devices.selectExpr(
        "*",
        *[f"array({source}, NULL) AS {name}" for name, source in arrays.items()],
        "string(NULL) AS stop_id",
        "true AS unfinished",
        "true AS opens_piece",
    )
    by_node = devices.hint("rebalance", "node_number").sortWithinPartitions(
        "node_number"
    )
    traverse = partial(
        walk_pieces, arrays=arrays, batches_per_piece=ARROW_BATCHES_PER_PIECE
    )
    return by_node.mapInArrow(traverse, output_template.schema)


def _merge_partial_paths(
    paths: DataFrame, unfinished: int, arrays: list[str]
) -> DataFrame:
    """Extend unfinished paths with those of the boundary devices where they enter other chunks."""
    partial_paths = paths.filter("unfinished")
    boundary_ids = partial_paths.selectExpr("stop_id AS id").distinct()
    max_boundary_count = unfinished
    if not can_broadcast(max_boundary_count):
        boundary_ids, max_boundary_count = materialize_with_metrics(
            boundary_ids, "count(*)"
        )
    boundary_devices = paths.join(
        broadcast_if_small(boundary_ids, max_boundary_count), "id", "left_semi"
    )
    boundary_paths, size_in_ids = _resolve_boundary_paths(
        boundary_devices.select("id", *arrays, "stop_id", "unfinished"), arrays
    )
    if not size_in_ids:
        return paths
    next_hops = _prepare_next_hop_lookup(boundary_paths, size_in_ids)
    if can_broadcast(size_in_ids):
        return _truncate_cycles(_extend_paths(paths, next_hops, arrays), arrays)
    # This join shuffles, so exclude finished paths and materialize the result.
    completed = materialize(
        _truncate_cycles(_extend_paths(partial_paths, next_hops, arrays), arrays)
    )
    return paths.filter("NOT unfinished").union(completed)


def _resolve_boundary_paths(
    pending: DataFrame, arrays: list[str]
) -> tuple[DataFrame, int]:
    """Return the boundary devices' complete paths and their size in ids, including carried values.

    Uses pointer jumping: each pass joins every unfinished path several times to the paths from the
    previous pass, so the distance covered grows fourfold. Finished paths are not written again.
    """
    finished = []
    finished_size = 0
    size_sql = row_size_sql(arrays, at_least="size(line)")
    while True:
        materialized, pass_size, unfinished_size = materialize_with_metrics(
            pending, f"sum({size_sql})", f"sum(IF(unfinished, {size_sql}, 0))"
        )
        paths = reduce(DataFrame.union, finished, materialized)
        if not unfinished_size:
            return paths, finished_size + pass_size
        next_hops = _prepare_next_hop_lookup(paths, finished_size + pass_size)
        pending = materialized.filter("unfinished")
        for _ in range(HOPS_PER_PASS):
            pending = _extend_paths(pending, next_hops, arrays)
        pending = _truncate_cycles(pending, arrays)
        finished.append(materialized.filter("NOT unfinished"))
        finished_size += pass_size - unfinished_size


def _prepare_next_hop_lookup(paths: DataFrame, ids: int) -> DataFrame:
    return broadcast_if_small(
        paths.toDF(*[f"next_{name}" for name in paths.columns]), ids
    )


def _extend_paths(
    rows: DataFrame, next_hops: DataFrame, arrays: list[str]
) -> DataFrame:
    # Finished paths join on their own id to avoid skew on a single join key.
    joined = rows.join(
        next_hops, F.expr("next_id = IF(unfinished, stop_id, id)"), "left"
    )
    can_extend = "unfinished AND next_id IS NOT NULL"
    return _replace_columns(
        joined,
        rows.columns,
        **{
            name: f"IF({can_extend}, concat({name}, next_{name}), {name})"
            for name in arrays
        },
        stop_id=f"IF({can_extend}, next_stop_id, stop_id)",
        unfinished=f"{can_extend} AND next_unfinished",
    )


def _truncate_cycles(rows: DataFrame, arrays: list[str]) -> DataFrame:
    """Truncate each cyclic path before its first repeated id."""
    loop_end = "IF(array_contains(line, stop_id), size(array_distinct(line)), NULL) AS loop_end"
    return _replace_columns(
        rows.selectExpr("*", loop_end),
        rows.columns,
        **{name: f"coalesce(slice({name}, 1, loop_end), {name})" for name in arrays},
        stop_id="coalesce(get(line, loop_end), stop_id)",
        unfinished="unfinished AND loop_end IS NULL",
    )


def _replace_columns(
    rows: DataFrame, columns: list[str], **replacements: str
) -> DataFrame:
    return rows.selectExpr(
        *[f"{replacements.get(name, name)} AS {name}" for name in columns]
    )
