"""Exact single-linkage clustering of geographic points, without all-pairs joins in dense areas.

Space is divided into cubic cells small enough that all points in a cell are linked. Two nearby
cells are linked if any point in one is within the radius of any point in the other. Their bounding
boxes can rule this out, and one representative point from each can confirm it. Only when both
checks are inconclusive is each box split into at most 64 parts, which are checked the same way.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.geo import chord_metres, to_ecef
from plantwatch.operators.components import connected_components
from plantwatch.operators.keyed import join_skewed, filter_by_keys
from plantwatch.storage.scratch import materialize, materialize_with_metrics

_AXES = "xyz"
_SPLITS_PER_AXIS = 4
_MAX_PARTS = _SPLITS_PER_AXIS**3
# Points within the radius of each other are at most this many cells apart on each axis.
_CELLS_IN_REACH = 2
_CELLS_PER_BLOCK = 2 * _CELLS_IN_REACH
_CELLS_PER_TILE = 256


def proximity_clusters(points: DataFrame, radius_metres: float) -> DataFrame:
    """Cluster points (`id`, `latitude`, `longitude`) connected by hops of at most `radius_metres`.

    Returns `id`, `cluster_id` (the smallest id in the cluster) and `cluster_size`.
    """
    if radius_metres <= 0:
        raise ValueError(f"the radius must be positive, not {radius_metres}")
    max_distance = chord_metres(radius_metres)
    cell_size = 0.999 * max_distance / math.sqrt(len(_AXES))
    cell_points = materialize(_assign_cells(points, cell_size))
    labels = connected_components(
        _find_linked_cells(cell_points, cell_size, max_distance)
    ).toDF("box", "label")
    labelled = join_skewed(cell_points, labels, ["box"], "left")
    labelled = labelled.selectExpr("id", "coalesce(label, box) AS label")
    clusters = labelled.groupBy("label").agg(
        F.expr("min(id) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return join_skewed(labelled, clusters, ["label"]).drop("label")


def _assign_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Add each point's cell id as `box`, prefixed by a coarse tile so nearby cells sort together."""
    ecef_points = points.withColumns(to_ecef()).select("id", *_AXES)
    cell = [F.floor(F.col(axis) / cell_size) for axis in _AXES]
    tile = [F.floor(index / _CELLS_PER_TILE) for index in cell]
    return ecef_points.withColumn("box", F.concat_ws(":", *tile, *cell))


def _find_linked_cells(
    points: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    """Return the cell pairs (`a`, `b`) whose closest points are within `max_distance`."""
    boxes = materialize(_compute_bounding_boxes(points, "box"))
    pairs = _pair_neighbouring_cells(boxes, cell_size)
    links = []
    while True:
        pairs, unresolved_count = materialize_with_metrics(
            _compare_boxes(pairs, max_distance), "count_if(NOT linked)"
        )
        links.append(pairs.filter("linked").select("a", "b").distinct())
        if not unresolved_count:
            return reduce(DataFrame.union, links)
        unresolved_pairs = join_skewed(
            pairs.filter("NOT linked"), links[-1], ["a", "b"], "left_anti"
        )
        boxes_to_split = unresolved_pairs.select(
            F.explode(F.array("a_box", "b_box")).alias("box")
        )
        points = materialize(
            _split_boxes(points, filter_by_keys(boxes, boxes_to_split))
        )
        boxes = materialize(_compute_bounding_boxes(points, "whole", "box"))
        pairs = unresolved_pairs.selectExpr(
            "a", "b", "a_box AS a_whole", "b_box AS b_whole"
        )
        pairs = pairs.join(_prefix_columns(boxes, "a"), "a_whole").join(
            _prefix_columns(boxes, "b"), "b_whole"
        )


def _compute_bounding_boxes(points: DataFrame, *keys: str) -> DataFrame:
    """Compute each box's point count, bounds and a representative point (`x`, `y`, `z`)."""
    bounds = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    boxes = points.groupBy(*keys).agg(
        F.expr("count(*) AS points"), F.expr("min(struct(x, y, z)) AS witness"), *bounds
    )
    return boxes.select("*", "witness.*").drop("witness")


def _prefix_columns(boxes: DataFrame, prefix: str) -> DataFrame:
    return boxes.toDF(*[f"{prefix}_{name}" for name in boxes.columns])


def _pair_neighbouring_cells(cells: DataFrame, cell_size: float) -> DataFrame:
    """Pair each cell with the cells in the eight blocks that overlap its neighbourhood."""
    left = _prefix_columns(cells, "a")
    right = _prefix_columns(cells, "b")
    for axis in _AXES:
        left_index, right_index = (
            F.floor(F.col(f"{prefix}_{axis}") / cell_size) for prefix in "ab"
        )
        bounds = [right_index - _CELLS_IN_REACH, right_index + _CELLS_IN_REACH]
        overlapping_blocks = F.array(
            *[F.floor(bound / _CELLS_PER_BLOCK) for bound in bounds]
        )
        left = left.withColumn(f"block_{axis}", F.floor(left_index / _CELLS_PER_BLOCK))
        right = right.withColumn(f"block_{axis}", F.explode(overlapping_blocks))
    pairs = left.join(right, [f"block_{axis}" for axis in _AXES]).filter(
        "a_box < b_box"
    )
    return pairs.selectExpr("*", "a_box AS a", "b_box AS b")


def _compare_boxes(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Drop box pairs more than `max_distance` apart, and mark confirmed pairs as `linked`."""
    box_distance_sq = " + ".join(
        f"pow(greatest(a_min_{axis} - b_max_{axis}, b_min_{axis} - a_max_{axis}, 0D), 2)"
        for axis in _AXES
    )
    point_distance_sq = " + ".join(f"pow(a_{axis} - b_{axis}, 2)" for axis in _AXES)
    linked = F.expr(point_distance_sq) <= max_distance**2
    candidates = pairs.filter(F.expr(box_distance_sq) <= max_distance**2)
    return candidates.select("a", "b", "a_box", "b_box", linked.alias("linked"))


def _split_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Reassign the points in `boxes` to sub-boxes, one per position if a box has few points."""
    buckets = [
        f"width_bucket({axis}, min_{axis}, max_{axis}, {_SPLITS_PER_AXIS})"
        for axis in _AXES
    ]
    sub_box = ", ".join(f"least({index}, {_SPLITS_PER_AXIS})" for index in buckets)
    new_box_id = f"IF(points <= {_MAX_PARTS}, concat_ws(':', x, y, z), concat_ws(':', box, {sub_box}))"
    points_with_bounds = join_skewed(
        points.select("box", *_AXES), boxes.drop("whole", *_AXES), ["box"]
    )
    return points_with_bounds.selectExpr("box AS whole", f"{new_box_id} AS box", *_AXES)
