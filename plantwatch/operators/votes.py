"""Bottom-up majority voting over the device tree.

A device's vote depends on the votes of its children, so this is not a plain sum, and iterating by
level would take one Spark job for each of up to hundreds of levels. Instead, every subtree within a
size limit is evaluated in a single task. The devices whose subtrees exceed the limit form the
trunk, which is orders of magnitude smaller and is processed recursively in the next pass.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.rules import RED_RATIO_THRESHOLD, is_mostly_red
from plantwatch.operators.keyed import join_skewed, broadcast_if_small, materialize_keys
from plantwatch.storage.scratch import materialize, materialize_with_metrics

MAX_SUBTREE_SIZE = 100_000
DEVICES_PER_BUCKET = 20_000


def propagate_votes(
    forest: DataFrame, max_subtree_size: int = MAX_SUBTREE_SIZE
) -> DataFrame:
    """Count `voters` and `red_voters` for every device with at least one voter.

    `forest` has one row per device: `id`; `line`, the cycle-free path of the device followed by its
    ancestors; and the device's own `voters` and `red_voters`. Each child with voters adds one voter
    to its parent, counted as red if at least half of the child's voters are red. `forest` is read
    several times and should be materialized.
    """
    devices = forest.selectExpr(
        "*",
        "get(line, 1) AS parent",
        "size(line) AS depth",
        "element_at(line, -1) AS root",
    )
    tree_sizes, device_count, large_tree_count = materialize_with_metrics(
        devices.groupBy("root").count(),
        "sum(count)",
        f"count_if(count > {max_subtree_size:d})",
    )
    whole_trees = devices.withColumn("subtree", F.xxhash64("root"))
    if not large_tree_count:
        return _compute_subtree_votes(whole_trees, device_count).drop("parent")

    large_roots = tree_sizes.where(F.col("count") > max_subtree_size).select("root")
    large_roots = broadcast_if_small(large_roots, large_tree_count)
    small_trees = join_skewed(whole_trees, large_roots, ["root"], "left_anti")
    trunk, subtrees = _split_trunk_and_subtrees(
        join_skewed(devices, large_roots, ["root"], "left_semi"), max_subtree_size
    )
    subtree_votes = materialize(
        _compute_subtree_votes(
            small_trees.drop("line").unionByName(subtrees), device_count
        )
    )
    remaining_forest = materialize(_add_child_votes(subtree_votes, trunk))
    return subtree_votes.drop("parent").union(
        propagate_votes(remaining_forest, max_subtree_size)
    )


def _split_trunk_and_subtrees(
    devices: DataFrame, max_subtree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the trunk devices, and the remaining devices labelled with their `subtree` id."""
    ancestors = devices.selectExpr("id AS member", "posexplode(line) AS (hops, id)")
    oversized_ids = (
        ancestors.groupBy("id")
        .count()
        .where(F.col("count") > max_subtree_size)
        .select("id")
    )
    trunk_ids = materialize_keys(oversized_ids)
    subtree_ids = (
        join_skewed(ancestors, trunk_ids, ["id"], "left_anti")
        .groupBy(F.expr("member AS id"))
        .agg(F.expr("max_by(xxhash64(id), hops) AS subtree"))
    )
    return devices.join(trunk_ids, "id", "left_semi"), devices.drop("line").join(
        subtree_ids, "id"
    )


def _add_child_votes(subtree_votes: DataFrame, trunk: DataFrame) -> DataFrame:
    """Add the votes of already evaluated children to their parents in the trunk."""
    child_votes = subtree_votes.groupBy(F.expr("parent AS id")).agg(
        F.count("*").alias("children"),
        F.count_if(is_mostly_red("red_voters", "voters")).alias("red"),
    )
    return trunk.join(child_votes, "id", "left").selectExpr(
        "id",
        "line",
        "voters + coalesce(children, 0) AS voters",
        "red_voters + coalesce(red, 0) AS red_voters",
    )


def _compute_subtree_votes(subtrees: DataFrame, device_count: int) -> DataFrame:
    """Compute the votes within each subtree, grouping small subtrees into hash buckets."""

    def count_votes(bucket_pdf: pd.DataFrame) -> pd.DataFrame:
        parent_idx = pd.Index(bucket_pdf["id"]).get_indexer(bucket_pdf["parent"])
        voters = bucket_pdf["voters"].to_numpy(copy=True)
        red_voters = bucket_pdf["red_voters"].to_numpy(copy=True)
        for _, level_idx in sorted(
            bucket_pdf.groupby("depth").indices.items(), reverse=True
        ):
            voting_idx = level_idx[
                (voters[level_idx] > 0) & (parent_idx[level_idx] >= 0)
            ]
            np.add.at(
                red_voters,
                parent_idx[voting_idx],
                red_voters[voting_idx] >= voters[voting_idx] * RED_RATIO_THRESHOLD,
            )
            np.add.at(voters, parent_idx[voting_idx], 1)
        return bucket_pdf[["id", "parent"]].assign(
            voters=voters, red_voters=red_voters
        )[voters > 0]

    num_buckets = device_count // DEVICES_PER_BUCKET + 1
    bucketed = subtrees.selectExpr(
        f"pmod(subtree, {num_buckets}) AS bundle",
        "id",
        "parent",
        "depth",
        "voters",
        "red_voters",
    )
    schema = "id string, parent string, voters bigint, red_voters bigint"
    return bucketed.groupBy("bundle").applyInPandas(count_votes, schema)
