"""Connected components of a graph, computed by recursive partition-local contraction."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.operators.keyed import join_skewed
from plantwatch.storage.scratch import materialize, materialize_with_metrics

ARROW_BATCHES_PER_PIECE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` (`a`, `b`; no self-loops) with its component's min as `label`.

    Edges are sorted to co-locate similar node IDs, and each task contracts them in chunks of
    bounded size. A node with different labels in different chunks adds edges between those labels;
    these edges form a much smaller graph, which is solved recursively. Giving nearby nodes similar
    IDs keeps the number of passes at two or three for chains of any length.
    """
    local_labels = materialize(
        _contract_partitions(edges.select("a", "b").orderBy("a", "b"))
    )
    min_labels = local_labels.groupBy("node").agg(F.expr("min(label) AS a"))
    conflicts = (
        join_skewed(local_labels, min_labels, ["node"])
        .where("a <> label")
        .selectExpr("a", "label AS b")
    )
    conflicts, conflict_count = materialize_with_metrics(
        conflicts.distinct(), "count(*)"
    )
    if not conflict_count:
        return min_labels.toDF("node", "label")
    relabelled = join_skewed(
        min_labels, connected_components(conflicts).toDF("a", "label"), ["a"], "left"
    )
    return relabelled.selectExpr("node", "coalesce(label, a) AS label")


def _contract_partitions(edges: DataFrame) -> DataFrame:
    def label_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for chunk in map(pd.concat, batched(batches, ARROW_BATCHES_PER_PIECE)):
            codes, node_ids = pd.factorize(
                pd.concat([chunk["a"], chunk["b"]]), sort=True
            )
            a, b = np.split(codes, 2)
            labels = np.arange(len(node_ids))
            while (a != b).any():
                np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
                while (labels != labels[labels]).any():
                    labels = labels[labels]
                a, b = labels[a], labels[b]
            yield pd.DataFrame({"node": node_ids, "label": node_ids[labels]})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInPandas(
        label_local_components, f"node {node_type}, label {node_type}"
    )
