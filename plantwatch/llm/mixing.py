"""Mix sources to target weights, where one document may belong to several sources.

Documents with the same sources form a membership pattern. A min-cost flow determines how many
tokens each pattern contributes to each source while minimizing repetition. Documents are then
sampled from each pattern in a seeded order.
"""

from collections import Counter
from collections.abc import Mapping
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantwatch.llm.quotas import Source, allocate_capped_quotas, allocate_tokens
from plantwatch.operators.keyed import join_skewed, broadcast_if_small
from plantwatch.storage.scratch import materialize, materialize_with_metrics

MAX_PATTERNS = 100_000

_PLAN_SCHEMA = """sources array<string>, pattern int, total long, buckets long,
    stretches array<struct<source: string, start: long, stop: long>>"""


class Mixer:
    """Builds source mixes from corpus sizes and memberships that are computed once and reused.

    `size` is a document's token count, and `sources` is the array of its source names. A null or
    negative size is treated as 0, a null array as empty, and a null name as a regular source. More
    than `MAX_PATTERNS` distinct source sets raise a ValueError, which bounds the size of the flow
    network and the broadcast plan.
    """

    def __init__(self, docs: DataFrame, size: Column, sources: Column):
        source_names = F.coalesce(sources.cast("array<string>"), F.array())
        # The content hash distinguishes rows with duplicate or null ids.
        self._content = F.xxhash64(F.col("text").cast("string"), source_names).alias(
            "content"
        )
        self._rows = docs
        self._docs = materialize(
            docs.select(
                "doc_id",
                self._content,
                F.greatest(size.cast("long"), F.lit(0)).alias("size"),
                F.array_sort(F.array_distinct(source_names)).alias("sources"),
            )
        )
        totals_df = self._docs.groupBy("sources").agg(F.sum("size"), F.count("*"))
        patterns = totals_df.orderBy("sources").take(MAX_PATTERNS + 1)
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(
                f"the documents have more than {MAX_PATTERNS} sets of sources"
            )
        self._sizes = {
            tuple(source_names): num_tokens for source_names, num_tokens, _ in patterns
        }
        self._documents = {
            tuple(source_names): num_docs for source_names, _, num_docs in patterns
        }

    def source_sizes(self) -> dict[Source, int]:
        """Return the token count per source, sorted by name in code point order, null last."""
        sizes = Counter()
        for pattern, size in self._sizes.items():
            sizes.update(dict.fromkeys(pattern, size))
        return dict(sorted(sizes.items(), key=lambda item: (item[0] is None, item[0])))

    def targets(
        self, weights: Mapping[Source, float], epochs: float, max_repeats: int
    ) -> dict[Source, float]:
        """Allocate a token budget of `epochs` times the corpus size across sources by weight.

        Each source is capped at `max_repeats` times its own size.
        """
        caps = {
            source: max_repeats * size for source, size in self.source_sizes().items()
        }
        return allocate_capped_quotas(epochs * sum(self._sizes.values()), weights, caps)

    def select(
        self, targets: Mapping[Source, float], max_repeats: int, seed: int = 0
    ) -> DataFrame:
        """Return `doc_id`, `size`, `sources`, `taken_for` and `copies` for each input row.

        `taken_for` lists the source that each copy counts towards. A pattern's documents are laid
        out in seeded order, and its sources are assigned consecutive token ranges, wrapping around
        as often as needed. A document is selected each time a range covers its midpoint, so
        documents are never split and each range is off by less than one document.

        Documents of size 0 or without a requested source are never selected. Duplicate rows are
        treated as separate documents, null ids are preserved, and other columns are ignored.
        """
        return self._select(targets, max_repeats, seed).drop("content")

    def mix(
        self, targets: Mapping[Source, float], max_repeats: int, seed: int = 0
    ) -> DataFrame:
        """Return the input rows with all columns, each repeated by its `copies` from `select`.

        Rows with the same `doc_id`, `text` and sources all use their rounded average copy count.
        """
        join_keys = ["doc_id", "content"]
        selected = self._select(targets, max_repeats, seed).groupBy(*join_keys)
        selected = selected.agg(F.expr("int(round(avg(copies))) AS copies")).where(
            "copies > 0"
        )
        selected = broadcast_if_small(
            *materialize_with_metrics(selected, "3 * count(*)")
        )
        keyed_df = self._rows.select(
            "doc_id", self._content, F.struct("*").alias("row")
        )
        repeated_df = join_skewed(keyed_df, selected, join_keys).selectExpr(
            "row", "explode(sequence(1, copies))"
        )
        return repeated_df.select("row.*")

    def _select(
        self, targets: Mapping[Source, float], max_repeats: int, seed: int
    ) -> DataFrame:
        offsets_df = _with_token_offset(
            self._docs.join(self._plan(targets, max_repeats), "sources"), seed
        )
        passes_expr = (
            "(2 * (stretch.{} + total - start) - size - 1) div (2 * total)".format
        )
        copies_expr = (
            f"IF(size = 0, 0, int({passes_expr('stop')} - {passes_expr('start')}))"
        )
        taken_for_expr = f"flatten(transform(stretches, stretch -> array_repeat(stretch.source, {copies_expr})))"
        mixed_df = offsets_df.selectExpr(
            *self._docs.columns, f"{taken_for_expr} AS taken_for"
        )
        return mixed_df.withColumn("copies", F.size("taken_for"))

    def _plan(self, targets: Mapping[Source, float], max_repeats: int) -> DataFrame:
        quotas = {source: round(target) for source, target in targets.items()}
        rows = []
        for pattern, flows in allocate_tokens(self._sizes, quotas, max_repeats).items():
            token_ranges, start = [], 0
            for source, num_tokens in flows.items():
                token_ranges.append((source, start, start + num_tokens))
                start += num_tokens
            num_buckets = isqrt(self._documents[pattern])
            rows.append(
                (pattern, len(rows), self._sizes[pattern], num_buckets, token_ranges)
            )
        row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_PLAN_SCHEMA)))
        plan = pa.Table.from_struct_array(pa.array(rows, row_type))
        return F.broadcast(self._docs.sparkSession.createDataFrame(plan))


def _with_token_offset(docs: DataFrame, seed: int) -> DataFrame:
    """Add `start`, each document's cumulative token offset in its pattern's seeded order.

    A pattern of n documents is hashed into √n buckets, so no window partition exceeds about √n rows.
    """
    hashed_df = docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "content"))
    # Collapse duplicate rows into counts so they don't skew a window partition.
    grouped = hashed_df.withColumn("bucket", F.pmod("draw", "buckets")).groupBy(
        *hashed_df.columns, "bucket"
    )
    grouped = grouped.agg(F.count("*").alias("rows"), F.sum("size").alias("tokens"))
    preceding_rows = (Window.unboundedPreceding, -1)
    pattern_window = (
        Window.partitionBy("pattern").orderBy("bucket").rowsBetween(*preceding_rows)
    )
    bucket_window = Window.partitionBy("pattern", "bucket").orderBy(
        "draw", "content", "size"
    )
    bucket_offset = F.sum(F.sum("tokens")).over(pattern_window).alias("before_bucket")
    bucket_offsets_df = grouped.groupBy("pattern", "bucket").agg(bucket_offset)
    local_offsets_df = grouped.withColumn(
        "in_bucket", F.sum("tokens").over(bucket_window.rowsBetween(*preceding_rows))
    )
    offsets_df = local_offsets_df.join(bucket_offsets_df, ["pattern", "bucket"])
    offsets_df = offsets_df.selectExpr(
        "*", "explode(sequence(0, rows - 1)) AS twins_before"
    )
    start_expr = (
        "nvl(before_bucket, 0) + nvl(in_bucket, 0) + twins_before * size AS start"
    )
    return offsets_df.selectExpr(*docs.columns, start_expr)
