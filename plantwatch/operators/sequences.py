"""Skew-resistant window functions: running aggregates, lag and lead per key.

A plain window sends all rows of a key to one task. Here hot keys are first split into chunks (the
`piece` column). Each chunk is its own window partition, and a summary with one row per chunk
supplies the values from earlier and later chunks. Results are exact for any choice of split points.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantwatch.operators.keyed import join_skewed
from plantwatch.storage.scratch import materialize_with_metrics

ROWS_PER_PIECE = 65_536
MAX_SPLIT_POINTS = 32_768


class WindowMeasure(ABC):
    """A window function for `with_window_measures`. The SQL expression `value` must be non-null."""

    def __init__(self, value: str):
        self.value = F.expr(value)

    @abstractmethod
    def inside(self, rows: WindowSpec) -> Column:
        """Compute the measure within the row's own chunk."""

    @abstractmethod
    def outside(self, cross_chunk_window: WindowSpec, position: Column) -> Column:
        """Compute the other chunks' contribution with a window over per-chunk aggregates."""

    def combine(self, inside: Column, outside: Column) -> Column:
        """Merge both parts into the final value. `outside` is null if no chunk contributes."""
        return F.coalesce(inside, outside)


class Lag(WindowMeasure):
    """The value in the previous row; null in a key's first row."""

    def inside(self, rows: WindowSpec) -> Column:
        return F.lag(self.value).over(rows)

    def outside(self, cross_chunk_window: WindowSpec, position: Column) -> Column:
        return F.lag(F.max_by(self.value, position)).over(cross_chunk_window)


class Lead(WindowMeasure):
    """The value in the next row; null in a key's last row."""

    def inside(self, rows: WindowSpec) -> Column:
        return F.lead(self.value).over(rows)

    def outside(self, cross_chunk_window: WindowSpec, position: Column) -> Column:
        return F.lead(F.min_by(self.value, position)).over(cross_chunk_window)


class First(WindowMeasure):
    """The value in the key's first row."""

    def inside(self, rows: WindowSpec) -> Column:
        return F.first(self.value).over(_cumulative_window(rows, Window.currentRow))

    def outside(self, cross_chunk_window: WindowSpec, position: Column) -> Column:
        return F.first(F.min_by(self.value, position)).over(
            _cumulative_window(cross_chunk_window, -1)
        )

    def combine(self, inside: Column, outside: Column) -> Column:
        return F.coalesce(outside, inside)


class RunningSum(WindowMeasure):
    """The cumulative sum up to and including the current row."""

    def inside(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_window(rows, Window.currentRow))

    def outside(self, cross_chunk_window: WindowSpec, position: Column) -> Column:
        return F.sum(F.sum(self.value)).over(_cumulative_window(cross_chunk_window, -1))

    def combine(self, inside: Column, outside: Column) -> Column:
        return inside + F.coalesce(outside, F.lit(0))


class RunningMax(WindowMeasure):
    """The cumulative maximum up to and including the current row."""

    def inside(self, rows: WindowSpec) -> Column:
        return F.max(self.value).over(_cumulative_window(rows, Window.currentRow))

    def outside(self, cross_chunk_window: WindowSpec, position: Column) -> Column:
        return F.max(F.max(self.value)).over(_cumulative_window(cross_chunk_window, -1))

    def combine(self, inside: Column, outside: Column) -> Column:
        return F.greatest(inside, outside)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    *,
    stored: bool = False,
) -> DataFrame:
    """Add a column for each of the `measures`, partitioned by `keys` and sorted by `order`.

    `order` must be unique within a key. The input is read several times, so it is checkpointed
    first unless `stored` marks it as already materialized.
    """
    rows, row_count = (
        (rows, rows.count()) if stored else materialize_with_metrics(rows, "count(*)")
    )
    if row_count <= 2 * ROWS_PER_PIECE:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: measure.inside(key_window) for name, measure in measures.items()}
        )

    chunked = _split_into_chunks(rows, keys, order, row_count)
    chunk_window = Window.partitionBy(*keys, "piece").orderBy(*order)
    cross_chunk_window = Window.partitionBy(*keys).orderBy("piece")
    position = F.expr(_position(order))
    summary_cols = [
        m.outside(cross_chunk_window, position).alias(f"outside_{name}")
        for name, m in measures.items()
    ]
    measure_cols = [
        m.combine(m.inside(chunk_window), F.col(f"outside_{name}")).alias(name)
        for name, m in measures.items()
    ]
    # Only keys that were split have a summary, so it has at most 2 * MAX_SPLIT_POINTS rows.
    chunk_summary = (
        chunked.filter("cuts IS NOT NULL").groupBy(*keys, "piece").agg(*summary_cols)
    )
    joined = join_skewed(chunked, F.broadcast(chunk_summary), [*keys, "piece"], "left")
    return joined.select(*rows.columns, *measure_cols)


def _split_into_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
) -> DataFrame:
    """Add the per-key chunk index `piece` and the split points `cuts` (null for unsplit keys).

    One row in `stride` is sampled by hash to start a new chunk. A key therefore gets split points
    in proportion to its row count, regardless of its distribution over `order`, and most keys get
    none. The limit bounds the broadcast size: it can only make a chunk larger, never drop a row.
    """
    stride = max(ROWS_PER_PIECE, 2 * row_count // MAX_SPLIT_POINTS)
    max_splits = min(MAX_SPLIT_POINTS, 2 * row_count // stride + 16)
    position = _position(order)
    sampled = rows.filter(F.pmod(F.xxhash64(*keys, *order), F.lit(stride)) == 0)
    capped_sample = (
        sampled.select(*keys, *order).orderBy(*keys, *order).limit(max_splits)
    )
    split_points = capped_sample.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list({position})) AS cuts")
    )
    chunked = join_skewed(rows, F.broadcast(split_points), keys, "left").withColumn(
        "piece", F.lit(0)
    )
    # Binary search for the number of split points at or before the row.
    for step in (1 << bit for bit in reversed(range(max_splits.bit_length()))):
        reached_split = f"get(cuts, piece + {step - 1}) <= {position}"
        chunked = chunked.withColumn(
            "piece", F.expr(f"piece + IF({reached_split}, {step}, 0)")
        )
    return chunked


def _position(order: Sequence[str]) -> str:
    """Build a SQL sort key for `order`. A single column skips the struct to allow hash aggregation."""
    return order[0] if len(order) == 1 else f"struct({', '.join(order)})"


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
