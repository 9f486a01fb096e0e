"""Skew-resistant per-key operations."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from plantwatch.storage.scratch import materialize_with_metrics

MAX_BROADCAST_IDS = 500_000
MAX_LISTED_KEYS = 128
BYTES_PER_ID = 64

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the SQL expressions in `order`; ties must be duplicates.

    Rows are reduced map-side first, so a hot key sends one row per task to the shuffle.
    Spark can use hash aggregation if all values are fixed-width, and sorts otherwise.
    """
    value_fields = [field for field in rows.schema if field.name not in keys]
    if len(order) > 1 or not all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        return get_top_n_per_key(
            rows, keys, [F.expr(term).desc() for term in order], 1
        ).drop("place")
    latest_aggs = [
        F.expr(f"max_by({field.name}, {order[0]}) AS {field.name}")
        for field in value_fields
    ]
    return rows.groupBy(*keys).agg(*latest_aggs).selectExpr(*rows.columns)


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, as long as it does not exceed
    `spark.sql.optimizer.windowGroupLimitThreshold` (default 1000). For larger limits, each key is
    first salted with a row hash to spread it across tasks, and the limit is applied per salt.
    """
    if limit < 1:
        raise ValueError(f"the limit must be at least 1, not {limit}")

    def take_top_n(rows: DataFrame, *salt_columns: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt_columns).orderBy(*order)
        )
        return rows.withColumn("place", row_number).filter(F.col("place") <= limit)

    conf = rows.sparkSession.conf
    if limit > int(conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        rows = take_top_n(rows, F.pmod(F.xxhash64("*"), F.lit(num_partitions)))
    return take_top_n(rows)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a `lookup` with few rows per key.

    Adaptive query execution splits a skewed partition only if the join has its own shuffles, and
    a plain join shares them with any aggregation on the same key before or after it.
    Null-safe equality forces separate shuffles. As a result, null join keys match each other.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = reduce(
        and_, [F.expr(f"{key} <=> {alias}") for key, alias in key_aliases.items()]
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Keep the rows that match `filter_keys` on all its columns, using a null-safe semi join."""
    return join_skewed(rows, filter_keys.distinct(), filter_keys.columns, "left_semi")


def build_key_filter(filter_keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build an equivalent of `filter_by_keys` that supports predicate pushdown.

    `filter_keys` should be materialized. Up to `MAX_LISTED_KEYS` rows are pushed down as IN
    filters. Above that, only the first column's range is pushed down and a join does the rest.
    """
    first_key = F.col(filter_keys.columns[0])
    stats = filter_keys.agg(
        F.min(first_key),
        F.max(first_key),
        F.count("*"),
        F.expr(_total_size_sql(filter_keys)),
    )
    min_key, max_key, row_count, size_in_ids = (
        column[0].as_py() for column in stats.toArrow().columns
    )
    predicate = first_key.between(min_key, max_key) | first_key.isNull()
    if row_count <= MAX_LISTED_KEYS:
        predicate = reduce(
            and_, starmap(_isin_null_safe, filter_keys.toArrow().to_pydict().items())
        )
        if len(filter_keys.columns) == 1:
            return lambda rows: rows.filter(predicate)
    keys = (
        F.broadcast(filter_keys)
        if can_broadcast(size_in_ids)
        else filter_keys.distinct().hint("merge")
    )
    return lambda rows: join_skewed(
        rows.filter(predicate), keys, filter_keys.columns, "left_semi"
    )


def _isin_null_safe(name: str, values: list) -> Column:
    in_values = F.col(name).isin(list(set(values) - {None}))
    return in_values | F.col(name).isNull() if None in values else in_values


def row_size_sql(columns: Sequence[str], at_least: str = "1") -> str:
    """Return SQL that estimates row size for `can_broadcast`, at one id per `BYTES_PER_ID` bytes."""
    size_bytes = f"octet_length(string(struct({', '.join(columns)})))"
    return f"greatest({at_least}, {size_bytes} DIV {BYTES_PER_ID})"


def _total_size_sql(keys: DataFrame) -> str:
    return f"coalesce(sum({row_size_sql(keys.columns)}), 0)"


def can_broadcast(ids: int) -> bool:
    """Return whether a DataFrame with this many ids in total is small enough to broadcast."""
    return ids <= MAX_BROADCAST_IDS


def broadcast_if_small(side: DataFrame, ids: int) -> DataFrame:
    """Add a broadcast hint if the size in `ids` is small enough, otherwise a sort-merge join hint.

    Spark's own size estimate is unreliable here because it assumes one element per array.
    """
    return F.broadcast(side) if can_broadcast(ids) else side.hint("merge")


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize `keys`, adding a broadcast hint if the result is small.

    Use this on keys selected from a large table before passing them to `filter_by_keys`. Otherwise
    Spark estimates their size from the source table and shuffles the entire table being filtered.
    """
    return broadcast_if_small(
        *materialize_with_metrics(keys.distinct(), _total_size_sql(keys))
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]
