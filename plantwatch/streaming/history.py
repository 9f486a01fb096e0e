"""Per-key history that lets order-dependent jobs reprocess only the keys with late data."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.concurrency import run_concurrently
from plantwatch.operators.keyed import join_skewed
from plantwatch.storage.scratch import materialize, materialize_with_metrics
from plantwatch.storage.tables import Step, Table


class Revision(NamedTuple):
    """Rows for the affected keys before and after a batch. `old` is None for the first batch."""

    old: DataFrame | None
    new: DataFrame

    def map(self, transform: Step) -> "Revision":
        """Apply `transform` to both the old and new rows."""
        return Revision(
            None if self.old is None else transform(self.old), transform(self.new)
        )

    def difference(self, *count_columns: str) -> DataFrame:
        """Return signed rows whose `count_columns` sum to the batch's net change."""
        if self.old is None:
            return self.new
        return self.new.union(
            self.old.withColumns({name: -F.col(name) for name in count_columns})
        )


class KeyHistory:
    """Stores the full row history in `log` and a compacted version per key in `digest`.

    `condense` builds the digest, which must give the same results as the full log for rows with a
    higher `position`. The log then only needs to be read for keys that receive late rows.
    """

    def __init__(
        self,
        table_factory: Callable[..., Table],
        name: str,
        schema: str,
        *,
        keys: Sequence[str],
        position: str,
        condense: Step,
    ):
        self.log = table_factory(f"{name}/log", schema, sort_by=keys)
        self.digest = table_factory(
            f"{name}/digest", schema, sort_by=keys, merge=condense
        )
        self._keys = list(keys)
        self._position = F.col(position)
        self._condense = condense

    def add(self, rows: DataFrame, batch: str) -> Revision:
        """Append a batch's rows and return the history of their keys before and after it."""
        has_history = self.log.is_written(before=batch)
        new_rows = self.log.append(rows, batch)
        _, history = run_concurrently(
            self.log.spark,
            lambda: self.digest.append(self._condense(new_rows), batch),
            lambda: self._recall(new_rows, batch) if has_history else None,
        )
        return Revision(history, history.union(new_rows) if has_history else new_rows)

    def _recall(self, new_rows: DataFrame, batch: str) -> DataFrame:
        digests = self.digest.read(matching=new_rows.select(self._keys), before=batch)
        min_positions = new_rows.groupBy(self._keys).agg(
            F.min(self._position).alias("earliest")
        )
        joined = join_skewed(digests, min_positions, self._keys)
        joined = joined.withColumn("overtaken", self._position >= F.col("earliest"))
        joined, out_of_order_count = materialize_with_metrics(
            joined, "count_if(overtaken)"
        )
        history = joined.select(new_rows.columns)
        if not out_of_order_count:
            return history
        late_keys = joined.filter("overtaken").select(self._keys).distinct()
        in_order_history = join_skewed(history, late_keys, self._keys, "left_anti")
        return materialize(
            in_order_history.union(self.log.read(matching=late_keys, before=batch))
        )
