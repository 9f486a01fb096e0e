"""Tables with upsert support, stored as an append-only log of Parquet folders.

Every write adds one commit and never modifies earlier ones. Write cost therefore depends only on
the new rows, readers see a consistent snapshot while a job runs, and partial writes are never
visible. A table supports one writer at a time.

Streaming jobs label their commits with the micro-batch. If Spark retries a batch after a failure,
the new commit supersedes the earlier attempt, which gives exactly-once writes.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantwatch.operators.keyed import (
    join_skewed,
    build_key_filter,
    get_latest_per_key,
    sum_columns,
)
from plantwatch.storage import folders
from plantwatch.storage.commits import Commit, history, list_active_commits
from plantwatch.storage.scratch import materialize_with_metrics

COMMIT_NO = "commit_no"
FOLD_WIDTH = 8
MAX_COMPACTION_BYTES = 1 << 30

# A commit becomes visible once its _SUCCESS marker exists, so the marker must stay enabled.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Parquet skips pages of a sorted file that cannot contain a key; small pages allow finer skipping.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_log = logging.getLogger(__name__)

type Step = Callable[[DataFrame], DataFrame]


class Table:
    """An append-only log of rows with a declared schema.

    `merge` combines rows from multiple commits, for example by summing partial counts. Its result
    must not depend on how the rows are batched. Files are sorted by the `sort_by` columns so that
    key lookups can skip unrelated data.

    Once `FOLD_WIDTH` commits of similar age have accumulated, a write compacts them into one unless
    they exceed `MAX_COMPACTION_BYTES`. The first commit holds most of the data and is only
    rewritten by `compact`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        *,
        merge: Step | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self._merge = merge
        self._sort_by = list(sort_by)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        folders.make_folder(self.spark, self.location)

    def version(self) -> int:
        """Return the number of committed writes."""
        latest_commit = next(history(self.spark, self.location), None)
        return latest_commit.number + 1 if latest_commit else 0

    def is_written(self, before: str = "") -> bool:
        """Return whether the table has any commit, even an empty one. For `before`, see `read`."""
        return bool(self._commits(before) if before else self.version())

    def read(self, *, matching: DataFrame | None = None, before: str = "") -> DataFrame:
        """Read the table's rows.

        `matching` filters to the keys in that DataFrame, which should be materialized. The filter
        runs before merging, so a micro-batch reads and shuffles only the state it touches.
        `before` excludes rows written by a failed attempt of that micro-batch.
        """
        commits = self._commits(before)
        key_filter = (
            build_key_filter(matching)
            if commits and matching is not None
            else _identity
        )
        return self._rows(commits, key_filter).selectExpr(*self.schema.names)

    def append(self, rows: DataFrame, batch: str = "") -> DataFrame:
        """Append `rows`, which must already be merged with each other, and return them as stored."""
        commit_no = self.version()
        while commit_no > FOLD_WIDTH and self._fold_newest():
            continue
        return self._write(rows, Commit.new(commit_no, 1, batch))

    def replace(self, rows: DataFrame, batch: str = "") -> DataFrame:
        """Overwrite the table with `rows` and return them as stored."""
        commit_no = self.version()
        return self._write(rows, Commit.new(commit_no, commit_no + 1, batch))

    def compact(self) -> None:
        """Compact all commits into one, excluding a micro-batch commit that may still be retried."""
        commits = self._final_commits()
        if len(commits) > 1:
            self._fold(commits, above=-1)

    def obsolete_folders(self) -> list[str]:
        """List the folders that no new reader or retry needs, for a retention job to delete."""
        # List the history first so that a concurrent commit is not mistaken for an obsolete one.
        all_commits = list(history(self.spark, self.location))
        commits = self._commits()
        retained_commits = {
            *commits,
            *self._commits(commits[-1].batch if commits else ""),
        }
        return [
            self._folder(commit)
            for commit in all_commits
            if commit not in retained_commits
        ]

    def _commits(self, before: str = "") -> list[Commit]:
        return list_active_commits(self.spark, self.location, before)

    def _final_commits(self) -> list[Commit]:
        commits = self._commits()
        return commits[:-1] if commits and commits[-1].batch else commits

    def _fold_newest(self) -> bool:
        commits = self._final_commits()
        older_commits = commits[:-FOLD_WIDTH]
        candidates = commits[-FOLD_WIDTH:]
        if not older_commits or candidates[0].span >= FOLD_WIDTH * candidates[-1].span:
            return False
        if (
            sum(folders.size(self.spark, self._folder(commit)) for commit in candidates)
            > MAX_COMPACTION_BYTES
        ):
            return False
        self._fold(candidates, above=older_commits[-1].number)
        return True

    def _fold(self, commits: Sequence[Commit], above: int) -> None:
        df = self._rows(commits, _identity)
        commit_no = commits[-1].number
        df = df.orderBy(self._sort_by) if self._sort_by else df.hint("rebalance")
        self._write(df, Commit.new(commit_no, commit_no - above, ""))

    def _folder(self, commit: Commit) -> str:
        return f"{self.location}/{commit.folder}"

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        file_schema = StructType(list(self.schema)).add(COMMIT_NO, "long")
        df = self.spark.read.schema(file_schema).parquet(*map(self._folder, commits))
        return df if commits else df.limit(0)

    def _rows(self, commits: Sequence[Commit], key_filter: Step) -> DataFrame:
        df = key_filter(self._scan(commits).drop(COMMIT_NO))
        return self._merge(df) if self._merge and len(commits) > 1 else df

    def _write(self, rows: DataFrame, commit: Commit) -> DataFrame:
        rows = rows.selectExpr(*self.schema.names).to(self.schema)
        options = _SUCCESS_MARKER_OPTIONS
        if self._sort_by:
            rows = rows.sortWithinPartitions(self._sort_by)
            options = options | _SMALL_PAGE_OPTIONS
        output_df = rows.selectExpr("*", f"{commit.number}L AS {COMMIT_NO}")
        output_df.write.options(**options).parquet(self._folder(commit))
        _log.info("committed %s", self._folder(commit))
        return self._scan([commit]).drop(COMMIT_NO)


class KeyedTable(Table):
    """A table deduplicated to one row per key.

    For each key, the row that sorts highest by the SQL expressions in `order` is kept. `COMMIT_NO`
    represents write order. Ordering by a data column, such as the message offset, makes the result
    independent of arrival order and batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        *,
        key: Sequence[str],
        order: Sequence[str] = (COMMIT_NO,),
    ):
        super().__init__(spark, location, schema, sort_by=key)
        self.key = list(key)
        self._order = list(order)

    def upsert(self, rows: DataFrame, batch: str = "") -> DataFrame:
        """Upsert `rows` by key and return the deduplicated rows that were written.

        If the table is ordered only by `COMMIT_NO`, `rows` must not contain duplicate keys.
        """
        order = [column for column in self._order if column != COMMIT_NO]
        if order:
            rows = get_latest_per_key(
                rows.selectExpr(*self.schema.names), self.key, order
            )
        return self.append(rows, batch)

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot that any Spark application can run."""
        commit_folders = ",".join(commit.folder for commit in self._commits())
        if not commit_folders:
            nulls = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
            return f"SELECT {', '.join(nulls)} LIMIT 0"
        path_glob = f"{folders.qualify_path(self.spark, self.location)}/{{{commit_folders}}}".replace(
            "`", "``"
        )
        order = ", ".join(f"{expr} DESC" for expr in self._order)
        row_number_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {order})"
        )
        ranked_sql = f"SELECT *, {row_number_expr} AS place FROM parquet.`{path_glob}`"
        return (
            f"SELECT {', '.join(self.schema.names)} FROM ({ranked_sql}) WHERE place = 1"
        )

    def _rows(self, commits: Sequence[Commit], key_filter: Step) -> DataFrame:
        if (
            len(commits) < 2
            or self._order != [COMMIT_NO]
            or key_filter is not _identity
        ):
            return self._winners(commits, key_filter)
        # The first commit holds most of the data. Avoid shuffling it while later commits are small.
        base_df = self._scan(commits[:1])
        updates_df = self._winners(commits[1:], key_filter)
        updated_keys_df = self._scan(commits[1:]).select(self.key)
        return join_skewed(base_df, updated_keys_df, self.key, "left_anti").union(
            updates_df
        )

    def _winners(self, commits: Sequence[Commit], key_filter: Step) -> DataFrame:
        df = key_filter(self._scan(commits))
        return get_latest_per_key(df, self.key, self._order) if len(commits) > 1 else df


class RevisableTable:
    """An output table whose records are appended to `rows` once and can be revised for late data.

    A revision records retracted rows in `withdrawals`, so consumers can follow both logs. If there
    are no retractions, a read is a plain scan.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, *, key: Sequence[str]
    ):
        versioned_schema = f"{schema}, revision bigint"
        self.rows = Table(spark, f"{location}/rows", versioned_schema, sort_by=key)
        self.withdrawals = Table(spark, f"{location}/withdrawals", versioned_schema)
        self.columns = self.rows.schema.names[:-1]
        self._key = list(key)

    def read(self, *, matching: DataFrame | None = None, before: str = "") -> DataFrame:
        """Read the rows that have not been retracted; see `Table.read`."""
        df = self.rows.read(matching=matching, before=before)
        if self.withdrawals.is_written():
            retracted_df = self.withdrawals.read(before=before)
            key_conditions = [
                df[name].eqNullSafe(retracted_df[name]) for name in self._key
            ]
            df = df.join(
                retracted_df,
                [*key_conditions, df.revision < retracted_df.revision],
                "left_anti",
            )
        return df.drop("revision")

    def revise(self, old: DataFrame | None, new: DataFrame, batch: str) -> DataFrame:
        """Replace `old` rows with `new`, writing only the difference, and return the added rows."""
        revision = F.lit(self.rows.version()).cast("long")
        if old is not None:
            signed_df = new.selectExpr(*self.columns, "1 AS sign")
            signed_df = signed_df.union(old.selectExpr(*self.columns, "-1"))
            diff_df = (
                signed_df.groupBy(self.columns)
                .agg(*sum_columns("sign"))
                .filter("sign <> 0")
            )
            diff_df, retracted_count = materialize_with_metrics(
                diff_df, "count_if(sign < 0)"
            )
            latest_commit = next(
                history(new.sparkSession, self.withdrawals.location), None
            )
            if retracted_count or (latest_commit and latest_commit.batch == batch):
                retracted_df = diff_df.filter("sign < 0").withColumn(
                    "revision", revision
                )
                self.withdrawals.append(retracted_df, batch)
            new = diff_df.filter("sign > 0")
        return self.rows.append(new.withColumn("revision", revision), batch).drop(
            "revision"
        )


def create_distinct_table(spark: SparkSession, location: str, schema: str) -> Table:
    """Return a table that deduplicates rows across commits, as quarantine tables require."""
    return Table(spark, location, schema, merge=DataFrame.distinct)


def _identity(rows: DataFrame) -> DataFrame:
    return rows
