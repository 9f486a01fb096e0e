"""Table commit log. Each commit is a numbered folder, complete once its _SUCCESS file exists.

A commit covers a span of commit numbers ending at its own. Readers walk back from the latest
commit and skip each span, so they never visit compacted or replaced commits, however long the
history is.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from plantwatch.storage import folders

# Group commits into subfolders by number to keep directory listings short.
_COMMITS_PER_DIRECTORY = 100


class Commit(NamedTuple):
    """A single table write. `batch` identifies the micro-batch that produced it, if any."""

    number: int
    span: int
    batch: str
    attempt: str

    @classmethod
    def new(cls, number: int, span: int, batch: str) -> Self:
        """Create a commit with a unique attempt ID, so each attempt gets its own folder."""
        if "_" in batch:
            raise ValueError(f"a batch label cannot contain an underscore: {batch!r}")
        return cls(number, span, batch, uuid.uuid4().hex[:8])

    @property
    def folder(self) -> str:
        """The commit's path relative to the table location."""
        return f"{_commit_path_prefix(self.number)}_{self.span:010d}_{self.batch}_{self.attempt}"


def history(spark: SparkSession, location: str) -> Iterator[Commit]:
    """Lazily yield all completed commits of a table, newest first."""
    for subfolder in folders.names(spark, f"{location}/[0-9]*"):
        yield from _iter_completed_commits(spark, location, f"{subfolder}/*")


def list_active_commits(
    spark: SparkSession, location: str, before: str = ""
) -> list[Commit]:
    """Return a table's active commits, oldest first, keeping only the latest attempt per batch.

    All attempts of the batch `before` are excluded.
    """
    latest_commit = next(history(spark, location), None)
    number = latest_commit.number if latest_commit else -1
    commits = []
    seen_batches = {before}
    while number >= 0:
        commit = next(
            _iter_completed_commits(
                spark, location, f"{_commit_path_prefix(number)}_*"
            ),
            None,
        )
        if commit is None or (commit.batch and commit.batch in seen_batches):
            number -= 1
            continue
        seen_batches.add(commit.batch)
        commits.append(commit)
        number -= commit.span
    return commits[::-1]


def _commit_path_prefix(number: int) -> str:
    return f"{number // _COMMITS_PER_DIRECTORY:08d}/{number:010d}"


def _iter_completed_commits(
    spark: SparkSession, location: str, pattern: str
) -> Iterator[Commit]:
    for name in folders.names(spark, f"{location}/{pattern}"):
        number, span, batch, attempt = name.split("_")
        commit = Commit(int(number), int(span), batch, attempt)
        if folders.exists(spark, f"{location}/{commit.folder}/_SUCCESS"):
            yield commit
