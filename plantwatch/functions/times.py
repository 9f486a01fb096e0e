"""Poll times, days and batch slots. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 10
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Poll times look like "05-MAR-24 13:02:27"; the month is case-insensitive.
_POLL_TIME_PATTERN = r"\A\d\d-[A-Za-z]{3}-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def parse_poll_time(column: str) -> str:
    """Build SQL that parses the poll time in `column` to a timestamp, or null if it is invalid.

    Rearranging the string to ISO format and casting it is twice as fast as pattern-based parsing.
    """
    # Avoid `upper`: its Unicode tables take seconds to load on each executor.
    month_name = (
        f"translate(substr({column}, 4, 3), '{ascii_lowercase}', '{ascii_uppercase}')"
    )
    month = f"find_in_set({month_name}, '{_MONTHS}')"
    date_parts = (
        f"'20', substr({column}, 8, 2), '-', {month}, '-', substr({column}, 1, 2)"
    )
    parsed = (
        f"try_cast(concat({date_parts}, substr({column}, 10), 'Z') AS timestamp_ltz)"
    )
    return f"IF({column} RLIKE r'{_POLL_TIME_PATTERN}', {parsed}, NULL)"


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a timestamp literal from a datetime or ISO string, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def period_number(time_col: str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and `time_col`."""
    micros = f"unix_micros({time_col})"
    period_micros = seconds * MICROS_PER_SECOND
    return F.expr(
        f"({micros} - pmod({micros}, {period_micros:d})) DIV {period_micros:d}"
    )


def utc_day(time_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(period_number(time_col, SECONDS_PER_DAY).cast("int"))


def period_start(time_col: str, seconds: int) -> Column:
    """Round a timestamp column down to a multiple of `seconds` since the epoch."""
    return F.timestamp_seconds(period_number(time_col, seconds) * seconds)


def arrival_slot() -> Column:
    """Return the index of the 10-second slot (tumbling window) that contains `received_at`.

    Jobs with per-batch logic group by slot, so their results do not depend on trigger timing.
    """
    return period_number("received_at", BATCH_SECONDS)


def slot_start() -> Column:
    """Convert the `slot` index to its start timestamp, aliased as `batch_start`."""
    return F.expr(f"timestamp_seconds(slot * {BATCH_SECONDS}) AS batch_start")
