"""Date and time expressions that are independent of the session time zone.

All timestamps are ``timestamp_ntz``. Time arithmetic uses microseconds since the Unix epoch, so time
buckets, durations and tolerances are plain integer expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"
_MICROSECOND = "interval 1 microsecond"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date. Return null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as wall-clock time, ignoring its UTC offset. Return null if malformed."""
    wall_clock = F.regexp_extract(
        text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN}){_OFFSET_PATTERN}?\z", 1
    )
    return wall_clock.try_cast("timestamp_ntz")


def parse_utc_offset(text: Column) -> Column:
    """Extract the UTC offset in minutes from a well-formed ISO timestamp: 0 for ``Z``, null if absent."""
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    return (
        F.when(sign == "+", minutes)
        .when(sign == "-", -minutes)
        .when(text.endswith("Z"), 0)
    )


def to_local_date(timestamp_col: str) -> Column:
    """Extract the date without time zone conversion, so 00:30 local time stays on the same day."""
    return F.col(timestamp_col).cast("date")


def format_date(day: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return day.cast("string")


def format_day_start(day: Column) -> Column:
    """Format the first second of a day as an ISO timestamp."""
    return F.concat(format_date(day), F.lit("T00:00:00"))


def format_day_end(day: Column) -> Column:
    """Format the last second of a day as an ISO timestamp."""
    return F.concat(format_date(day), F.lit("T23:59:59"))


def to_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since 1970-01-01 00:00."""
    return F.expr(f"(`{timestamp_col}` - {_EPOCH}) div {_MICROSECOND}")


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. This is the inverse of ``to_micros``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * (
        F.col(micros) if isinstance(micros, str) else micros
    )


def floor_to_multiple(number: Column | str, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    column = F.col(number) if isinstance(number, str) else number
    return column - F.pmod(column, F.lit(step))
