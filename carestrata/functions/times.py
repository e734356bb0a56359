"""Parse and compare timestamps. Dates and months use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    regexp_extract,
    substring,
    substring_index,
    timestamp_micros,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in microseconds, the resolution of a Spark timestamp.
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

ZONE_PATTERN = r"(?:Z|([+-]\d\d:\d\d))"
_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_MINUTE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"

_DATE_PATTERN = rf"(?s)\A{_YEAR_PATTERN}(?:-\d\d(?:-\d\d(?:T.*)?)?)?\z"
_STRICT_TIMESTAMP_PATTERN = rf"\A{_MINUTE_PATTERN}{_SECOND_PATTERN}{ZONE_PATTERN}\z"
# Group 1 captures the local time, which may be partial, and group 2 its UTC offset.
_LENIENT_TIMESTAMP_PATTERN = rf"\A *({_YEAR_PATTERN}(?:-\d\d){{0,2}}(?= *\z)|{_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?){ZONE_PATTERN}? *\z"

# Defaults for the components missing from a partial timestamp.
_TIMESTAMP_PADDING_TEMPLATE = "YYYY-01-01T00:00:00"


def parse_date(text: Column | str) -> Column:
    """Parse YYYY, YYYY-MM or YYYY-MM-DD as a date, ignoring any time component.

    A missing month or day defaults to 01. Invalid dates and other formats return null.
    """
    text = trim(text)
    return when(text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp of any precision from a year to fractional seconds.

    Missing components default to their earliest value and a missing offset to UTC. Invalid times
    and other formats return null. The regexes run first because Spark's cast accepts other formats.
    """
    text = col(text) if isinstance(text, str) else text
    local_time, offset = (
        regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    padded = concat(
        overlay(lit(_TIMESTAMP_PADDING_TEMPLATE), local_time, 1), lit("UTC"), offset
    )
    return (
        when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .otherwise(padded)
        .try_cast("timestamp")
    )


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    since_epoch = value - datetime.fromtimestamp(0, UTC)
    return timestamp_micros(lit(since_epoch // timedelta(microseconds=1)))


def in_year(timestamp_col: str, year: int) -> Column:
    """Check whether a timestamp column falls in a UTC calendar year."""
    start = timestamp_literal(date(year, 1, 1))
    end = timestamp_literal(date(year + 1, 1, 1))
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400))


def year_month(timestamp_col: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return substring_index(utc_date(timestamp_col).cast("string"), "-", 2)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR
