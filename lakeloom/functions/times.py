"""Timestamp parsing and UTC date helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_MICROSECOND = timedelta(microseconds=1)

# Matches a date, optionally followed by a time with up to six fractional digits and an optional UTC offset.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"


def utc(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Convert a date to a datetime at midnight UTC."""
    return utc(day.year, day.month, day.day)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // _MICROSECOND


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime.

    Collecting the timestamp directly would return a naive datetime in the system time zone.
    """
    return None if micros is None else EPOCH + micros * _MICROSECOND


def parse_time(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Invalid input becomes null.

    The format is validated first because a plain cast interprets ``12:30`` as that time *today*.
    """
    text = F.trim(text)
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    suffix = (
        F.when(F.octet_length(text) == 10, "T00:00:00Z")
        .when(has_offset, "")
        .otherwise("Z")
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, suffix).try_cast("timestamp")
    )


def parse_time_sql(column: str) -> str:
    """Return the SQL equivalent of ``parse_time``, for use in catalog views."""
    text = f"trim({column})"
    has_offset = f"endswith({text}, 'Z') OR substring({text}, -6, 1) IN ('+', '-')"
    suffix = f"CASE WHEN octet_length({text}) = 10 THEN 'T00:00:00Z' WHEN {has_offset} THEN '' ELSE 'Z' END"
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} || {suffix} AS TIMESTAMP) END"


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counting from 0 at the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def count_complete_periods(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Count the complete periods between two timestamps."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(to_micros(period))
    )


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(period_number(timestamp, timedelta(hours=1)) * 3600)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")
