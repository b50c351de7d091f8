"""Timestamp and UTC date helpers, all independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_DAY = 86_400

# Sentinel dates for open-ended ranges.
MIN_DATE = "0001-01-01"
MAX_DATE = "9999-12-31"

_DATETIME_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other text."""
    text_with_offset = F.when(
        text.rlike(rf"\A{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"\A{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return text_with_offset.try_cast("timestamp")


def as_timestamp(df: DataFrame, col_name: str) -> Column:
    """Return a timestamp, string or ``timestamp_ntz`` column as a timestamp."""
    if df.schema[col_name].dataType == TimestampType():
        return F.col(col_name)
    return parse_timestamp(F.col(col_name).cast("string"))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, using epoch-aligned buckets of width ``seconds``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return time_bucket(timestamp, SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(utc_day_number(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(time_bucket(timestamp, 3600), F.lit(24)).cast("int")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds elapsed from ``start`` to a later ``end``."""
    return F.call_function("div", micros_between(start, end), F.lit(1000))
