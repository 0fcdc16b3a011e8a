"""Timestamp parsing, truncation and formatting. All results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    create_map,
    date_from_unix_date,
    lit,
    pmod,
    split_part,
    struct,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    try_to_timestamp,
    unix_micros,
    when,
)

from tagtide.functions.columns import ColumnOrName, as_column

# Date formats for JSON posts, delimited records and the dashboard.
POST_DATE_FORMAT = "EEE MMM dd HH:mm:ss Z yyyy"
RECORD_DATE_FORMAT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"
DISPLAY_DATE_FORMAT = "MMMM dd yyyy, HH:mm:ss.SSS"

# Time zone abbreviations used by producers. Each maps to a fixed UTC offset, regardless of daylight saving time.
ZONE_OFFSETS = {
    "UTC": "+0000",
    "GMT": "+0000",
    "PST": "-0800",
    "PDT": "-0700",
    "CET": "+0100",
    "CEST": "+0200",
    "JST": "+0900",
}

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_FEED_DATE_PATTERN = (
    r"\A[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d \d\d:\d\d:\d\d "
    rf"([+-]\d{{4}}|{'|'.join(ZONE_OFFSETS)}) \d{{4}}\z"
)


def event_time(epoch_millis: ColumnOrName) -> Column:
    """Parse an epoch-milliseconds string, truncating to seconds. Return null unless it is 1 to 13 digits."""
    text = as_column(epoch_millis)
    seconds = integer_divide(text.try_cast("bigint"), 1000)
    return when(text.rlike(r"\A\d{1,13}\z"), timestamp_seconds(seconds))


def parse_feed_date(text: ColumnOrName) -> Column:
    """The instant that text like ``Wed Jan 02 08:05:09 CET 2019`` names. The weekday is not checked."""
    text = as_column(text)
    zone = split_part(text, lit(" "), lit(5))
    offsets = create_map(
        *(lit(part) for entry in ZONE_OFFSETS.items() for part in entry)
    )
    day_and_time = substring(text, 5, 15)
    year = substring(text, -4, 4)
    normalized = concat_ws(" ", day_and_time, coalesce(offsets[zone], zone), year)
    instant = try_to_timestamp(normalized, lit("MMM dd HH:mm:ss Z yyyy"))
    return when(text.rlike(_FEED_DATE_PATTERN), instant)


def format_utc(instant: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` does not accept a time zone."""
    text = to_csv(
        struct(instant), {"timeZone": "UTC", "timestampFormat": pattern, "sep": "\t"}
    )
    return when(as_column(instant).isNotNull(), text)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Avoids the precision loss of ``/``, which casts to double."""
    return call_function("div", dividend, lit(divisor))


def period_number(instant: ColumnOrName, length: timedelta) -> Column:
    """Return the index of the epoch-aligned period of duration ``length`` that contains the timestamp."""
    epoch_micros = unix_micros(instant)
    return integer_divide(
        epoch_micros - pmod(epoch_micros, lit(to_micros(length))), to_micros(length)
    )


def period_start(instant: ColumnOrName, length: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period of duration ``length``."""
    return timestamp_micros(period_number(instant, length) * to_micros(length))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_hour_of_day(instant: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(instant, HOUR), lit(24)).cast("int")


def add_duration(instant: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. A day is always 24 hours, even across DST transitions."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def elapsed_units(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = timedelta(seconds=1)
) -> Column:
    """Return the number of whole time units elapsed from ``start`` to ``end``."""
    return integer_divide(unix_micros(end) - unix_micros(start), to_micros(unit))
