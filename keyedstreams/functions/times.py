"""Instant parsing, truncation and rendering as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO-8601 instant: date, 'T', time with seconds, optional fraction,
# and 'Z' or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"

# An instant written in UTC with 'Z', as event times are.
ISO_UTC_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"

# The US default date text of the JSON codec, e.g. 'Apr 12, 1990 3:00:00 AM'.
US_DATE_TEXT = r"^[A-Z][a-z]{2} \d{1,2}, \d{4} \d{1,2}:\d{2}:\d{2} [AP]M$"
US_DATE_PATTERN = "MMM d, yyyy h:mm:ss a"

# How a birth instant is rendered in a record's text form, in English.
JAVA_DATE_PATTERN = "EEE MMM dd HH:mm:ss 'UTC' yyyy"

# ISO-8601 in UTC with milliseconds, as the JSON encoder writes instants.
ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_iso_instant(text: Column) -> Column:
    """An ISO-8601 instant text as a timestamp; null when it is not one."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def parse_us_date(text: Column) -> Column:
    """'MMM d, yyyy h:mm:ss a' read in UTC; null when it is not that form."""
    return F.when(
        text.rlike(US_DATE_TEXT),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                           F.lit(US_DATE_PATTERN + " Z")))


def truncate_to_millis(ts: Column) -> Column:
    """Drop sub-millisecond digits, as a millisecond clock would."""
    return F.timestamp_millis(F.unix_millis(ts))


def wall_clock(ts: Column, session_zone: str, zone: str = "UTC") -> Column:
    """The wall-clock time of an instant in ``zone``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit(session_zone), F.lit(zone),
                              ts.cast("timestamp_ntz"))


def local_date(ts: Column, session_zone: str, zone: str = "UTC") -> Column:
    """The calendar date of an instant in ``zone``."""
    return F.to_date(wall_clock(ts, session_zone, zone))


def render_java_date(ts: Column, session_zone: str) -> Column:
    """An instant as 'Tue Jan 05 01:00:00 UTC 1988'."""
    return F.date_format(wall_clock(ts, session_zone), JAVA_DATE_PATTERN)


def render_iso_millis(ts: Column, session_zone: str) -> Column:
    """An instant as '1988-01-05T01:00:00.000Z'."""
    return F.date_format(wall_clock(ts, session_zone), ISO_MILLIS_PATTERN)


def millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, truncating finer digits."""
    return F.unix_millis(ts)
