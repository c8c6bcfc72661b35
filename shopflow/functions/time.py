"""Event-time parsing and UTC calendar fields.

Event times are ISO-8601 text: a date, 'T' or one space, a time with an
optional fraction of up to six digits, and an optional 'Z' or +hh:mm / -hh:mm
offset.  Text without an offset is UTC.  Anything else, and impossible dates
such as 2025-09-31, parse to null instead of failing the job.

Dates and hours are computed from the instant in microseconds, so they are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted event-time text: date, 'T' or space, time, fraction of 1-6 digits, zone.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Parse event-time text to a timestamp; null for anything not accepted."""
    t = _col(text)
    # Once the text matches ISO_EVENT_TIME it carries a zone exactly when it
    # ends in 'Z' or has a sign six characters from the end (+hh:mm).
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_EVENT_TIME), zoned.try_cast(T.TimestampType()))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    day = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))).cast("long") / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant at which a timestamp's UTC hour began."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, keeping microseconds."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))
