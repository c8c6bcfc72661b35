"""Column expressions built from Spark's own functions."""

from shopflow.functions.time import (
    parse_event_time,
    seconds_between,
    utc_date,
    utc_hour,
)

__all__ = ["parse_event_time", "seconds_between", "utc_date", "utc_hour"]
