"""Parsing, cleaning and profiling of archived events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import parse_event_time
from shopflow.schema import EVENT_COLUMNS


def parse_events(raw: DataFrame) -> DataFrame:
    """Replace the timestamp text by the parsed instant; every row stays."""
    return raw.select(
        *[
            parse_event_time("timestamp").alias("timestamp") if c == "timestamp" else F.col(c)
            for c in EVENT_COLUMNS
        ]
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Parsed events without any missing or unparseable field.

    An empty string is a value, not a gap; text is kept as it is.
    """
    return parse_events(raw).dropna(how="any", subset=list(EVENT_COLUMNS))


def dataset_profile(events: DataFrame) -> DataFrame:
    """One row: how many events there are and which columns they have."""
    return events.agg(F.count(F.lit(1)).alias("record_count")).select(
        "record_count",
        F.array(*[F.lit(c) for c in events.columns]).alias("columns"),
    )


# DuckDB: event_log with the timestamp parsed the same way (naive UTC result).
PARSED_EVENTS_SQL = r"""
SELECT transaction_id,
       timezone('UTC', CASE
         WHEN regexp_full_match(timestamp,
              '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$')
                            THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)
       END) AS timestamp,
       user_id, event_type, product_id, device, location
FROM event_log
"""

# DuckDB: cleaned events.
CLEAN_EVENTS_SQL = f"""
SELECT * FROM ({PARSED_EVENTS_SQL}) p
WHERE transaction_id IS NOT NULL AND timestamp IS NOT NULL AND user_id IS NOT NULL
  AND event_type IS NOT NULL AND product_id IS NOT NULL AND device IS NOT NULL
  AND location IS NOT NULL
"""

DATASET_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS record_count,
       ['transaction_id', 'timestamp', 'user_id', 'event_type', 'product_id', 'device',
        'location'] AS columns
FROM ({CLEAN_EVENTS_SQL}) c
"""
