"""Small hand-made event tables with exactly known answers (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schema import RAW_EVENT_SCHEMA

# Twelve events over two days: a user who views, carts and buys twice, a
# viewer who never buys, a buyer who never viewed, a null location and an
# unknown event type.  None marks a missing field.
EDGE_ROWS = [
    ("t01", "2025-03-01T09:00:00.000001", "U0001", "view", "P00001", "mobile", "Delhi"),
    ("t02", "2025-03-01T09:05:00", "U0001", "add_to_cart", "P00001", "mobile", "Delhi"),
    ("t03", "2025-03-01T09:10:00", "U0001", "purchase", "P00001", "mobile", "Delhi"),
    ("t04", "2025-03-01T23:59:59.999999", "U0001", "purchase", "P00001", "mobile", "Delhi"),
    ("t05", "2025-03-01T10:00:00", "U0002", "view", "P00002", "mobile", "Delhi"),
    ("t06", "2025-03-02T09:30:00", "U0002", "view", "P00002", "desktop", "Mumbai"),
    ("t07", "2025-03-02T09:31:00", "U0002", "view", "P00002", "desktop", "Mumbai"),
    ("t08", "2025-03-02T09:32:00", "U0002", "add_to_cart", "P00002", "desktop", "Mumbai"),
    ("t09", "2025-03-02T00:00:00", "U0003", "purchase", "P00003", "tablet", "Chennai"),
    ("t10", "2025-03-02T10:00:00", "U0004", "view", "P00004", "desktop", None),
    ("t11", "2025-03-02T10:01:00", "U0004", "purchase", "P00004", "desktop", None),
    ("t12", "2025-03-02T10:02:00", "U0005", "signup", "P00004", "mobile", "Mumbai"),
]


def edge_events(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(EDGE_ROWS + (extra or []), RAW_EVENT_SCHEMA)
