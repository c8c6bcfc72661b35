"""Selecting and numbering rows without moving their texts or sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# So many ids (8 bytes each) are sent to every executor at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def few(ids: DataFrame) -> bool:
    """Whether ``ids`` is small enough to be sent to every executor."""
    return ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS


def without_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``ids`` (one column of that name).
    A null key is never dropped."""
    return df.join(F.broadcast(ids) if few(ids) else ids, key, "left_anti")


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with the place of each row in its group, gapless from 0, in column ``name``.

    A group may hold any share of the rows: it is cut into as many buckets as
    there are shuffle partitions by a hash of ``order``, which should tell rows
    apart.  Rows are numbered inside each bucket, after all rows of the buckets
    before it, so places follow the buckets rather than ``order`` itself."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    inside: Column = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order))
    placed = rows.join(starts, [*groups, "_bucket"]).withColumn(name, F.col("_start") + inside - 1)
    return placed.drop("_bucket", "_start")
