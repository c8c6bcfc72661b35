"""An event archive in parts: folders of the events whose transaction ids share a hash.

Whoever looks up or adds a few events opens only the parts these fall into, and the rest of
the archive is neither read, shuffled nor written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.schema import EVENT_COLUMNS, RAW_EVENT_SCHEMA

_FOLDERS = [T.StructField(name, T.IntegerType()) for name in ("parts", "part")]
_STORED = T.StructType(RAW_EVENT_SCHEMA.fields + _FOLDERS)


def _default_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_parts(events: DataFrame, parts: int) -> DataFrame:
    """The events with the columns that name their folders.  The hash is the one Spark shuffles by,
    so a table just grouped by transaction id has each part in one task already."""
    return events.withColumns({"parts": F.lit(parts), "part": F.pmod(F.hash("transaction_id"), F.lit(parts))})


def write_parts(events: DataFrame, path: str, parts: int | None = None) -> None:
    """Write a new archive.  A part should hold some hundred MB; without a number there are as many
    parts as the session has shuffle partitions."""
    split = in_parts(events, parts or _default_parts(events.sparkSession))
    split.write.partitionBy("parts", "part").parquet(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive, seven fields per event."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def parts_of(events: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Those parts of the archive at ``path`` that events with these transaction ids fall into, and
    the number of parts it has in all."""
    spark = events.sparkSession
    archive = spark.read.schema(_STORED).parquet(path)
    first = archive.select("parts").first()
    parts = first.parts if first else _default_parts(spark)
    touched = [row.part for row in in_parts(events, parts).select("part").distinct().collect()]
    return archive.where(F.col("part").isin(touched)).select(*EVENT_COLUMNS), parts


def append_to_parts(events: DataFrame, path: str, parts: int) -> None:
    """Add events to their parts, one new file in each."""
    in_parts(events, parts).repartition("part").write.mode("append").partitionBy("parts", "part").parquet(path)
