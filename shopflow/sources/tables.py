"""Parquet tables of the clickstream: the event archive, the topic backlog,
consumer offsets and the revenue snapshot.  Schemas are declared, never
inferred, so a scan reads only the columns a job uses."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schema import (
    CONSUMER_OFFSETS_SCHEMA,
    EVENT_COLUMNS,
    MESSAGE_SCHEMA,
    RAW_EVENT_SCHEMA,
    REVENUE_TEXT_SCHEMA,
)
from shopflow.sources.files import read_archive


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event archive: seven string columns per archived event.  Without a
    Parquet table, the folder's JSON-lines archive ``archive`` is read."""
    try:
        events = spark.read.schema(RAW_EVENT_SCHEMA).parquet(table_path(tables_dir, "event_log"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_archive(spark, f"{tables_dir.rstrip('/')}/archive")
    return events.select(*EVENT_COLUMNS)


def read_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages still held by the topics, with topic, partition, offset and time."""
    df = spark.read.parquet(table_path(tables_dir, "event_messages"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])


def read_consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, "consumer_offsets"))
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONSUMER_OFFSETS_SCHEMA.fields]
    )


def read_revenue_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily revenue file of an earlier run, as text columns."""
    return spark.read.schema(REVENUE_TEXT_SCHEMA).parquet(table_path(tables_dir, "revenue_snapshot"))
