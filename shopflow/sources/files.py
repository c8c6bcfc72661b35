"""Event and report files: the JSON-lines archive split by event type, raw
event CSV exports, one-file CSV reports and daily revenue files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.revenue import parse_revenue_file
from shopflow.schema import EVENT_COLUMNS, RAW_EVENT_SCHEMA, REVENUE_TEXT_SCHEMA, STAGES

# CSV options that keep text byte for byte: quotes doubled inside quoted
# values, surrounding spaces kept, records may span lines.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Only a missing value reads as null; an empty text is written as "" and stays empty.
CSV_READ_OPTIONS = CSV_TEXT_OPTIONS | {"multiLine": "true", "nullValue": "\u0001"}
# The archive's folders are named by this copy of the event type.  The type itself
# stays in the lines, since a folder name can't tell an empty type from a missing one.
ARCHIVE_FOLDER = "type"


def read_events_json(spark: SparkSession, path: str) -> DataFrame:
    """Events from JSON lines (a file, a glob or an archive root split by
    event type) with the declared seven-field string schema."""
    return spark.read.schema(RAW_EVENT_SCHEMA).json(path).select(*EVENT_COLUMNS)


def archive_events(events: DataFrame, path: str) -> None:
    """Append events as JSON lines, one sub-folder per event type (null and
    empty types share the default partition folder).  Only the seven fields are
    written; appending never replaces earlier files."""
    by_type(events).write.mode("append").partitionBy(ARCHIVE_FOLDER).json(path)


def by_type(events: DataFrame) -> DataFrame:
    """The seven fields and the column that names an event's archive folder."""
    return events.select(*EVENT_COLUMNS, F.col("event_type").alias(ARCHIVE_FOLDER))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive written by ``archive_events``, every field as it was.

    A report that asks for one stage (``event_type = 'purchase'``) opens only the folder of
    that stage: Spark carries the condition over to the folder names."""
    lines = spark.read.schema(RAW_EVENT_SCHEMA).json(path)
    if dict(lines.dtypes).get(ARCHIVE_FOLDER) != "string":
        return lines.select(*EVENT_COLUMNS)  # not split by type
    folder, event_type = F.col(ARCHIVE_FOLDER), F.col("event_type")
    stages = lines.where(folder.isin(*STAGES) & (folder == event_type))
    others = lines.where(folder.isNull() | ~folder.isin(*STAGES))
    for stage in STAGES:  # in a form that Spark can tell to be false for a report on one stage
        others = others.where(~event_type.eqNullSafe(stage))
    return stages.unionByName(others).select(*EVENT_COLUMNS)


def export_events_csv(events: DataFrame, path: str) -> None:
    """Overwrite a raw event CSV folder: header line, the seven columns in
    fixed order, UTF-8; commas, quotes and line breaks survive a read."""
    events.select(*EVENT_COLUMNS).write.mode("overwrite").options(**CSV_TEXT_OPTIONS).csv(path)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_EVENT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def write_report(report: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Overwrite a small report as one CSV file with a header.

    The report is moved to one task by a shuffle, so the work before it
    stays parallel; use only for reports of bounded size."""
    one = report.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    one.write.mode("overwrite").options(**CSV_TEXT_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_daily_revenue_csv(spark: SparkSession, path: str) -> DataFrame:
    """A daily revenue CSV with header, read as text and parsed: invalid
    dates and non-numeric totals become null, every line stays."""
    text = spark.read.schema(REVENUE_TEXT_SCHEMA).option("header", "true").csv(path)
    return parse_revenue_file(text)
