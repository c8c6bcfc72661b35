"""Streams fed in several micro-batches, stopped and restarted from their
checkpoints, end equal to the batch answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shopflow.schema import RAW_EVENT_SCHEMA
from shopflow.sources import files
from shopflow.sources.messages import decode_messages
from tests.fixtures import EDGE_ROWS


def _append_file(spark, folder, rows):
    spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_report_on_one_stage_opens_one_folder_of_the_archive(spark, scratch):
    odd = [("x1", None, "U1", kind, "P1", None, None) for kind in (None, "", "Purchase", " purchase", "a/b=c", "5")]
    files.archive_events(spark.createDataFrame(EDGE_ROWS + odd, RAW_EVENT_SCHEMA), f"{scratch}/archive")
    archive = files.read_archive(spark, f"{scratch}/archive")
    assert sorted(archive.collect(), key=repr) == sorted(map(tuple, EDGE_ROWS + odd), key=repr)
    report = archive.where("event_type = 'purchase'")
    read = {r.f for r in report.select(F.input_file_name().alias("f")).distinct().collect()}
    assert report.count() == 4 and all("/type=purchase/" in f for f in read)
    plan = report._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "Scan json" in line]
    assert len(scans) == 1 and "type#" in scans[0].split("PartitionFilters:")[1] and "= purchase" in scans[0].split("PartitionFilters:")[1]
