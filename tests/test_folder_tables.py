"""Streams read a table stored as one file and as a folder of files alike."""

import os

import pytest
from pyspark.sql import functions as F

from shopflow.operators.approx import approx_product_reach, approx_top_viewed_products
from shopflow.plans import streams


@pytest.fixture(scope="module")
def both(spark, data_root, tmp_path_factory):
    single = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("event_log", "event_messages"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return single, folder


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_product_event_counts,
        streams.stream_daily_revenue,
        streams.stream_dedupe_messages,
        streams.snapshot_product_counts,
        streams.snapshot_daily_revenue,
        streams.clickstream_ingest,
    ],
)
def test_folder_and_file_give_the_same_rows(spark, both, job):
    as_file, as_folder = (job(spark, tables) for tables in both)
    if "transaction_id" in as_file.columns:  # which copy of an event comes first may differ
        as_file, as_folder = (df.select("transaction_id", "product_id") for df in (as_file, as_folder))
    rows = [sorted(map(str, df.collect())) for df in (as_file, as_folder)]
    assert rows[0] == rows[1] and rows[0]


def test_equally_viewed_products_still_fill_the_top(spark):
    views = spark.range(5000).select(F.lit("view").alias("event_type"), F.col("id").cast("string").alias("product_id"))
    assert approx_top_viewed_products(views, k=10).count() == 10


def test_an_empty_user_id_is_a_user(spark):
    views = spark.createDataFrame([("view", "p", ""), ("view", "p", "a"), ("view", "p", None)], "event_type string, product_id string, user_id string")
    assert approx_product_reach(views).first().viewers == pytest.approx(2)
