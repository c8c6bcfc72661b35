"""The three report pipelines: event analysis, product conversion and
product insights.  Each reads the archive once per shared aggregate, writes
its reports and returns them as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.time import utc_hour_start
from shopflow.operators.activity import event_summary, hourly_trend, top_viewed_by_location
from shopflow.operators.funnel import funnel_users
from shopflow.operators.prepare import clean_events, parse_events
from shopflow.schema import CART, PURCHASE, VIEW
from shopflow.sources.files import write_report

TOP_K = 10
RARE_PURCHASES = 5


def event_analysis_report(
    spark: SparkSession, raw: DataFrame, revenue_file: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Clean the archive, profile it, count users per event type, find each
    location's most viewed product; export the funnel and the top products
    as CSV and return every part, the revenue file included.

    The three parts come from one scan: grouping sets count the cleaned
    rows, the distinct (event type, user) pairs and the views per
    (location, product) in one aggregation, which is written once."""
    clean = clean_events(raw)
    keys = ["event_type", "user_id", "location", "product_id"]
    levels = clean.groupingSets([["event_type", "user_id"], ["location", "product_id"], []], *keys).agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_type") == VIEW).alias("views"),
    )
    levels.write.mode("overwrite").parquet(f"{out_dir}/levels")
    stored = spark.read.parquet(f"{out_dir}/levels")
    # grouping_id bits (event_type, user_id, location, product_id)
    pairs, places, total = stored.where("level = 3"), stored.where("level = 12"), stored.where("level = 15")
    profile = total.select(
        F.col("rows").alias("record_count"), F.array(*[F.lit(c) for c in clean.columns]).alias("columns")
    )
    funnel = pairs.groupBy("event_type").agg(F.count(F.lit(1)).alias("unique_users"))
    counts = places.where(F.col("views") > 0).select("location", "product_id", F.col("views").alias("count"))
    w = Window.partitionBy("location").orderBy(F.desc("count"), F.asc_nulls_last("product_id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") == 1)
    profile.write.mode("overwrite").json(f"{out_dir}/profile")
    write_report(funnel, f"{out_dir}/funnel_data")
    write_report(top, f"{out_dir}/top_products")
    write_report(revenue_file, f"{out_dir}/daily_revenue", sort_by=["date"])
    return {"profile": profile, "funnel": funnel, "top_products": top, "daily_revenue": revenue_file}


def _conversion_of(level: DataFrame, key: str, base: str = "view_count") -> DataFrame:
    return (
        level.where(F.col(base) > 0)
        .select(
            F.col(key),
            F.col(base),
            F.when(F.col(key).isNotNull(), F.col("purchases")).otherwise(F.lit(0)).cast("long").alias(
                "purchase_count"
            ),
        )
        .withColumn("conversion_rate", (F.col("purchase_count") / F.col(base)).cast("double"))
    )


def store_reports(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Distinct users per event type and each location's most viewed product, each as
    one CSV; events per hour of day and type; and the summary by product, location
    and device.

    The summary reads the archive once.  The other reports share a second scan: grouping
    sets count its events per user, per location and product, and per hour, each by type."""
    # Only views count per location and product, so that other events make no groups there.
    viewed = {c: F.when(F.col("event_type") == VIEW, F.col(c)) for c in ("location", "product_id")}
    events = parse_events(raw).withColumns(viewed | {"timestamp": utc_hour_start("timestamp")})
    keys = ["event_type", "user_id", "location", "product_id", "timestamp"]
    sets = [["event_type", "user_id"], ["event_type", "location", "product_id"], ["event_type", "timestamp"]]
    levels = events.groupingSets(sets, *keys).agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("events"))
    levels.write.mode("overwrite").partitionBy("level").parquet(f"{out_dir}/levels")
    stored = spark.read.schema(levels.schema).parquet(f"{out_dir}/levels")
    # grouping_id bits (event_type, user_id, location, product_id, timestamp)
    parts = {
        "funnel": funnel_users(stored.where("level = 7")),
        "top_products": top_viewed_by_location(stored.where("level = 9"), per_row="events"),
        "hourly_trend": hourly_trend(stored.where("level = 14"), per_row="events"),
    }
    for name, part in parts.items():
        write_report(part, f"{out_dir}/{name}")
    event_summary(raw).write.parquet(f"{out_dir}/summary")
    return parts | {"summary": spark.read.parquet(f"{out_dir}/summary")}


def product_conversion_report(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """View-to-purchase conversion per product, the ten best and worst, and
    the same per location and per device.

    One scan of the archive feeds all three levels through grouping sets;
    the small combined aggregate is written once and every report is read
    from it."""
    etype = F.col("event_type")
    levels = (
        raw.where(etype.isin(VIEW, PURCHASE))
        .groupingSets([["product_id"], ["location"], ["device"]], "product_id", "location", "device")
        .agg(
            F.grouping_id().alias("level"),
            F.count_if(etype == VIEW).alias("view_count"),
            F.count_if(etype == PURCHASE).alias("purchases"),
        )
    )
    levels.write.mode("overwrite").parquet(f"{out_dir}/conversion_levels")
    stored = spark.read.parquet(f"{out_dir}/conversion_levels")
    # grouping_id bits (product_id, location, device): 0b011 = by product.
    by_product = _conversion_of(stored.where(F.col("level") == 3), "product_id")
    by_location = _conversion_of(stored.where(F.col("level") == 5), "location")
    by_device = _conversion_of(stored.where(F.col("level") == 6), "device")
    reports = {
        "product_conversion": by_product,
        "top_converting": by_product.orderBy(F.desc("conversion_rate"), F.asc_nulls_last("product_id")).limit(TOP_K),
        "bottom_converting": by_product.orderBy(F.asc("conversion_rate"), F.asc_nulls_last("product_id")).limit(TOP_K),
        "location_conversion": by_location.orderBy(F.desc("conversion_rate"), F.asc_nulls_last("location")),
        "device_conversion": by_device.orderBy(F.desc("conversion_rate"), F.asc_nulls_last("device")),
    }
    for name in ("top_converting", "bottom_converting", "location_conversion", "device_conversion"):
        write_report(reports[name], f"{out_dir}/{name}")
    return reports


def product_insights_report(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Most viewed products nobody bought, most carted products bought fewer
    than five times and the best cart-to-purchase converters, all from one
    per-product aggregate written once."""
    etype = F.col("event_type")
    key_ok = F.col("product_id").isNotNull()
    counts = (
        raw.where(etype.isin(VIEW, CART, PURCHASE))
        .groupBy("product_id")
        .agg(
            F.count_if(etype == VIEW).alias("view_count"),
            F.count_if(etype == CART).alias("cart_count"),
            F.count_if((etype == PURCHASE) & key_ok).alias("purchase_count"),
        )
    )
    counts.write.mode("overwrite").parquet(f"{out_dir}/product_counts")
    stored = spark.read.parquet(f"{out_dir}/product_counts")
    never = (
        stored.where((F.col("view_count") > 0) & (F.col("purchase_count") == 0))
        .select("product_id", "view_count", "purchase_count")
        .orderBy(F.desc("view_count"), F.asc_nulls_last("product_id"))
        .limit(TOP_K)
    )
    carted = stored.where(F.col("cart_count") > 0)
    rare = (
        carted.where(F.col("purchase_count") < RARE_PURCHASES)
        .select("product_id", "cart_count", "purchase_count")
        .orderBy(F.desc("cart_count"), F.asc_nulls_last("product_id"))
        .limit(TOP_K)
    )
    best = (
        carted.select(
            "product_id",
            "cart_count",
            "purchase_count",
            (F.col("purchase_count") / F.col("cart_count")).cast("double").alias("conversion_rate"),
        )
        .orderBy(F.desc("conversion_rate"), F.asc_nulls_last("product_id"))
        .limit(TOP_K)
    )
    reports = {"viewed_never_purchased": never, "carted_rarely_purchased": rare, "cart_conversion": best}
    for name, df in reports.items():
        write_report(df, f"{out_dir}/{name}")
    return reports
