"""Which products rise, and how much of each will be bought next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date
from shopflow.operators.prepare import PARSED_EVENTS_SQL
from shopflow.schema import PURCHASE, VIEW
from shopflow.workspace import stored

HORIZON_DAYS = 7
# A day counts half as much as one this many days later.
HALF_LIFE_DAYS = 14.0


def _daily_counts(events: DataFrame, event_type: str, name: str) -> DataFrame:
    """Events of one type per UTC date and product; rows without either are left out."""
    rows = events.where((F.col("event_type") == event_type) & F.col("timestamp").isNotNull())
    return (
        rows.where("product_id IS NOT NULL")
        .groupBy(utc_date("timestamp").alias("date"), "product_id")
        .agg(F.count(F.lit(1)).alias(name))
    )


def trending_products(events: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC date, the k products whose views rose most above their average of the
    seven days before, days without views included.  ``rise`` is seven times that
    difference, a whole number.  Products that did not rise are left out."""
    week = Window.partitionBy("product_id").orderBy(F.unix_date("date")).rangeBetween(-7, -1)
    counts = _daily_counts(events, VIEW, "views")
    rises = counts.withColumn("previous_views", F.coalesce(F.sum("views").over(week), F.lit(0))).withColumn(
        "rise", 7 * F.col("views") - F.col("previous_views")
    )
    best = Window.partitionBy("date").orderBy(F.desc("rise"), "product_id")
    return (
        rises.where("rise > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("date", "rank", "product_id", "views", "previous_views", "rise")
    )


def product_demand_forecast(
    events: DataFrame, first_date: dt.date, days: int = HORIZON_DAYS, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Expected purchases of each product on ``days`` dates from ``first_date`` on.

    A product's rate is its mean of purchases per day, in which recent days weigh
    more; it is multiplied by how busy the whole store is on that weekday.  Only events
    before ``first_date`` count.  The days of the history are those on which anything
    was bought, so one stray date long ago changes little."""
    start = F.lit(first_date)
    # Never zero, so that a history of very old days still has a mean.
    weight = F.greatest(F.pow(F.lit(0.5), F.datediff(start, F.col("date")) / half_life), F.lit(1e-200))
    bought = _daily_counts(events, PURCHASE, "purchases").where(F.col("date") < start)
    bought = stored(bought.withColumn("weight", weight), "demand")
    store = bought.groupBy("date").agg(F.sum("purchases").alias("purchases"), F.first("weight").alias("weight"))
    all_days = store.agg(F.sum("weight").alias("w"), F.sum(F.col("purchases") * F.col("weight")).alias("n"))
    history = all_days.first()
    mean = F.sum(F.col("purchases") * F.col("weight")) / F.sum("weight")
    weekdays = store.groupBy(F.weekday("date").alias("weekday")).agg((mean / F.lit(history.n) * F.lit(history.w)).alias("busy"))
    rates = bought.groupBy("product_id").agg((F.sum(F.col("purchases") * F.col("weight")) / F.lit(history.w)).alias("rate"))
    dates = F.sequence(start, F.date_add(start, days - 1))
    return (
        rates.withColumn("date", F.explode(dates))
        .withColumn("weekday", F.weekday("date"))
        .join(F.broadcast(weekdays), "weekday", "left")  # seven rows at most
        .select("product_id", "date", (F.col("rate") * F.coalesce("busy", F.lit(1.0))).alias("expected_purchases"))
    )


# DuckDB query stating the expected result.
TRENDING_PRODUCTS_SQL = f"""
WITH v AS (SELECT timestamp::DATE AS date, product_id, count(*) AS views FROM ({PARSED_EVENTS_SQL}) p
           WHERE event_type = 'view' AND timestamp IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT a.date, a.product_id, a.views, coalesce(sum(b.views), 0)::BIGINT AS previous_views
      FROM v a LEFT JOIN v b ON b.product_id = a.product_id AND b.date < a.date AND b.date >= a.date - 7
      GROUP BY ALL)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY 7 * views - previous_views DESC, product_id))::INTEGER AS rank,
       product_id, views, previous_views, 7 * views - previous_views AS rise
FROM r WHERE 7 * views > previous_views QUALIFY rank <= 10
"""
