"""What is known of each shopper, and which device wins a sale.

Both work on parsed events and count re-delivered copies once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import MICROS_PER_HOUR, utc_date
from shopflow.operators.prepare import PARSED_EVENTS_SQL
from shopflow.operators.quality import dedupe_events_by_transaction
from shopflow.schema import PURCHASE, UNIT_PRICE, VIEW


def shopper_profiles(events: DataFrame, unit_price: float = UNIT_PRICE) -> DataFrame:
    """One row per user: first and last visit, days, events, purchases and revenue, and the
    most frequent device and location (of equally frequent ones, the first in the alphabet).

    A user's events are added up before they are moved; what is moved holds the user's distinct
    days, devices and locations, not the events."""
    bought = F.count_if(F.col("event_type") == PURCHASE)
    return (
        dedupe_events_by_transaction(events.where(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.size(F.collect_set(utc_date("timestamp"))).cast("long").alias("active_days"),
            F.count(F.lit(1)).alias("events"),
            bought.alias("purchases"),
            (bought * unit_price).alias("revenue"),
            F.mode("device", True).alias("device"),
            F.mode("location", True).alias("location"),
        )
    )


def purchase_attribution(events: DataFrame, unit_price: float = UNIT_PRICE) -> DataFrame:
    """Purchases and revenue by the device of the credited view and of the purchase.  Credited
    is the user's latest view of the product up to the purchase; ``viewed`` is false without one.

    The views and purchases of a user and product are ordered hour by hour, and the last view
    of each hour is carried over to later ones, so that a crawler's views of one product are
    split between tasks."""
    usable = events.where(
        F.col("timestamp").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("event_type").isin(VIEW, PURCHASE)
    )
    pair, is_view = ["user_id", "product_id"], F.col("event_type") == VIEW
    micros = F.unix_micros("timestamp")
    rows = dedupe_events_by_transaction(usable).select(
        *pair, "transaction_id", "device", is_view.alias("is_view"), micros.alias("at"),
        F.floor(micros / MICROS_PER_HOUR).alias("hour"),
        F.when(is_view, F.struct(micros.alias("at"), "transaction_id", "device")).alias("view"),
    )
    # Views come before a purchase of the same instant.
    so_far = Window.partitionBy(*pair, "hour").orderBy("at", F.col("is_view").desc()).rowsBetween(Window.unboundedPreceding, 0)
    last = rows.groupBy(*pair, "hour").agg(F.max("view").alias("last"))
    before = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*pair, "hour", F.max("last").over(before).alias("carried"))
    purchases = rows.withColumn("same_hour", F.max("view").over(so_far)).where(~F.col("is_view")).join(carried, [*pair, "hour"])
    credited = F.coalesce("same_hour", "carried")
    return (
        purchases.groupBy(credited.isNotNull().alias("viewed"), credited["device"].alias("view_device"), F.col("device").alias("purchase_device"))
        .agg(F.count(F.lit(1)).alias("purchases"))
        .withColumn("revenue", F.col("purchases") * unit_price)
    )


# DuckDB queries stating the expected results.
_EVENTS_ONCE = f"SELECT DISTINCT ON (transaction_id) * FROM ({PARSED_EVENTS_SQL}) p"
SHOPPER_PROFILES_SQL = f"""
WITH e AS ({_EVENTS_ONCE} WHERE user_id IS NOT NULL),
d AS (SELECT DISTINCT ON (user_id) user_id, device FROM
        (SELECT user_id, device, count(*) AS n FROM e WHERE device IS NOT NULL GROUP BY ALL)
      ORDER BY user_id, n DESC, device),
l AS (SELECT DISTINCT ON (user_id) user_id, location FROM
        (SELECT user_id, location, count(*) AS n FROM e WHERE location IS NOT NULL GROUP BY ALL)
      ORDER BY user_id, n DESC, location)
SELECT user_id, min(timestamp), max(timestamp), count(DISTINCT timestamp::DATE)::BIGINT, count(*)::BIGINT,
       count(*) FILTER (event_type = 'purchase')::BIGINT, 50.0::DOUBLE * count(*) FILTER (event_type = 'purchase'),
       any_value(d.device), any_value(l.location)
FROM e LEFT JOIN d USING (user_id) LEFT JOIN l USING (user_id) GROUP BY user_id
"""
PURCHASE_ATTRIBUTION_SQL = f"""
WITH e AS ({_EVENTS_ONCE} WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT p.transaction_id, p.device AS purchase_device, count(v.transaction_id) > 0 AS viewed,
             arg_max_null(v.device, (v.timestamp, v.transaction_id)) AS view_device
      FROM e p LEFT JOIN e v ON v.user_id = p.user_id AND v.product_id = p.product_id
                            AND v.event_type = 'view' AND v.timestamp <= p.timestamp
      WHERE p.event_type = 'purchase' GROUP BY ALL)
SELECT viewed, view_device, purchase_device, count(*)::BIGINT, 50.0::DOUBLE * count(*) FROM c GROUP BY ALL
"""
