"""Product journeys of a user: from view to cart to purchase of the same
product, in time order.

Each step takes the first time per (user, product) as an aggregate and joins
the next stage's events against one row per pair.  Aggregation is partial
before every shuffle, and a hot pair only ever meets a single row from the
other side, which adaptive execution can split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import seconds_between
from shopflow.operators.prepare import PARSED_EVENTS_SQL
from shopflow.schema import CART, PURCHASE, VIEW

PAIR = ["user_id", "product_id"]


def _usable(events: DataFrame, event_type: str) -> DataFrame:
    return events.where(
        (F.col("event_type") == event_type)
        & F.col("timestamp").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
    ).select(*PAIR, "timestamp")


def first_time(events: DataFrame, event_type: str, name: str) -> DataFrame:
    """Earliest event of a type per (user, product)."""
    return _usable(events, event_type).groupBy(*PAIR).agg(F.min("timestamp").alias(name))


def first_after(events: DataFrame, event_type: str, anchors: DataFrame, anchor: str, name: str) -> DataFrame:
    """Per pair of ``anchors``: the earliest ``event_type`` event at or after its anchor time."""
    return (
        _usable(events, event_type)
        .join(anchors, PAIR)
        .where(F.col("timestamp") >= F.col(anchor))
        .groupBy(*PAIR, anchor)
        .agg(F.min("timestamp").alias(name))
    )


def view_to_purchase_latency(events: DataFrame) -> DataFrame:
    """Per (user, product): first view, first purchase at or after it, and the
    seconds in between.  ``events`` has a parsed timestamp."""
    views = first_time(events, VIEW, "first_view")
    return first_after(events, PURCHASE, views, "first_view", "first_purchase").withColumn(
        "seconds", seconds_between("first_view", "first_purchase")
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per carted product: users who carted it and those who did not buy it at
    or after their first cart of it.  Carting pairs and buying pairs are
    flagged side by side and summed per product, so the first-cart aggregate
    is shuffled once and read by both branches.
    ``events`` has a parsed timestamp."""
    carts = first_time(events, CART, "first_cart")
    bought = first_after(events, PURCHASE, carts, "first_cart", "first_purchase")
    flags = carts.select(
        "product_id",
        F.when(F.col("first_cart").isNotNull(), 1).alias("carting"),
        F.lit(0).alias("buying"),
    ).unionByName(
        bought.select("product_id", F.lit(0).alias("carting"), F.lit(1).alias("buying"))
    )
    return (
        flags.groupBy("product_id")
        .agg(F.sum("carting").cast("long").alias("carting_users"), F.sum("buying").cast("long").alias("buying"))
        .select(
            "product_id",
            "carting_users",
            (F.col("carting_users") - F.col("buying")).alias("abandoning_users"),
            ((F.col("carting_users") - F.col("buying")) / F.col("carting_users")).cast("double").alias(
                "abandonment_rate"
            ),
        )
    )


def cross_device_purchases(events: DataFrame) -> DataFrame:
    """Per (user, product) bought on a device the user never viewed it on:
    the sorted device lists of its views and of its purchases.  Device sets
    per pair are small, so they are collected after partial aggregation."""
    etype = F.col("event_type")
    pairs = (
        events.where(
            etype.isin(VIEW, PURCHASE)
            & F.col("user_id").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col("device").isNotNull()
        )
        .groupBy(*PAIR)
        .agg(
            F.array_sort(F.collect_set(F.when(etype == VIEW, F.col("device")))).alias("view_devices"),
            F.array_sort(F.collect_set(F.when(etype == PURCHASE, F.col("device")))).alias("purchase_devices"),
        )
    )
    return pairs.where(
        (F.size("view_devices") > 0) & (F.size(F.array_except("purchase_devices", "view_devices")) > 0)
    )


# DuckDB queries stating the expected results.
_USABLE_SQL = f"""
SELECT * FROM ({PARSED_EVENTS_SQL}) p
WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
"""
VIEW_TO_PURCHASE_LATENCY_SQL = f"""
WITH u AS ({_USABLE_SQL}),
fv AS (SELECT user_id, product_id, min(timestamp) AS first_view FROM u
       WHERE event_type = 'view' GROUP BY ALL)
SELECT fv.user_id, fv.product_id, fv.first_view, min(u.timestamp) AS first_purchase,
       (epoch_us(min(u.timestamp)) - epoch_us(fv.first_view)) / 1e6::DOUBLE AS seconds
FROM fv JOIN u ON u.user_id = fv.user_id AND u.product_id = fv.product_id
WHERE u.event_type = 'purchase' AND u.timestamp >= fv.first_view
GROUP BY fv.user_id, fv.product_id, fv.first_view
"""
CART_ABANDONMENT_SQL = f"""
WITH u AS ({_USABLE_SQL}),
fc AS (SELECT user_id, product_id, min(timestamp) AS first_cart FROM u
       WHERE event_type = 'add_to_cart' GROUP BY ALL),
f AS (SELECT fc.*, EXISTS (SELECT 1 FROM u WHERE u.user_id = fc.user_id
                           AND u.product_id = fc.product_id AND u.event_type = 'purchase'
                           AND u.timestamp >= fc.first_cart) AS bought FROM fc)
SELECT product_id, count(*)::BIGINT AS carting_users,
       count(*) FILTER (WHERE NOT bought)::BIGINT AS abandoning_users,
       count(*) FILTER (WHERE NOT bought)::DOUBLE / count(*) AS abandonment_rate
FROM f GROUP BY product_id
"""
CROSS_DEVICE_PURCHASES_SQL = """
SELECT user_id, product_id,
       list_sort(list(DISTINCT device) FILTER (WHERE event_type = 'view')) AS view_devices,
       list_sort(list(DISTINCT device) FILTER (WHERE event_type = 'purchase')) AS purchase_devices
FROM event_log
WHERE event_type IN ('view', 'purchase') AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND device IS NOT NULL
GROUP BY user_id, product_id
HAVING count(*) FILTER (WHERE event_type = 'view') > 0
   AND len(list_filter(list(DISTINCT device) FILTER (WHERE event_type = 'purchase'),
                       lambda d: NOT list_contains(list(DISTINCT device) FILTER (WHERE event_type = 'view'), d))) > 0
"""
