"""Funnels: distinct users reaching each stage (view, add to cart, purchase).

Stages are counted independently unless the name says ``sequential``: a user
who bought without viewing still counts as a purchaser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date
from shopflow.operators.prepare import CLEAN_EVENTS_SQL, PARSED_EVENTS_SQL
from shopflow.schema import CART, PURCHASE, STAGES, VIEW

# Precision of the HyperLogLog sketches behind the approximate counts
# (log2 of the register count; 14 gives about 0.8% standard error).
HLL_LG_K = 14


def funnel_users(events: DataFrame) -> DataFrame:
    """Distinct users per event type, unknown types included."""
    return events.groupBy("event_type").agg(F.count_distinct("user_id").alias("unique_users"))


def funnel_stages(events: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Distinct users at each stage, in stage order; other types are left out."""
    return (
        events.where(F.col("event_type").isin(*stages))
        .groupBy("event_type")
        .agg(F.count_distinct("user_id").alias("unique_users"))
        .select(
            F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("event_type"))
            .cast("int")
            .alias("stage"),
            "event_type",
            "unique_users",
        )
        .orderBy("stage")
    )


def user_funnel_by(events: DataFrame, by: str, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Distinct users per value of ``by`` at each stage, 0 when none, and
    purchasing users over viewing users (null without viewers).

    Every value of ``by`` gets a row, even one seen only with other event
    types.  (by, stage, user) triples are made distinct first, with partial
    aggregation before the shuffle, and then counted per ``by``: no
    multi-distinct expansion of the input rows."""
    stage = F.when(F.col("event_type").isin(*stages), F.col("event_type"))
    triples = events.select(
        F.col(by),
        stage.alias("stage"),
        F.when(stage.isNotNull(), F.col("user_id")).alias("user"),
    ).distinct()
    counted = triples.groupBy(by).agg(
        *[
            F.count_if((F.col("stage") == s) & F.col("user").isNotNull()).alias(s)
            for s in stages
        ]
    )
    return counted.withColumn(
        "conversion_rate", F.try_divide(F.col(stages[-1]), F.col(stages[0])).cast("double")
    )


def device_user_funnel(events: DataFrame) -> DataFrame:
    return user_funnel_by(events, "device")


def location_user_funnel(events: DataFrame) -> DataFrame:
    return user_funnel_by(events, "location")


def daily_funnel(events: DataFrame) -> DataFrame:
    """Distinct users per UTC day and stage; ``events`` has a parsed timestamp."""
    return (
        events.where(F.col("timestamp").isNotNull() & F.col("event_type").isin(*STAGES))
        .groupBy(utc_date("timestamp").alias("date"), "event_type")
        .agg(F.count_distinct("user_id").alias("unique_users"))
    )


def approx_funnel_users(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct users per stage from mergeable HyperLogLog sketches."""
    return (
        events.where(F.col("event_type").isin(*STAGES))
        .groupBy("event_type")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)).cast("double").alias("unique_users"))
    )


def sequential_funnel(events: DataFrame) -> DataFrame:
    """Users who viewed a product, then carted that product, then bought it.

    Per (user, product): the first view (an aggregate, partial before the
    shuffle); cart and purchase events are joined once against one row per
    viewed pair and reduced to the first cart at or after the view and the
    last purchase.  Each pair's furthest stage is 1, 2 (a cart follows the
    view) or 3 (a purchase follows that cart); a user's stage is the
    furthest over their pairs, and one aggregation counts users at or
    beyond each stage.  Adaptive execution can split a hot pair's partition
    because the other join side holds one row per pair.
    ``events`` has a parsed timestamp."""
    usable = events.where(
        F.col("timestamp").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    pair = ["user_id", "product_id"]
    etype = F.col("event_type")
    first_view = usable.where(etype == VIEW).groupBy(*pair).agg(F.min("timestamp").alias("first_view"))
    later = (
        usable.where(etype.isin(CART, PURCHASE))
        .select(*pair, "event_type", "timestamp")
        .join(first_view, pair)
        .groupBy(*pair)
        .agg(
            F.min(F.when((etype == CART) & (F.col("timestamp") >= F.col("first_view")), F.col("timestamp"))).alias(
                "first_cart"
            ),
            F.max(F.when(etype == PURCHASE, F.col("timestamp"))).alias("last_purchase"),
        )
    )
    cart = F.col("first_cart").isNotNull()
    bought = cart & (F.col("last_purchase") >= F.col("first_cart"))
    later_reach = later.select(
        "user_id", (F.lit(1) + cart.cast("int") + F.coalesce(bought, F.lit(False)).cast("int")).alias("reach")
    )
    # Referencing first_view keeps this branch's aggregate identical to the
    # joined one, so both read a single shuffle of the views.
    viewed = first_view.select("user_id", F.when(F.col("first_view").isNotNull(), 1).alias("reach"))
    reach = viewed.unionByName(later_reach)
    per_user = reach.groupBy("user_id").agg(F.max("reach").alias("reach"))
    totals = per_user.agg(
        *[F.count_if(F.col("reach") >= i).alias(f"s{i}") for i in (1, 2, 3)]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("stage"), F.lit(name).alias("event_type"), F.col(f"s{i}").alias("users"))
                for i, name in ((1, VIEW), (2, CART), (3, PURCHASE))
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.stage", "r.event_type", "r.users")


# DuckDB queries stating the expected results.

FUNNEL_USERS_SQL = f"""
SELECT event_type, count(DISTINCT user_id)::BIGINT AS unique_users
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY event_type
"""
FUNNEL_STAGES_SQL = """
SELECT CASE event_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 ELSE 3 END::INTEGER AS stage,
       event_type, count(DISTINCT user_id)::BIGINT AS unique_users
FROM event_log WHERE event_type IN ('view', 'add_to_cart', 'purchase')
GROUP BY event_type ORDER BY stage
"""


def _user_funnel_sql(key: str) -> str:
    return f"""
SELECT {key},
       count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END)::BIGINT AS "view",
       count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN user_id END)::BIGINT AS add_to_cart,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END)::BIGINT AS purchase,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END)::DOUBLE
         / nullif(count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END), 0)
         AS conversion_rate
FROM event_log GROUP BY {key}
"""


DEVICE_USER_FUNNEL_SQL = _user_funnel_sql("device")
LOCATION_USER_FUNNEL_SQL = _user_funnel_sql("location")
DAILY_FUNNEL_SQL = f"""
SELECT timestamp::DATE AS date, event_type, count(DISTINCT user_id)::BIGINT AS unique_users
FROM ({PARSED_EVENTS_SQL}) p
WHERE timestamp IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'purchase')
GROUP BY 1, 2
"""
# Exact distinct users per stage, the quantity the sketches estimate.
STAGE_DISTINCT_USERS_SQL = """
SELECT event_type, count(DISTINCT user_id)::DOUBLE AS unique_users
FROM event_log WHERE event_type IN ('view', 'add_to_cart', 'purchase') GROUP BY event_type
"""
SEQUENTIAL_FUNNEL_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_EVENTS_SQL}) x
           WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL),
fv AS (SELECT user_id, product_id, min(timestamp) AS fv FROM p WHERE event_type = 'view'
       GROUP BY ALL),
fc AS (SELECT c.user_id, c.product_id, min(c.timestamp) AS fc
       FROM p c JOIN fv ON c.user_id = fv.user_id AND c.product_id = fv.product_id
       WHERE c.event_type = 'add_to_cart' AND c.timestamp >= fv.fv GROUP BY ALL),
bu AS (SELECT DISTINCT b.user_id
       FROM p b JOIN fc ON b.user_id = fc.user_id AND b.product_id = fc.product_id
       WHERE b.event_type = 'purchase' AND b.timestamp >= fc.fc)
SELECT 1 AS stage, 'view' AS event_type, (SELECT count(DISTINCT user_id) FROM fv)::BIGINT AS users
UNION ALL SELECT 2, 'add_to_cart', (SELECT count(DISTINCT user_id) FROM fc)::BIGINT
UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM bu)::BIGINT
"""
