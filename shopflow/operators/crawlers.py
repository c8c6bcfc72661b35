"""Users who behave as programs do: they read a shop without ever buying, or faster than a person can."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import MICROS_PER_HOUR
from shopflow.schema import CART, PURCHASE, VIEW

# A person reads one product in 10 seconds at best, all hour long.
MAX_VIEWS_PER_HOUR = 360
# With this many carts and purchases to be expected, chance alone does not leave almost none.
MIN_EXPECTED_ACTIONS = 20.0
MAX_SHARE_OF_EXPECTED = 0.05


def crawler_users(
    events: DataFrame, max_views_per_hour: int = MAX_VIEWS_PER_HOUR,
    min_expected: float = MIN_EXPECTED_ACTIONS, max_share: float = MAX_SHARE_OF_EXPECTED,
) -> DataFrame:
    """(user_id, views, actions, expected_actions, peak_hour_views, reasons) of each crawler.

    ``actions`` are carts and purchases; ``expected_actions`` is what the user's views
    would bring at the whole store's rate.  Reasons: 'never_buys' where at least
    ``min_expected`` are expected and no more than ``max_share`` of them happened;
    'too_fast' above ``max_views_per_hour`` views in one clock hour.  Events
    without a user are left out; those without a time count for no hour."""
    etype = F.col("event_type")
    hour = F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_HOUR))
    # Counts per hour first: a crawler's events are then added up by many tasks.
    hourly = events.where(F.col("user_id").isNotNull() & etype.isin(VIEW, CART, PURCHASE)).groupBy("user_id", hour.alias("hour")).agg(
        F.count_if(etype == VIEW).alias("views"), F.count_if(etype != VIEW).alias("actions")
    )
    users = hourly.groupBy("user_id").agg(
        F.sum("views").alias("views"),
        F.sum("actions").alias("actions"),
        F.coalesce(F.max(F.when(F.col("hour").isNotNull(), F.col("views"))), F.lit(0)).alias("peak_hour_views"),
    )
    store = events.where("user_id IS NOT NULL").agg(
        F.count_if(etype.isin(CART, PURCHASE)) / F.greatest(F.count_if(etype == VIEW), F.lit(1))
    )
    expected = F.col("views") * store.scalar()
    reasons = F.array_compact(
        F.array(
            F.when(
                (F.col("expected_actions") >= min_expected) & (F.col("actions") <= max_share * F.col("expected_actions")),
                F.lit("never_buys"),
            ),
            F.when(F.col("peak_hour_views") > max_views_per_hour, F.lit("too_fast")),
        )
    )
    return (
        users.withColumn("expected_actions", expected)
        .select("user_id", "views", "actions", "expected_actions", "peak_hour_views", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )
