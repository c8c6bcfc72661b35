"""Distinct shoppers over any range of days, from one small summary per day.

A summary holds Theta sketches: samples of hashed user ids that can be united over days
and intersected between stages without reading an event again.  A sketch of 2^13 entries
estimates within about 1%, and is exact for fewer users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date
from shopflow.schema import PURCHASE, VIEW

SKETCH_BITS = 13
WINDOW_DAYS = (7, 30)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """(date, users, viewers, buyers): sketches of each UTC day's users (parsed events).
    Events without a time or user are left out."""
    known = events.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    # Empty ids are users too, but sketches skip empty text.
    user, etype = F.concat(F.lit("u"), "user_id"), F.col("event_type")
    return known.groupBy(utc_date("timestamp").alias("date")).agg(
        F.theta_sketch_agg(user, SKETCH_BITS).alias("users"),
        F.theta_sketch_agg(F.when(etype == VIEW, user), SKETCH_BITS).alias("viewers"),
        F.theta_sketch_agg(F.when(etype == PURCHASE, user), SKETCH_BITS).alias("buyers"),
    )


def _estimates(users: Column, viewers: Column, buyers: Column) -> list[Column]:
    both = F.theta_intersection(viewers, buyers)
    return [
        F.theta_sketch_estimate(sketch).cast("double").alias(name)
        for sketch, name in ((users, "active_users"), (buyers, "buyers"), (both, "viewing_buyers"))
    ]


def users_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row: users, buyers, and users who both viewed and bought, from ``first`` to
    ``last`` (inclusive dates).  Without any summary in the range, all are 0."""
    days = summaries.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    united = days.agg(*[F.theta_union_agg(c, SKETCH_BITS).alias(c) for c in ("users", "viewers", "buyers")])
    return united.select(*_estimates(F.col("users"), F.col("viewers"), F.col("buyers")))


def rolling_active_users(summaries: DataFrame, window_days: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """For each day with a summary and each window length, the same figures over the days of
    the window that ends with it.  There is one row per day, so one task can hold them all."""
    found = []
    for days in window_days:
        ending = Window.orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
        united = summaries.select("date", *[F.theta_union_agg(c, SKETCH_BITS).over(ending).alias(c) for c in ("users", "viewers", "buyers")])
        found.append(united.select("date", F.lit(days).alias("window_days"), *_estimates(F.col("users"), F.col("viewers"), F.col("buyers"))))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def exact_rolling_users_sql(parsed_events: str) -> str:
    """DuckDB: the exact figures, for a query of parsed events."""
    return f"""
WITH e AS (SELECT DISTINCT timestamp::DATE AS day, user_id, event_type FROM ({parsed_events}) p
           WHERE timestamp IS NOT NULL AND user_id IS NOT NULL),
w AS (SELECT DISTINCT d.day AS date, n.n AS window_days FROM e d, (VALUES (7), (30)) n(n)),
u AS (SELECT date, window_days, user_id, bool_or(coalesce(event_type = 'view', false)) AS v,
             bool_or(coalesce(event_type = 'purchase', false)) AS b
      FROM w JOIN e ON e.day <= date AND e.day > date - window_days GROUP BY ALL)
SELECT date, window_days, count(*)::DOUBLE AS active_users, count(*) FILTER (b)::DOUBLE AS buyers,
       count(*) FILTER (v AND b)::DOUBLE AS viewing_buyers, count(*) FILTER (v OR b)::DOUBLE AS either
FROM u GROUP BY ALL
"""
