"""Returning users: new versus returning per day, cohort retention and
repeat purchasers.  All work on distinct (user, day) pairs, which are
bounded by days per user however many events a user has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date
from shopflow.operators.prepare import PARSED_EVENTS_SQL
from shopflow.schema import PURCHASE

RETENTION_DAYS = 7


def active_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, date) pairs with the user's first date alongside."""
    days = (
        events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", utc_date("timestamp").alias("date"))
        .distinct()
    )
    return days.withColumn("first_date", F.min("date").over(Window.partitionBy("user_id")))


def new_vs_returning_users_daily(events: DataFrame) -> DataFrame:
    return (
        active_days(events)
        .groupBy("date")
        .agg(
            F.count_if(F.col("date") == F.col("first_date")).alias("new_users"),
            F.count_if(F.col("date") > F.col("first_date")).alias("returning_users"),
        )
    )


def user_retention_cohorts(events: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Per first-seen day and offset 0..days: cohort size and users active
    again on that offset, zeros included."""
    a = active_days(events).withColumn("day_offset", F.datediff("date", "first_date"))
    active = (
        a.where(F.col("day_offset") <= days)
        .groupBy(F.col("first_date").alias("cohort_date"), "day_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohorts = (
        active.where(F.col("day_offset") == 0)
        .select("cohort_date", F.col("active_users").alias("cohort_users"))
        .withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(days))))
    )
    return cohorts.join(active, ["cohort_date", "day_offset"], "left").select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_users",
        F.coalesce("active_users", F.lit(0)).alias("active_users"),
    )


def repeat_purchasers(events: DataFrame) -> DataFrame:
    """Users whose purchases fall on at least two UTC dates."""
    return (
        events.where(
            (F.col("event_type") == PURCHASE)
            & F.col("user_id").isNotNull()
            & F.col("timestamp").isNotNull()
        )
        .groupBy("user_id")
        .agg(
            F.count_distinct(utc_date("timestamp")).alias("purchase_days"),
            F.count(F.lit(1)).alias("purchases"),
        )
        .where(F.col("purchase_days") >= 2)
    )


# DuckDB queries stating the expected results.
_ACTIVE_DAYS_SQL = f"""
SELECT user_id, date, min(date) OVER (PARTITION BY user_id) AS first_date
FROM (SELECT DISTINCT user_id, timestamp::DATE AS date FROM ({PARSED_EVENTS_SQL}) p
      WHERE user_id IS NOT NULL AND timestamp IS NOT NULL) d
"""
NEW_VS_RETURNING_USERS_DAILY_SQL = f"""
SELECT date, count(*) FILTER (WHERE date = first_date)::BIGINT AS new_users,
       count(*) FILTER (WHERE date > first_date)::BIGINT AS returning_users
FROM ({_ACTIVE_DAYS_SQL}) a GROUP BY date
"""
USER_RETENTION_COHORTS_SQL = f"""
WITH a AS ({_ACTIVE_DAYS_SQL}),
c AS (SELECT first_date AS cohort_date, count(DISTINCT user_id) AS n FROM a GROUP BY 1)
SELECT c.cohort_date, o.day_offset::INTEGER AS day_offset, c.n::BIGINT AS cohort_users,
       (SELECT count(DISTINCT a.user_id) FROM a
        WHERE a.first_date = c.cohort_date AND a.date = c.cohort_date + o.day_offset::INTEGER)::BIGINT
         AS active_users
FROM c CROSS JOIN range(0, 8) o(day_offset)
"""
REPEAT_PURCHASERS_SQL = f"""
SELECT user_id, count(DISTINCT timestamp::DATE)::BIGINT AS purchase_days,
       count(*)::BIGINT AS purchases
FROM ({PARSED_EVENTS_SQL}) p
WHERE event_type = 'purchase' AND user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT timestamp::DATE) >= 2
"""
