"""Event counts by product, place, hour and day; per-user activity and histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date, utc_hour
from shopflow.operators.prepare import CLEAN_EVENTS_SQL, PARSED_EVENTS_SQL
from shopflow.schema import CART, PURCHASE, UNIT_PRICE, VIEW


def _ranked_within(df: DataFrame, group: str, metric: str, key: str, n: int) -> DataFrame:
    """Keep the n best rows per group: metric descending, key ascending (nulls
    last), numbered 1, 2, 3 without gaps.  Comparing the row number with a
    literal lets Spark cut each group to n rows before the shuffle."""
    w = Window.partitionBy(group).orderBy(F.desc(metric), F.asc_nulls_last(key))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def _number_of_events(per_row: str | None) -> Column:
    """How many events a group has: its rows, or the sum of the column ``per_row``
    where the rows stand for several events each."""
    return F.sum(per_row) if per_row else F.count(F.lit(1))


def top_viewed_by_location(events: DataFrame, n: int = 1, per_row: str | None = None) -> DataFrame:
    """Most viewed products of each location, with their rank (cleaned events).  ``per_row``
    names the column that says how many events a row stands for, if not one."""
    counts = (
        events.where(F.col("event_type") == VIEW)
        .groupBy("location", "product_id")
        .agg(_number_of_events(per_row).alias("count"))
    )
    return _ranked_within(counts, "location", "count", "product_id", n).select(
        "location", "product_id", "count", "rank"
    )


def top_purchased_products_by_location(events: DataFrame, n: int = 3) -> DataFrame:
    """The n most purchased products of each (non-null) location."""
    counts = (
        events.where((F.col("event_type") == PURCHASE) & F.col("location").isNotNull())
        .groupBy("location", "product_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return _ranked_within(counts, "location", "purchases", "product_id", n).select(
        "location", "rank", "product_id", "purchases"
    )


def purchases_by_location(events: DataFrame) -> DataFrame:
    """Purchase events per location, largest first."""
    return (
        events.where(F.col("event_type") == PURCHASE)
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("total_purchases"))
        .orderBy(F.desc("total_purchases"), F.asc_nulls_last("location"))
    )


def hourly_trend(events: DataFrame, per_row: str | None = None) -> DataFrame:
    """Events per UTC hour of day and type, pooled over dates (parsed events).  ``per_row``
    names the column that says how many events a row stands for, if not one."""
    return (
        events.groupBy(utc_hour("timestamp").alias("hour"), "event_type")
        .agg(_number_of_events(per_row).alias("count"))
        .orderBy("hour", "event_type")
    )


def hourly_trend_by_date(events: DataFrame) -> DataFrame:
    """Events per UTC date, hour and type, days kept apart (parsed events)."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(
            utc_date("timestamp").alias("date"), utc_hour("timestamp").alias("hour"), "event_type"
        )
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events per UTC date (null when unparseable) and type (parsed events)."""
    return events.groupBy(utc_date("timestamp").alias("date"), "event_type").agg(
        F.count(F.lit(1)).alias("count")
    )


def product_event_counts(events: DataFrame) -> DataFrame:
    """Events per product and type; serves batch and streaming alike."""
    return events.groupBy("product_id", "event_type").agg(F.count(F.lit(1)).alias("count"))


def product_event_counts_daily(events: DataFrame) -> DataFrame:
    """Events per UTC date, product and type (parsed events)."""
    return events.groupBy(utc_date("timestamp").alias("date"), "product_id", "event_type").agg(
        F.count(F.lit(1)).alias("count")
    )


def most_active_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most events, with their stage counts."""
    etype = F.col("event_type")
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(etype == VIEW).alias("views"),
            F.count_if(etype == CART).alias("carts"),
            F.count_if(etype == PURCHASE).alias("purchases"),
        )
        .orderBy(F.desc("events"), F.asc("user_id"))
        .limit(k)
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and events per UTC date (parsed events)."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count(F.lit(1)).alias("events"),
        )
    )


# Sort key of a day chunk in a history; null times sort first.
_NULL_DAY = -(2**31)


def user_daily_histories(events: DataFrame) -> DataFrame:
    """Each user's events per UTC date, in time order then id: the bounded
    form of a history, one row per user and day (no row for events without a
    parseable time).  ``events`` has a parsed timestamp."""
    element = F.struct("timestamp", "transaction_id", "event_type", "product_id")
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy("user_id", utc_date("timestamp").alias("date"))
        .agg(F.sort_array(F.collect_list(element)).alias("events"))
    )


def user_histories(events: DataFrame) -> DataFrame:
    """Every event of each user, ordered by time (nulls first), then id.

    The sort is done per (user, day) chunk, in parallel, and the chunks are
    then concatenated in day order, so a heavy user's events are not sorted
    in one task.  The result still holds a user's whole history in one row;
    for heavy users over long periods prefer ``user_histories_by_date_range``.
    ``events`` has a parsed timestamp."""
    element = F.struct("timestamp", "transaction_id", "event_type", "product_id")
    day_key = F.coalesce(F.unix_date(utc_date("timestamp")), F.lit(_NULL_DAY))
    chunks = events.groupBy("user_id", day_key.alias("day")).agg(
        F.sort_array(F.collect_list(element)).alias("chunk")
    )
    return chunks.groupBy("user_id").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("day", "chunk"))), lambda c: c["chunk"]
            )
        ).alias("events")
    )


def user_histories_by_date_range(events: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """``user_histories`` restricted to events on UTC dates from_date..to_date."""
    day = utc_date("timestamp")
    return user_histories(
        events.where(
            day.between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
        )
    )


def daily_store_metrics(events: DataFrame, unit_price: float = UNIT_PRICE) -> DataFrame:
    """Per UTC date: events, active users, stage counts and revenue (parsed events).

    Rows are first added up per date and user, which makes distinct users a plain count.
    Events without a time are left out by their count, which is 0: a condition on the time
    itself would be moved to the scan, and every time would be parsed twice."""
    etype = F.col("event_type")
    stages = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
    per_user = events.groupBy(utc_date("timestamp").alias("date"), "user_id").agg(
        F.count("timestamp").alias("events"), *[F.count_if(etype == s).alias(name) for name, s in stages.items()]
    )
    return (
        per_user.groupBy("date")
        .agg(F.sum("events").alias("events"), F.count("user_id").alias("active_users"), *[F.sum(n).alias(n) for n in stages])
        .where("events > 0")
        .withColumn("revenue", F.col("purchases") * F.lit(unit_price))
    )


SUMMARY_DIMENSIONS = {"product": "product_id", "location": "location", "device": "device"}


def event_summary(events: DataFrame) -> DataFrame:
    """Stage counts, viewers and buyers of the whole store ('all') and of each product,
    location and device; a missing value is a group of its own."""
    etype = F.col("event_type")
    values = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"))]
    values += [F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in SUMMARY_DIMENSIONS.items()]
    stages = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
    # Added up per user first, so that viewers and buyers are plain counts.
    per_user = (
        events.select("user_id", "event_type", F.explode(F.array(*values)).alias("v"))
        .groupBy("v.dimension", "v.value", "user_id")
        .agg(*[F.count_if(etype == s).alias(name) for name, s in stages.items()])
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("dimension", "value").agg(
        *[F.sum(name).alias(name) for name in stages],
        F.count_if(known & (F.col("views") > 0)).alias("viewers"),
        F.count_if(known & (F.col("purchases") > 0)).alias("buyers"),
    )


# DuckDB queries stating the expected results.
def event_summary_sql(source: str) -> str:
    parts = [("all", "NULL"), *SUMMARY_DIMENSIONS.items()]
    rows = " UNION ALL ".join(f"SELECT '{d}' AS dimension, {c} AS value, user_id, event_type FROM e" for d, c in parts)
    return f"""
WITH e AS ({source}), r AS ({rows})
SELECT dimension, value, count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view')::BIGINT AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers
FROM r GROUP BY 1, 2
"""


def _top_n_per_location_sql(source: str, event: str, metric: str, n: int, extra: str) -> str:
    return f"""
SELECT location, product_id, {metric}, rank FROM (
  SELECT location, product_id, count(*)::BIGINT AS {metric},
         (row_number() OVER (PARTITION BY location
                             ORDER BY count(*) DESC, product_id ASC NULLS LAST))::INTEGER AS rank
  FROM ({source}) s WHERE event_type = '{event}' {extra}
  GROUP BY location, product_id) r
WHERE rank <= {n}
"""


TOP_VIEWED_BY_LOCATION_SQL = _top_n_per_location_sql(CLEAN_EVENTS_SQL, "view", "count", 1, "")
TOP_PURCHASED_PRODUCTS_BY_LOCATION_SQL = f"""
SELECT location, rank, product_id, purchases FROM ({_top_n_per_location_sql(
    'SELECT * FROM event_log', 'purchase', 'purchases', 3, 'AND location IS NOT NULL')}) t
"""
PURCHASES_BY_LOCATION_SQL = """
SELECT location, count(*)::BIGINT AS total_purchases FROM event_log
WHERE event_type = 'purchase' GROUP BY location
ORDER BY total_purchases DESC, location ASC NULLS LAST
"""
HOURLY_TREND_SQL = f"""
SELECT hour(timestamp)::INTEGER AS hour, event_type, count(*)::BIGINT AS count
FROM ({PARSED_EVENTS_SQL}) p GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""
HOURLY_TREND_BY_DATE_SQL = f"""
SELECT timestamp::DATE AS date, hour(timestamp)::INTEGER AS hour, event_type, count(*)::BIGINT AS count
FROM ({PARSED_EVENTS_SQL}) p WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
"""
DAILY_EVENT_COUNTS_SQL = f"""
SELECT timestamp::DATE AS date, event_type, count(*)::BIGINT AS count
FROM ({PARSED_EVENTS_SQL}) p GROUP BY 1, 2
"""
PRODUCT_EVENT_COUNTS_SQL = """
SELECT product_id, event_type, count(*)::BIGINT AS count FROM event_log GROUP BY 1, 2
"""
PRODUCT_EVENT_COUNTS_DAILY_SQL = f"""
SELECT timestamp::DATE AS date, product_id, event_type, count(*)::BIGINT AS count
FROM ({PARSED_EVENTS_SQL}) p GROUP BY 1, 2, 3
"""
MOST_ACTIVE_USERS_SQL = """
SELECT user_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM event_log WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY events DESC, user_id ASC LIMIT 10
"""
DAILY_ACTIVE_USERS_SQL = f"""
SELECT timestamp::DATE AS date, count(DISTINCT user_id)::BIGINT AS active_users,
       count(*)::BIGINT AS events
FROM ({PARSED_EVENTS_SQL}) p WHERE timestamp IS NOT NULL GROUP BY 1
"""
USER_DAILY_HISTORIES_SQL = f"""
SELECT user_id, timestamp::DATE AS date,
       list({{'timestamp': timestamp, 'transaction_id': transaction_id,
              'event_type': event_type, 'product_id': product_id}}
            ORDER BY timestamp ASC NULLS FIRST, transaction_id ASC NULLS FIRST,
                     event_type ASC NULLS FIRST, product_id ASC NULLS FIRST) AS events
FROM ({PARSED_EVENTS_SQL}) p WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""
USER_HISTORIES_SQL = f"""
SELECT user_id,
       list({{'timestamp': timestamp, 'transaction_id': transaction_id,
              'event_type': event_type, 'product_id': product_id}}
            ORDER BY timestamp ASC NULLS FIRST, transaction_id ASC NULLS FIRST,
                     event_type ASC NULLS FIRST, product_id ASC NULLS FIRST) AS events
FROM ({PARSED_EVENTS_SQL}) p GROUP BY user_id
"""
