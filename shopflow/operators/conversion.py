"""Conversion rates: purchase events per view (or per cart) event, by product,
location, device or hour, and the product lists derived from them.

Every variant is one scan and one aggregation: the events of the two types
are counted side by side with ``count_if`` instead of two aggregates joined
back together.  A null key forms a group of its own but never counts
purchases, exactly as a left join of the two counts would behave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date, utc_hour
from shopflow.operators.prepare import PARSED_EVENTS_SQL
from shopflow.schema import CART, PURCHASE, VIEW


def conversion(
    events: DataFrame,
    by: str | list[str],
    base: str = VIEW,
    target: str = PURCHASE,
    base_name: str = "view_count",
    target_name: str = "purchase_count",
    with_rate: bool = True,
) -> DataFrame:
    """Per value of ``by`` (one column or several) with at least one ``base``
    event: base events, target events (0 for a group with a null key) and
    target / base as ``conversion_rate``."""
    etype = F.col("event_type")
    keys = [by] if isinstance(by, str) else list(by)
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    out = (
        events.where(etype.isin(base, target))
        .groupBy(*keys)
        .agg(
            F.count_if(etype == base).alias(base_name),
            F.count_if((etype == target) & keyed).alias(target_name),
        )
        .where(F.col(base_name) > 0)
    )
    if with_rate:
        out = out.withColumn(
            "conversion_rate", F.try_divide(F.col(target_name), F.col(base_name)).cast("double")
        )
    return out


def _top(df: DataFrame, metric: Column, key: str, k: int) -> DataFrame:
    return df.orderBy(metric, F.asc_nulls_last(key)).limit(k)


def product_conversion(events: DataFrame) -> DataFrame:
    """View-to-purchase conversion of every viewed product."""
    return conversion(events, "product_id")


def top_converting_products(events: DataFrame, k: int = 10) -> DataFrame:
    return _top(product_conversion(events), F.desc("conversion_rate"), "product_id", k)


def bottom_converting_products(events: DataFrame, k: int = 10) -> DataFrame:
    return _top(product_conversion(events), F.asc("conversion_rate"), "product_id", k)


def location_conversion(events: DataFrame) -> DataFrame:
    return conversion(events, "location").orderBy(
        F.desc("conversion_rate"), F.asc_nulls_last("location")
    )


def device_conversion(events: DataFrame) -> DataFrame:
    """Event-based conversion per device (not the distinct-user device funnel)."""
    return conversion(events, "device").orderBy(F.desc("conversion_rate"), F.asc_nulls_last("device"))


def viewed_never_purchased(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed products without any purchase."""
    counts = conversion(events, "product_id", with_rate=False).where(F.col("purchase_count") == 0)
    return _top(counts, F.desc("view_count"), "product_id", k)


def carted_rarely_purchased(events: DataFrame, below: int = 5, k: int = 10) -> DataFrame:
    """The k most carted products bought strictly fewer than ``below`` times."""
    counts = conversion(
        events, "product_id", base=CART, base_name="cart_count", with_rate=False
    ).where(F.col("purchase_count") < below)
    return _top(counts, F.desc("cart_count"), "product_id", k)


def cart_conversion(events: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most purchase events per add-to-cart event."""
    rates = conversion(events, "product_id", base=CART, base_name="cart_count")
    return _top(rates, F.desc("conversion_rate"), "product_id", k)


def purchased_never_viewed(events: DataFrame) -> DataFrame:
    """Products bought but never viewed, which the conversion reports leave out."""
    etype = F.col("event_type")
    return (
        events.where(etype.isin(VIEW, PURCHASE) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(etype == PURCHASE).alias("purchase_count"),
            F.count_if(etype == VIEW).alias("views"),
        )
        .where((F.col("purchase_count") > 0) & (F.col("views") == 0))
        .select("product_id", "purchase_count")
    )


def location_device_conversion_cube(events: DataFrame) -> DataFrame:
    """Conversion per (location, device), per location, per device and overall.

    The pairs are counted first; the cube then only expands that small table.
    """
    etype = F.col("event_type")
    pairs = (
        events.where(etype.isin(VIEW, PURCHASE))
        .groupBy("location", "device")
        .agg(
            F.count_if(etype == VIEW).alias("view_count"),
            F.count_if(etype == PURCHASE).alias("purchase_count"),
        )
    )
    gid = F.grouping_id("location", "device")
    return (
        pairs.cube("location", "device")
        .agg(
            gid.alias("gid"),
            F.sum("view_count").cast("long").alias("view_count"),
            F.sum("purchase_count").cast("long").alias("purchase_count"),
        )
        .select(
            F.when(F.col("gid") == 0, "location_device")
            .when(F.col("gid") == 1, "location")
            .when(F.col("gid") == 2, "device")
            .otherwise("all")
            .alias("level"),
            "location",
            "device",
            "view_count",
            "purchase_count",
            F.try_divide(F.col("purchase_count"), F.col("view_count")).cast("double").alias(
                "conversion_rate"
            ),
        )
    )


def daily_device_conversion(events: DataFrame) -> DataFrame:
    """View-to-purchase conversion per UTC date and device, the daily trend
    of the device conversion report.  ``events`` has a parsed timestamp;
    rows without one are left out."""
    dated = events.where(F.col("timestamp").isNotNull()).withColumn("date", utc_date("timestamp"))
    return conversion(dated, ["date", "device"])


def conversion_by_hour(events: DataFrame) -> DataFrame:
    """View-to-purchase conversion per UTC hour of day, pooled over dates.

    ``events`` has a parsed timestamp."""
    etype = F.col("event_type")
    return (
        events.where(F.col("timestamp").isNotNull() & etype.isin(VIEW, PURCHASE))
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(
            F.count_if(etype == VIEW).alias("view_count"),
            F.count_if(etype == PURCHASE).alias("purchase_count"),
        )
        .withColumn(
            "conversion_rate", F.try_divide(F.col("purchase_count"), F.col("view_count")).cast("double")
        )
    )


# DuckDB queries stating the expected results, written as the two counts joined together.
def _conversion_join_sql(key: str, base: str = "view", base_name: str = "view_count") -> str:
    return f"""
SELECT b.{key}, b.{base_name}, coalesce(p.purchase_count, 0)::BIGINT AS purchase_count,
       coalesce(p.purchase_count, 0)::DOUBLE / b.{base_name} AS conversion_rate
FROM (SELECT {key}, count(*)::BIGINT AS {base_name} FROM event_log
      WHERE event_type = '{base}' GROUP BY {key}) b
LEFT JOIN (SELECT {key}, count(*)::BIGINT AS purchase_count FROM event_log
           WHERE event_type = 'purchase' GROUP BY {key}) p ON b.{key} = p.{key}
"""


PRODUCT_CONVERSION_SQL = _conversion_join_sql("product_id")
TOP_CONVERTING_PRODUCTS_SQL = (
    f"SELECT * FROM ({PRODUCT_CONVERSION_SQL}) c "
    "ORDER BY conversion_rate DESC, product_id ASC NULLS LAST LIMIT 10"
)
BOTTOM_CONVERTING_PRODUCTS_SQL = (
    f"SELECT * FROM ({PRODUCT_CONVERSION_SQL}) c "
    "ORDER BY conversion_rate ASC, product_id ASC NULLS LAST LIMIT 10"
)
LOCATION_CONVERSION_SQL = (
    f"SELECT * FROM ({_conversion_join_sql('location')}) c "
    "ORDER BY conversion_rate DESC, location ASC NULLS LAST"
)
DEVICE_CONVERSION_SQL = (
    f"SELECT * FROM ({_conversion_join_sql('device')}) c "
    "ORDER BY conversion_rate DESC, device ASC NULLS LAST"
)
VIEWED_NEVER_PURCHASED_SQL = f"""
SELECT product_id, view_count, purchase_count FROM ({PRODUCT_CONVERSION_SQL}) c
WHERE purchase_count = 0 ORDER BY view_count DESC, product_id ASC NULLS LAST LIMIT 10
"""
_CART_JOIN_SQL = _conversion_join_sql("product_id", base="add_to_cart", base_name="cart_count")
CARTED_RARELY_PURCHASED_SQL = f"""
SELECT product_id, cart_count, purchase_count FROM ({_CART_JOIN_SQL}) c
WHERE purchase_count < 5 ORDER BY cart_count DESC, product_id ASC NULLS LAST LIMIT 10
"""
CART_CONVERSION_SQL = (
    f"SELECT * FROM ({_CART_JOIN_SQL}) c "
    "ORDER BY conversion_rate DESC, product_id ASC NULLS LAST LIMIT 10"
)
PURCHASED_NEVER_VIEWED_SQL = """
SELECT product_id, count(*)::BIGINT AS purchase_count FROM event_log
WHERE event_type = 'purchase' AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM event_log
                         WHERE event_type = 'view' AND product_id IS NOT NULL)
GROUP BY product_id
"""
LOCATION_DEVICE_CONVERSION_CUBE_SQL = """
SELECT CASE grouping(location, device) WHEN 0 THEN 'location_device' WHEN 1 THEN 'location'
            WHEN 2 THEN 'device' ELSE 'all' END AS level,
       location, device,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE event_type = 'purchase')::DOUBLE
         / nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS conversion_rate
FROM event_log WHERE event_type IN ('view', 'purchase')
GROUP BY CUBE (location, device)
"""


CONVERSION_BY_HOUR_SQL = f"""
SELECT hour(timestamp)::INTEGER AS hour,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE event_type = 'purchase')::DOUBLE / nullif(count(*) FILTER (WHERE event_type = 'view'), 0)
         AS conversion_rate
FROM ({PARSED_EVENTS_SQL}) p
WHERE timestamp IS NOT NULL AND event_type IN ('view', 'purchase')
GROUP BY 1
"""
DAILY_DEVICE_CONVERSION_SQL = f"""
WITH p AS (SELECT *, timestamp::DATE AS date FROM ({PARSED_EVENTS_SQL}) x WHERE timestamp IS NOT NULL)
SELECT b.date, b.device, b.view_count, coalesce(c.purchase_count, 0)::BIGINT AS purchase_count,
       coalesce(c.purchase_count, 0)::DOUBLE / b.view_count AS conversion_rate
FROM (SELECT date, device, count(*)::BIGINT AS view_count FROM p WHERE event_type = 'view'
      GROUP BY ALL) b
LEFT JOIN (SELECT date, device, count(*)::BIGINT AS purchase_count FROM p
           WHERE event_type = 'purchase' GROUP BY ALL) c
  ON b.date = c.date AND b.device = c.device
"""
