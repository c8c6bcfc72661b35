"""Approximate analytics for data too large for exact distinct counts,
sorts or per-key state: HyperLogLog reach, quantile sketches and a
bounded-memory heavy-hitter summary."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.funnel import HLL_LG_K
from shopflow.operators.journeys import view_to_purchase_latency
from shopflow.schema import VIEW

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most 1/ACCURACY of the values.
ACCURACY = 10_000


def _views(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == VIEW) & F.col("product_id").isNotNull())


def approx_product_reach(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct viewers per viewed product (HLL sketch per product)."""
    return (
        _views(events)
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)).cast("double").alias("viewers"))
    )


def _quantile_rows(values: DataFrame, column: str, name: str, cast: str, quantiles, accuracy) -> DataFrame:
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.agg(F.percentile_approx(column, qs, accuracy).alias("v")).select(
        F.posexplode("v").alias("i", name)
    ).select(
        F.element_at(qs, F.col("i") + 1).alias("quantile"), F.col(name).cast(cast).alias(name)
    )


def approx_view_count_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = ACCURACY
) -> DataFrame:
    """Approximate quantiles of the number of views per viewed product."""
    counts = _views(events).groupBy("product_id").agg(F.count(F.lit(1)).alias("view_count"))
    return _quantile_rows(counts, "view_count", "view_count", "long", quantiles, accuracy)


def approx_purchase_latency_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = ACCURACY
) -> DataFrame:
    """Approximate quantiles of seconds from first view to the first purchase
    that follows it, per (user, product).  ``events`` has a parsed timestamp."""
    latency = view_to_purchase_latency(events)
    return _quantile_rows(latency, "seconds", "seconds", "double", quantiles, accuracy)


def _reduce_counters(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count from
    the ``capacity`` largest, of which some may become zero."""
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[capacity]
    return ordered.iloc[:capacity] - cut


def _heavy_hitter_summary(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counters = counters.add(batch["product_id"].value_counts(), fill_value=0)
            if len(counters) > capacity:
                counters = _reduce_counters(counters, capacity)
        yield pd.DataFrame(
            {"product_id": counters.index.astype(object), "view_count": counters.to_numpy(dtype="int64")}
        )

    return summarize


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("product_id", T.StringType()), T.StructField("view_count", T.LongType())]
)


def approx_top_viewed_products(events: DataFrame, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """The k most viewed products from mergeable Misra-Gries summaries.

    Every task keeps at most ceil(1/epsilon) counters whatever its input
    size; summaries are added per product across tasks.  Each estimate is
    below the exact count by at most epsilon times the number of views, so
    every returned product is within that margin of the true top k."""
    capacity = max(k, math.ceil(1.0 / epsilon))
    summaries = _views(events).select("product_id").mapInPandas(
        _heavy_hitter_summary(capacity), _SUMMARY_SCHEMA
    )
    return (
        summaries.groupBy("product_id")
        .agg(F.sum("view_count").cast("long").alias("view_count"))
        .orderBy(F.desc("view_count"), F.asc("product_id"))
        .limit(k)
    )


# DuckDB: exact distinct viewers per product, the quantity the sketches estimate.
PRODUCT_VIEWERS_SQL = """
SELECT product_id, count(DISTINCT user_id)::DOUBLE AS viewers FROM event_log
WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY product_id
"""
