"""Products viewed together: pairs viewed by the same users on the same day,
and the clusters those pairs link into.

Baskets are the distinct products a user viewed on one UTC date.  Users whose
largest basket exceeds a cut-off are heavy (crawlers, heavy users); the
cut-off is the larger of ``heavy_basket`` and the ``min_users``-th largest
per-user basket size, so fewer than ``min_users`` users are ever heavy.  Any
qualifying pair therefore has at least one ordinary co-viewer: pairs are
enumerated only inside ordinary users' baskets, which are the complete set
of candidates, and heavy users are probed for candidate pairs by joining on
each product of the pair.  The two user sets are disjoint, so their counts
add.  The result is exact and no heavy basket is ever expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date
from shopflow.operators.graph import connected_components
from shopflow.operators.prepare import PARSED_EVENTS_SQL
from shopflow.schema import VIEW
from shopflow.workspace import stored

MIN_USERS = 3
# Baskets with more distinct products than this are probed, not expanded.
HEAVY_BASKET = 200
# Two blocks of this many products make at most a million pairs.
BLOCK = 1000


def view_baskets(events: DataFrame) -> DataFrame:
    """Distinct (user_id, date, product_id) of views; ``events`` has a parsed timestamp."""
    return (
        events.where(
            (F.col("event_type") == VIEW)
            & F.col("user_id").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col("timestamp").isNotNull()
        )
        .select("user_id", utc_date("timestamp").alias("date"), "product_id")
        .distinct()
    )


def _with_sizes(baskets: DataFrame) -> DataFrame:
    """The baskets' rows with ``size``, the number of products in their basket."""
    return baskets.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("user_id", "date")))


def _pairs_in(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(user_id, product_a, product_b) for pairs inside the given baskets.

    The products of a large basket are dealt to blocks of about ``block`` products, and each two
    blocks meet in a task of their own, so that the pairs of one basket are spread as well."""
    key = ["user_id", "date"]
    sized = baskets if "size" in baskets.columns else _with_sizes(baskets)
    dealt = sized.withColumn("blocks", F.ceil(F.col("size") / block))
    own, every = F.pmod(F.xxhash64("product_id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    a = dealt.select(*key, F.col("product_id").alias("product_a"), own.alias("block_a"), every.alias("block_b"))
    b = dealt.select(*key, F.col("product_id").alias("product_b"), own.alias("block_b"), every.alias("block_a"))
    return (
        # A broadcast would leave all pairs of a basket to the task that reads it.
        a.join(b.hint("merge"), [*key, "block_a", "block_b"])
        .where(F.col("product_a") < F.col("product_b"))
        .select("user_id", "product_a", "product_b")
    )


def co_viewed_product_pairs(
    events: DataFrame, min_users: int = MIN_USERS, heavy_basket: int = HEAVY_BASKET
) -> DataFrame:
    """Pairs (product_a < product_b) viewed by at least ``min_users`` distinct
    users on a same day, with that number of users."""
    baskets = stored(view_baskets(events), "co_viewed")
    # A product viewed by fewer than min_users users cannot be in any pair.
    popular = (
        baskets.groupBy("product_id")
        .agg(F.count_distinct("user_id").alias("viewers"))
        .where(F.col("viewers") >= min_users)
        .select("product_id")
    )
    # Stored with the basket sizes: the cut-off and the pair enumeration both need them.
    kept = stored(_with_sizes(baskets.join(popular, "product_id")), "co_viewed")
    largest = kept.groupBy("user_id").agg(F.max("size").alias("largest"))
    top = largest.orderBy(F.desc("largest")).limit(min_users).collect()
    # The min_users-th largest per-user basket counts if there are so many users.
    cutoff = max([heavy_basket, *[r.largest for r in top[min_users - 1 :]]])
    heavy_ids = [r.user_id for r in top if r.largest > cutoff]

    light = kept.where(~F.col("user_id").isin(heavy_ids))
    light_counts = _pairs_in(light).distinct().groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("users"))
    candidates = light_counts.where(F.col("users") >= max(1, min_users - len(heavy_ids)))
    if not heavy_ids:
        return candidates

    # Stored, as the heavy users are probed for the candidates and then added to them.
    candidates = stored(candidates, "co_viewed")
    heavy = kept.where(F.col("user_id").isin(heavy_ids)).groupBy("user_id", "product_id").agg(F.collect_list("date").alias("days"))
    with_a = candidates.select("product_a", "product_b").join(
        heavy.select("user_id", F.col("product_id").alias("product_a"), F.col("days").alias("days_a")), "product_a"
    )
    heavy_counts = (
        with_a.join(heavy.withColumnRenamed("product_id", "product_b"), ["user_id", "product_b"])
        .where(F.arrays_overlap("days_a", "days"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("heavy_users"))
    )
    return (
        candidates.join(heavy_counts, ["product_a", "product_b"], "left")
        .select("product_a", "product_b", (F.col("users") + F.coalesce("heavy_users", F.lit(0))).alias("users"))
        .where(F.col("users") >= min_users)
    )


def co_view_product_clusters(events: DataFrame, min_users: int = MIN_USERS) -> DataFrame:
    """Products linked by frequent co-viewing, grouped into connected
    clusters named by their smallest product id."""
    pairs = co_viewed_product_pairs(events, min_users)
    return connected_components(pairs, "product_a", "product_b").select(
        F.col("node").alias("product_id"), F.col("component").alias("cluster_id")
    )


# DuckDB queries stating the expected results: every basket expanded, components by recursion.
_BASKETS_SQL = """
SELECT DISTINCT user_id, timestamp::DATE AS date, product_id FROM ({parsed}) p
WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND timestamp IS NOT NULL
""".format(parsed=PARSED_EVENTS_SQL)
CO_VIEWED_PRODUCT_PAIRS_SQL = """
WITH v AS ({baskets})
SELECT x.product_id AS product_a, y.product_id AS product_b,
       count(DISTINCT x.user_id)::BIGINT AS users
FROM v x JOIN v y ON x.user_id = y.user_id AND x.date = y.date AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(DISTINCT x.user_id) >= 3
""".format(baskets=_BASKETS_SQL)
CO_VIEW_PRODUCT_CLUSTERS_SQL = """
WITH RECURSIVE p AS ({pairs}),
e AS (SELECT product_a AS a, product_b AS b FROM p UNION SELECT product_b, product_a FROM p),
r(node, label) AS (SELECT a, a FROM e UNION SELECT e.b, r.label FROM r JOIN e ON r.node = e.a)
SELECT node AS product_id, min(label) AS cluster_id FROM r GROUP BY node
""".format(pairs=CO_VIEWED_PRODUCT_PAIRS_SQL)
