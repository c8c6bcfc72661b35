"""Distributed operators against plain-Python brute force on small inputs."""

import datetime as dt
import itertools
import random
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopflow.operators import approx, coview, journeys, prepare
from shopflow.operators.graph import connected_components
from shopflow.schema import RAW_EVENT_SCHEMA

BASE = dt.datetime(2025, 9, 1)


def _random_events(n, users, products, seed, span_hours=72):
    """Random events made up for the tests, with a few junk timestamps."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        t = BASE + dt.timedelta(seconds=rng.randrange(span_hours * 3600))
        stamp = t.isoformat() if rng.random() > 0.05 else "not-a-time"
        rows.append(
            (
                f"id{i:05d}",
                stamp,
                rng.choice(users),
                rng.choices(["view", "add_to_cart", "purchase", "search"], [6, 2, 1, 1])[0],
                rng.choice(products),
                rng.choice(["mobile", "desktop"]),
                "Delhi",
            )
        )
    return rows


def _parse(s):
    try:
        return dt.datetime.fromisoformat(s)
    except (TypeError, ValueError):
        return None


def _sessions_brute(rows):
    expected = {}
    by_user = defaultdict(list)
    for r in rows:
        t = _parse(r[1])
        if r[2] is not None and t is not None:
            by_user[r[2]].append(t)
    for user, times in by_user.items():
        times.sort()
        idx, prev = 0, None
        for t in times:
            if prev is None or (t - prev).total_seconds() > 1800:
                idx += 1
            expected[(user, idx)] = expected.get((user, idx), 0) + 1
            prev = t
    return expected


def _pairs_brute(rows, min_users):
    baskets = defaultdict(set)
    for r in rows:
        t = _parse(r[1])
        if r[3] == "view" and r[2] and r[4] and t:
            baskets[(r[2], t.date())].add(r[4])
    users = defaultdict(set)
    for (u, _), ps in baskets.items():
        for a, b in itertools.combinations(sorted(ps), 2):
            users[(a, b)].add(u)
    return {k: len(v) for k, v in users.items() if len(v) >= min_users}


@pytest.mark.parametrize("crawlers", [2, 5])
def test_co_viewed_pairs_light_and_heavy_paths(spark, crawlers):
    products = [f"P{i:02d}" for i in range(40)]
    rows = _random_events(4000, [f"U{i}" for i in range(30)], products, seed=5)
    # crawlers viewing every product every day, fewer or more than min_users
    for c in [f"C{i}" for i in range(crawlers)]:
        for day in range(3):
            for j, p in enumerate(products):
                ts = (BASE + dt.timedelta(days=day, minutes=j)).isoformat()
                rows.append((f"{c}-{day}-{j}", ts, c, "view", p, "mobile", "Delhi"))
    raw = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    parsed = prepare.parse_events(raw)
    expected = _pairs_brute(rows, 3)
    for heavy in (1000, 30, 3):
        got = coview.co_viewed_product_pairs(parsed, min_users=3, heavy_basket=heavy)
        assert {(r.product_a, r.product_b): r.users for r in got.collect()} == expected


@pytest.mark.parametrize("min_users", [1, 2, 4])
def test_co_viewed_pairs_with_gaps_and_copies(spark, min_users):
    # missing fields, unreadable times and repeated rows; one user views everything every day
    rows = _random_events(300, ["U1", "U2", "U3", "", None], ["P1", "P2", "P3", "", None], seed=6)
    rows = [("x", "junk", *r[2:]) if i % 9 == 0 else r for i, r in enumerate(rows)] + rows[:100]
    rows += [("c", (BASE + dt.timedelta(days=d)).isoformat(), "C", "view", p, None, None) for d in range(3) for p in ("P1", "P2", "P3", "P4", "P5")]
    valid = [r for r in rows if r[2] is not None and r[4] is not None]
    marked = [(*r[:2], f"u{r[2]}", r[3], f"p{r[4]}", *r[5:]) for r in valid]  # the plain version leaves out empty texts
    expected = {(a[1:], b[1:]): n for (a, b), n in _pairs_brute(marked, min_users).items()}
    parsed = prepare.parse_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA))
    got = coview.co_viewed_product_pairs(parsed, min_users=min_users, heavy_basket=3)
    assert {(r.product_a, r.product_b): r.users for r in got.collect()} == expected and expected
    assert coview.co_viewed_product_pairs(parsed.limit(0), min_users=min_users).count() == 0


def test_co_viewed_pairs_read_their_events_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(user):
        read.add(1)
        return user

    rows = [(str(i), "2025-09-01T10:00:00", f"U{i % 4}", "view", f"P{i % 3}", None, None) for i in range(24)]
    parsed = prepare.parse_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA))
    events = parsed.withColumn("user_id", F.udf(counted, "string").asNondeterministic()("user_id"))
    assert {tuple(r) for r in coview.co_viewed_product_pairs(events).collect()} == {("P0", "P1", 4), ("P0", "P2", 4), ("P1", "P2", 4)}
    assert read.value == len(rows)


def test_clusters_are_components(spark):
    edges = spark.createDataFrame(
        [("b", "c"), ("c", "d"), ("x", "y"), ("a", "b"), ("y", "z")], "src string, dst string"
    )
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "x"}


def test_long_chain_is_one_component(spark):
    # Ids rise away from one end, so the smallest id has the whole chain to travel.
    edges = spark.range(399).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    other = spark.createDataFrame([(1000, 1000), (1001, 1002), (None, 7)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges.unionByName(other)).collect()}
    assert got == {n: 0 for n in range(400)} | {1000: 1000, 1001: 1001, 1002: 1001}


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximations_within_bounds(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/event_log.parquet")
    views = raw.where("event_type = 'view' AND product_id IS NOT NULL").toPandas()
    counts = views.groupby("product_id").size()
    total = len(views)

    reach = approx.approx_product_reach(raw).toPandas().set_index("product_id")["viewers"]
    exact_reach = views.dropna(subset=["user_id"]).groupby("product_id")["user_id"].nunique()
    exact_reach = exact_reach.reindex(reach.index, fill_value=0)
    assert ((reach - exact_reach).abs() <= 0.05 * exact_reach).all()

    ordered = sorted(counts.values)
    n = len(ordered)
    for q, v in approx.approx_view_count_quantiles(raw).toPandas().itertuples(index=False):
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert any(abs(r - q * n) <= 0.01 * n for r in ranks)

    parsed = prepare.parse_events(raw)
    latencies = sorted(r.seconds for r in journeys.view_to_purchase_latency(parsed).collect())
    m = len(latencies)
    for q, v in approx.approx_purchase_latency_quantiles(parsed).toPandas().itertuples(index=False):
        ranks = [i + 1 for i, x in enumerate(latencies) if x == v]
        assert any(abs(r - q * m) <= 0.01 * m for r in ranks)

    k = 10
    kth = sorted(counts.values, reverse=True)[k - 1]
    top = approx.approx_top_viewed_products(raw, k=k).toPandas()
    assert len(top) == k
    for p, est in top.itertuples(index=False):
        assert counts[p] >= kth - 0.001 * total
        assert abs(counts[p] - est) <= 0.001 * total


def test_heavy_hitter_summary_stays_bounded():
    counts = pd.Series({f"p{i}": i + 1 for i in range(50)})
    reduced = approx._reduce_counters(counts, 10)
    assert len(reduced) <= 10
    # every estimate is an undercount by at most total / (capacity + 1)
    bound = counts.sum() / 11
    for key, est in reduced.items():
        assert 0 <= counts[key] - est <= bound


def test_pairs_of_large_baskets_come_once_whatever_the_block(spark):
    baskets = {("a", 1): range(30), ("a", 2): range(5), ("b", 1): range(20, 41), ("c", 1): range(1)}
    rows = [(user, day, f"P{k:02d}") for (user, day), products in baskets.items() for k in products]
    expected = sorted((user, f"P{i:02d}", f"P{j:02d}") for (user, _), p in baskets.items() for i, j in itertools.combinations(p, 2))
    table = spark.createDataFrame(rows, "user_id string, date int, product_id string")
    for block in (1, 4, 1000):
        assert sorted(map(tuple, coview._pairs_in(table, block).collect())) == expected
