"""Every analysis on the twelve-event fixture, against hand-computed answers."""

import datetime as dt

from shopflow.operators import activity, conversion, funnel, prepare
from tests.fixtures import edge_events


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_set(df):
    return set(rows(df))


def test_clean_and_profile(spark):
    raw = edge_events(spark)
    clean = prepare.clean_events(raw)
    assert sorted(r.transaction_id for r in clean.collect()) == [f"t{i:02d}" for i in range(1, 10)] + ["t12"]
    assert rows(prepare.dataset_profile(clean)) == [
        (10, ["transaction_id", "timestamp", "user_id", "event_type", "product_id", "device", "location"])
    ]


def test_parse_keeps_microseconds_and_every_row(spark):
    parsed = prepare.parse_events(edge_events(spark)).collect()
    assert len(parsed) == 12
    first = [r for r in parsed if r.transaction_id == "t01"][0]
    assert first.timestamp == dt.datetime(2025, 3, 1, 9, 0, 0, 1)


def test_funnels(spark):
    raw = edge_events(spark)
    clean = prepare.clean_events(raw)
    assert as_set(funnel.funnel_users(clean)) == {("view", 2), ("add_to_cart", 2), ("purchase", 2), ("signup", 1)}
    assert rows(funnel.funnel_stages(raw)) == [(1, "view", 3), (2, "add_to_cart", 2), (3, "purchase", 3)]
    assert as_set(funnel.device_user_funnel(raw)) == {
        ("desktop", 2, 1, 1, 0.5),
        ("mobile", 2, 1, 1, 0.5),
        ("tablet", 0, 0, 1, None),
    }


def test_location_rankings(spark):
    raw = edge_events(spark)
    clean = prepare.clean_events(raw)
    assert as_set(activity.top_viewed_by_location(clean)) == {("Delhi", "P00001", 1, 1), ("Mumbai", "P00002", 2, 1)}
    assert rows(activity.purchases_by_location(raw)) == [("Delhi", 2), ("Chennai", 1), (None, 1)]


def test_hourly_trend_pools_dates(spark):
    got = as_set(activity.hourly_trend(prepare.parse_events(edge_events(spark))))
    assert got == {
        (0, "purchase", 1),
        (9, "add_to_cart", 2),
        (9, "purchase", 1),
        (9, "view", 3),
        (10, "purchase", 1),
        (10, "signup", 1),
        (10, "view", 2),
        (23, "purchase", 1),
    }


def test_conversion_family(spark):
    raw = edge_events(spark)
    expected = [("P00001", 1, 2, 2.0), ("P00004", 1, 1, 1.0), ("P00002", 3, 0, 0.0)]
    assert rows(conversion.top_converting_products(raw)) == expected
    assert rows(conversion.bottom_converting_products(raw)) == expected[::-1]
    assert rows(conversion.location_conversion(raw)) == [("Delhi", 2, 2, 1.0), ("Mumbai", 2, 0, 0.0), (None, 1, 0, 0.0)]
    assert rows(conversion.device_conversion(raw)) == [("mobile", 2, 2, 1.0), ("desktop", 3, 1, 1 / 3)]
    assert rows(conversion.viewed_never_purchased(raw)) == [("P00002", 3, 0)]
    assert rows(conversion.carted_rarely_purchased(raw)) == [("P00001", 1, 2), ("P00002", 1, 0)]
    assert rows(conversion.carted_rarely_purchased(raw, below=2)) == [("P00002", 1, 0)]
    assert rows(conversion.cart_conversion(raw)) == [("P00001", 1, 2, 2.0), ("P00002", 1, 0, 0.0)]
    assert rows(conversion.purchased_never_viewed(raw)) == [("P00003", 1)]


def test_histories_by_date_range(spark, scratch):
    from shopflow.plans import batch

    parsed = prepare.parse_events(edge_events(spark))
    one_day = {r.user_id: [e.transaction_id for e in r.events]
               for r in activity.user_histories_by_date_range(parsed, "2025-03-02", "2025-03-02").collect()}
    assert one_day == {"U0002": ["t06", "t07", "t08"], "U0003": ["t09"], "U0004": ["t10", "t11"], "U0005": ["t12"]}
    edge_events(spark).write.parquet(f"{scratch}/event_log.parquet")
    recent = batch.user_histories_by_date_range(spark, scratch)
    everything = {r.user_id: r.events for r in activity.user_histories(parsed).collect()}
    # the default window (seven days up to the latest date) covers both days
    assert {r.user_id: r.events for r in recent.collect()} == everything
