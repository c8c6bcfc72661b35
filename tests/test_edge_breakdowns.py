"""Breakdowns by day, hour, place, device and session on the twelve-event fixture, against hand-computed answers."""

import datetime as dt

import pytest

from shopflow.operators import activity, conversion, funnel, journeys, prepare, retention
from tests.fixtures import edge_events

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


@pytest.fixture(scope="module")
def parsed(spark):
    return prepare.parse_events(edge_events(spark))


@pytest.fixture(scope="module")
def bought_again(spark):
    """The first user buys the same product once more, on the next day and another device."""
    extra = ("t13", "2025-03-02T08:00:00", "U0001", "purchase", "P00001", "desktop", "Delhi")
    return prepare.parse_events(edge_events(spark, [extra]))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expect(df, *answer):
    assert rows(df) == sorted(answer, key=repr)


def test_funnels_by_place_day_and_order(parsed):
    expect(
        funnel.location_user_funnel(parsed),
        ("Delhi", 2, 1, 1, 0.5), ("Mumbai", 1, 1, 0, 0.0), ("Chennai", 0, 0, 1, None), (None, 1, 0, 1, 1.0),
    )
    expect(
        funnel.daily_funnel(parsed),
        (D1, "view", 2), (D1, "add_to_cart", 1), (D1, "purchase", 1),
        (D2, "view", 2), (D2, "add_to_cart", 1), (D2, "purchase", 2),
    )
    expect(funnel.sequential_funnel(parsed), (1, "view", 3), (2, "add_to_cart", 2), (3, "purchase", 1))


def test_conversion_by_hour_and_day(parsed):
    # An hour with purchases alone has no rate.
    expect(conversion.conversion_by_hour(parsed), (0, 0, 1, None), (9, 3, 1, 1 / 3), (10, 2, 1, 0.5), (23, 0, 1, None))
    expect(conversion.daily_device_conversion(parsed), (D1, "mobile", 2, 2, 1.0), (D2, "desktop", 3, 1, 1 / 3))


def test_counts_by_day(parsed):
    expect(
        activity.hourly_trend_by_date(parsed),
        (D1, 9, "view", 1), (D1, 9, "add_to_cart", 1), (D1, 9, "purchase", 1), (D1, 10, "view", 1), (D1, 23, "purchase", 1),
        (D2, 0, "purchase", 1), (D2, 9, "view", 2), (D2, 9, "add_to_cart", 1),
        (D2, 10, "view", 1), (D2, 10, "purchase", 1), (D2, 10, "signup", 1),
    )
    expect(
        activity.daily_event_counts(parsed),
        (D1, "view", 2), (D1, "add_to_cart", 1), (D1, "purchase", 2),
        (D2, "view", 3), (D2, "add_to_cart", 1), (D2, "purchase", 2), (D2, "signup", 1),
    )
    expect(
        activity.product_event_counts_daily(parsed),
        (D1, "P00001", "view", 1), (D1, "P00001", "add_to_cart", 1), (D1, "P00001", "purchase", 2), (D1, "P00002", "view", 1),
        (D2, "P00002", "view", 2), (D2, "P00002", "add_to_cart", 1), (D2, "P00003", "purchase", 1),
        (D2, "P00004", "view", 1), (D2, "P00004", "purchase", 1), (D2, "P00004", "signup", 1),
    )


def test_active_users(parsed):
    assert [tuple(r) for r in activity.most_active_users(parsed, 3).collect()] == [
        ("U0001", 4, 1, 1, 2), ("U0002", 4, 3, 1, 0), ("U0004", 2, 1, 0, 1),
    ]
    expect(activity.daily_active_users(parsed), (D1, 2, 5), (D2, 4, 7))
    days = {(r.user_id, r.date): [e.transaction_id for e in r.events] for r in activity.user_daily_histories(parsed).collect()}
    assert days == {
        ("U0001", D1): ["t01", "t02", "t03", "t04"], ("U0002", D1): ["t05"], ("U0002", D2): ["t06", "t07", "t08"],
        ("U0003", D2): ["t09"], ("U0004", D2): ["t10", "t11"], ("U0005", D2): ["t12"],
    }


def test_journeys(parsed, bought_again):
    expect(journeys.cart_abandonment(parsed), ("P00001", 1, 0, 0.0), ("P00002", 1, 1, 1.0))
    waits = {(r.user_id, r.product_id): r.seconds for r in journeys.view_to_purchase_latency(parsed).collect()}
    assert waits == {("U0001", "P00001"): pytest.approx(599.999999, abs=1e-7), ("U0004", "P00004"): 60.0}
    switched = journeys.cross_device_purchases(bought_again).where("user_id = 'U0001'")
    expect(switched, ("U0001", "P00001", ["mobile"], ["desktop", "mobile"]))


def test_returning_users(parsed, bought_again):
    expect(retention.new_vs_returning_users_daily(parsed), (D1, 2, 0), (D2, 3, 1))
    cohorts = [(D1, 0, 2, 2), (D1, 1, 2, 1), (D2, 0, 3, 3)] + [(D1, k, 2, 0) for k in range(2, 8)] + [(D2, k, 3, 0) for k in range(1, 8)]
    expect(retention.user_retention_cohorts(parsed), *cohorts)
    expect(retention.repeat_purchasers(parsed))
    expect(retention.repeat_purchasers(bought_again), ("U0001", 2, 3))
