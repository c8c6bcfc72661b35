"""Spellings, crawlers, forecasts, lag and versions on small tables made up for the tests."""

import datetime as dt

import pytest

from shopflow.operators import crawlers, demand, prepare
from shopflow.schema import MESSAGE_SCHEMA, RAW_EVENT_SCHEMA
from shopflow.sources.messages import decode_messages


def _events(spark, rows):
    """Events from (time, user, type, product); a repeated row stays one transaction."""
    ids = {row: f"t{i:05}" for i, row in enumerate(dict.fromkeys(rows))}
    full = [(ids[r], r[0], r[1], r[2], r[3], "mobile", "Porto") for r in rows]
    return prepare.parse_events(spark.createDataFrame(full, RAW_EVENT_SCHEMA))


def test_crawlers_never_buy_or_read_too_fast(spark):
    def at(k, step):
        return (dt.datetime(2025, 3, 1) + dt.timedelta(seconds=k * step)).isoformat()

    rows = [(at(k, 600), "reader", "view", f"p{k}") for k in range(400)]
    rows += [(at(k, 2), "fast", "view", f"p{k}") for k in range(400)] + [(at(k, 2), "fast", "purchase", "p1") for k in range(80)]
    rows += [(at(k, 600), "person", "view", f"p{k}") for k in range(100)] + [(at(k, 600), "person", "purchase", "p1") for k in range(40)]
    rows += [(None, None, "view", None)]
    found = {r.user_id: (r.reasons, r.peak_hour_views) for r in crawlers.crawler_users(_events(spark, rows)).collect()}
    assert found == {"reader": (["never_buys"], 6), "fast": (["too_fast"], 400)}


def test_forecast_learns_from_earlier_days_only(spark):
    first = dt.date(2025, 9, 29)  # a Monday
    days = [first - dt.timedelta(days=k) for k in range(1, 57)]
    rows = []
    for day in days:
        for k in range(4 if day.weekday() == 5 else 2):
            rows.append((f"{day}T10:00:0{k}", "u", "purchase", "busy"))
        rows.append((f"{day}T11:00:00", "u", "purchase", "steady"))
    later = [(f"{first}T10:00:00", "u", "purchase", "new"), (None, "u", "purchase", "busy"), (f"{days[0]}T09:00:00", "u", "view", "seen")]
    forecast = demand.product_demand_forecast(_events(spark, rows), first)
    found = {(r.product_id, r.date): r.expected_purchases for r in forecast.collect()}
    again = demand.product_demand_forecast(_events(spark, rows + later), first)
    assert {(r.product_id, r.date): r.expected_purchases for r in again.collect()} == pytest.approx(found)
    assert len(found) == 14 and all(v >= 0 for v in found.values())
    assert found["busy", dt.date(2025, 10, 4)] > 1.4 * found["busy", dt.date(2025, 10, 3)] > 2
    assert demand.product_demand_forecast(_events(spark, later), first).count() == 0
    # A single purchase long ago still gives a finite forecast.
    old = demand.product_demand_forecast(_events(spark, [("1901-01-01T00:00:00", "u", "purchase", "p")]), first)
    assert [r.expected_purchases for r in old.collect()] == pytest.approx([1.0] * 7)


def test_numbers_stay_as_written(spark):
    payloads = {
        '{"user_id": 1.50, "product_id":"a: 2.50", "device": -1E+2}': ("1.50", "a: 2.50", "-1E+2"),
        '{"user_id": 12, "x": 3.10, "product_id": null, "device": true}': ("12", None, "true"),
        '{"user_id": "q\\"1.0,", "device":0.10}': ('q"1.0,', None, "0.10"),
        '{"x": {"deep": 1.5, "user_id": 7.0}, "product_id": 2.50, "device": -0}': (None, "2.50", "-0"),
        '{"user_id": { "a" : [1.50, "}\\\\", {}]}, "product_id": [ 1, -0 ], "device": 12345678901234567890.10}':
            ('{ "a" : [1.50, "}\\\\", {}]}', "[ 1, -0 ]", "12345678901234567890.10"),
        '{"user_id": 1.0, "user_id": "last", "product_id": "first", "product_id": 2.0}': ("last", "2.0", None),
        '{"user_id": 01.5}': None,
        '{"user_id": 1.}': None,
        '{"user_id": 1.5 2}': None,
    }
    for text, expected in payloads.items():
        rows = decode_messages(spark.createDataFrame([("t", 0, 0, None, text.encode())], MESSAGE_SCHEMA)).collect()
        assert [(r.user_id, r.product_id, r.device) for r in rows] == ([expected] if expected else []), text
