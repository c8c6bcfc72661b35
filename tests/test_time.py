"""Event-time parsing against a plain-Python reading of the accepted format."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from shopflow.functions.time import ISO_EVENT_TIME, parse_event_time, utc_date, utc_hour


def expected(text):
    if text is None or not re.fullmatch(ISO_EVENT_TIME.strip("^$"), text):
        return None
    s = text.replace(" ", "T")
    if s.endswith("Z"):
        s = s[:-1] + "+00:00"
    elif not re.search(r"[+-]\d{2}:\d{2}$", s):
        s += "+00:00"
    head, _, rest = s.partition(".")
    if rest:
        digits = re.match(r"\d+", rest).group(0)
        s = head + "." + digits.ljust(6, "0") + rest[len(digits):]
    try:
        value = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    return (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


samples = st.one_of(
    st.none(),
    st.text(max_size=30),
    st.builds(
        lambda y, mo, d, sep, h, mi, se, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{se:02d}{frac}{zone}",
        # years whose UTC instant Python can hold after any offset
        st.integers(1000, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["T", " ", "t", "  "]),
        st.integers(0, 25),
        st.integers(0, 60),
        st.integers(0, 61),
        st.sampled_from(["", ".1", ".123456", ".1234567", ".", ".12a"]),
        st.sampled_from(["", "Z", "+05:30", "-01:00", "+0530", "z", "UTC", "+24:00", "-00:00"]),
    ),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(samples, min_size=1, max_size=120))
def test_parse_matches_format(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_event_time("t"))).collect()]
    assert got == [expected(t) for t in texts]


def test_utc_fields_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-03-01T23:30:00Z",), ("1969-12-31T23:59:59.999999",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        rows = df.select(utc_date(parse_event_time("t")), utc_hour(parse_event_time("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in rows] == [(dt.date(2025, 3, 1), 23), (dt.date(1969, 12, 31), 23)]
