"""Jobs against SQL stating their expected results, run by DuckDB on the same tables, at
sf0.01 and on the small tables with nulls, repeated rows and repeated keys."""

import datetime as dt
import math
import os

import duckdb
import pytest

from shopflow.operators import (
    approx,
    funnel,
)
from shopflow.plans import batch, streams

TABLES = ["event_log", "event_messages", "consumer_offsets", "revenue_snapshot"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return folder, con


APPROXIMATE = [
    (batch.approx_funnel_users, funnel.STAGE_DISTINCT_USERS_SQL),
    (streams.stream_approx_funnel_users, funnel.STAGE_DISTINCT_USERS_SQL),
    (batch.approx_product_reach, approx.PRODUCT_VIEWERS_SQL),
]


@pytest.mark.parametrize("job,sql", APPROXIMATE, ids=[f"{c[0].__module__.rsplit('.', 1)[-1]}.{c[0].__name__}" for c in APPROXIMATE])
def test_sketches_within_five_percent(spark, tables, job, sql):
    folder, duck = tables
    got = {r[0]: r[1] for r in job(spark, folder).collect()}
    exact = {r[0]: r[1] for r in duck.sql(sql).fetchall()}
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= 0.05 * value
