"""Round trips through the archive, CSV exports and the message codec."""

import json

from pyspark.sql import functions as F

from shopflow.schema import EVENT_COLUMNS, MESSAGE_SCHEMA, RAW_EVENT_SCHEMA
from shopflow.sources import files, messages
from tests.fixtures import EDGE_ROWS

# Awkward text made up for the tests: separators, quotes, line breaks,
# surrounding spaces, decomposed accents and an unusual event type.
AWKWARD = [
    ("a1", "2025-03-01T09:00:00", "U1", " purchase", "P, 1", "mobile", 'Kra"ków'),
    ("a2", "2025-03-01T09:00:00", "U2", "View", "P2\nsecond line", " desktop ", "São Paulo"),
    ("a3", None, None, None, None, None, None),
    ("a4", "2025-03-01T09:00:00", "U4", "view", "", "tablet", "Lisbon "),
    ("a5", "2025-03-01T09:00:00", "", "", None, "tablet", "Lisbon"),
]


def test_archive_round_trip_appends_by_type(spark, scratch):
    events = spark.createDataFrame(EDGE_ROWS + AWKWARD, RAW_EVENT_SCHEMA)
    files.archive_events(events, f"{scratch}/arc")
    back = files.read_archive(spark, f"{scratch}/arc")
    assert back.columns == list(EVENT_COLUMNS)
    assert sorted(back.collect(), key=repr) == sorted(events.collect(), key=repr)
    files.archive_events(events, f"{scratch}/arc")
    assert files.read_archive(spark, f"{scratch}/arc").count() == 2 * events.count()


def test_csv_export_round_trip(spark, scratch):
    events = spark.createDataFrame(EDGE_ROWS + AWKWARD, RAW_EVENT_SCHEMA)
    files.export_events_csv(events, f"{scratch}/csv")
    files.export_events_csv(events, f"{scratch}/csv")  # overwrite, not append
    back = files.read_events_csv(spark, f"{scratch}/csv")

    assert sorted(back.collect(), key=repr) == sorted(events.collect(), key=repr)
    header = spark.read.text(f"{scratch}/csv").first()[0]
    assert header == ",".join(EVENT_COLUMNS)


def _messages(spark, payloads):
    rows = [("clickstream_view", 0, i, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_and_quarantine(spark):
    # Payloads made up for the test, covering each way a message can fail.
    payloads = [
        b'{"transaction_id": "x1", "user_id": "U1", "event_type": "view", "referrer": "https://a/b"}',
        '{"transaction_id": "x2", "location": "Krak\\u00f3w"}'.encode(),
        '{"transaction_id": "x3", "location": "Kraków", "device": null}'.encode(),
        b"{}",
        b"ping",
        b"",
        b"null",
        b"[1, 2]",
        b'{"transaction_id": "x4"',
        b'{"a": 1} trailing',
        b"\xff\xfe{}",
        b'{"user_id": 123}',
        b'{"user_id": "a"}{"user_id": "b"}',
        b'{"user_id": "a"}}',
        b'{"user_id": "a"},{"user_id": "b"}',
        b'{"user_id": "a"}],[{}',
        b' {"user_id": "a", "other": {"deep": [1, {"x": "]}"}]}}\n',
    ]
    msgs = _messages(spark, payloads)
    decoded = {r.kafka_offset: r for r in messages.decode_messages(msgs).collect()}
    assert sorted(decoded) == [0, 1, 2, 3, 11, 16]
    assert decoded[1].location == decoded[2].location == "Kraków"
    assert decoded[2].device is None and decoded[3].transaction_id is None
    assert decoded[11].user_id == "123"
    bad = {r.kafka_offset: r.reason for r in messages.undecodable_messages(msgs).collect()}
    assert bad == {k: "not_json_object" for k in (4, 5, 6, 7, 8, 9, 12, 13, 14, 15)} | {10: "invalid_utf8"}


def test_encode_then_decode(spark):
    events = spark.createDataFrame(EDGE_ROWS + AWKWARD, RAW_EVENT_SCHEMA)
    encoded = messages.encode_events(events)
    for r in encoded.collect():
        obj = json.loads(r.value)
        assert list(obj) == list(EVENT_COLUMNS)
        assert r.topic == f"synthetic_{obj['event_type']}_events"
    as_msgs = encoded.select(
        "topic",
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_time"),
        F.col("value").cast("binary").alias("value"),
    )
    back = messages.decode_messages(as_msgs).select(*EVENT_COLUMNS)
    stages = events.where(F.col("event_type").isin("view", "add_to_cart", "purchase"))
    assert sorted(back.collect(), key=repr) == sorted(stages.collect(), key=repr)


def test_daily_revenue_file(spark, scratch):
    path = f"{scratch}/rev.csv"
    with open(path, "w") as f:
        f.write("date,total_revenue\n2025-07-31,246900.0\ndate,total_revenue\n2025-07-31,100.0\n2025-08-01,\n2025-02-30,5\n")
    got = [tuple(r) for r in files.read_daily_revenue_csv(spark, path).collect()]
    import datetime as dt

    assert got == [
        (dt.date(2025, 7, 31), 246900.0),
        (None, None),
        (dt.date(2025, 7, 31), 100.0),
        (dt.date(2025, 8, 1), None),
        (None, 5.0),
    ]


def test_json_lines_with_dirty_lines(spark, scratch):
    from shopflow.operators import prepare

    path = f"{scratch}/events.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        for row in EDGE_ROWS:
            f.write(json.dumps({k: v for k, v in zip(EVENT_COLUMNS, row) if v is not None}) + "\n")
        # lines made up for the test: one cut short, one with an extra key
        f.write('{"transaction_id": "t13", "timestamp": "2025-03-01T09:00:00", "user_id"\n')
        f.write(json.dumps(dict(zip(EVENT_COLUMNS, EDGE_ROWS[0]), transaction_id="t14", referrer="x")) + "\n")
    events = files.read_events_json(spark, path)
    assert events.columns == list(EVENT_COLUMNS)
    assert events.count() == 14
    cleaned = prepare.clean_events(events)
    assert cleaned.count() == 11
    assert "t14" in {r.transaction_id for r in cleaned.collect()}


def test_kafka_source_rows_decode_like_stored_messages(spark, sf001):
    from pyspark.sql import functions as F

    stored = spark.read.parquet(f"{sf001}/event_messages.parquet")
    # rows laid out as the Kafka source delivers them
    as_kafka = stored.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        "topic",
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.col("kafka_time").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    via_kafka = messages.decode_messages(messages.from_kafka_columns(as_kafka))
    direct = messages.decode_messages(stored.select(*[f.name for f in MESSAGE_SCHEMA.fields]))
    assert via_kafka.columns == direct.columns
    assert via_kafka.exceptAll(direct).count() == 0 and direct.exceptAll(via_kafka).count() == 0
