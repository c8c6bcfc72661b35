"""Topic messages: decoding JSON payloads into events, setting aside those
that do not decode, and encoding events for publishing.

Everything is expressed with Spark's JSON and UTF-8 functions, so a batch
of messages from a table, a file stream or the Kafka source is decoded in
the JVM without Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.schema import EVENT_COLUMNS, PUBLISH_TOPIC_FORMAT, RAW_EVENT_SCHEMA, STAGES

# A payload is parsed as the first element of a JSON array whose second one is
# an object with this key.  The parser stops at the end of a complete value; only
# when the payload is exactly one value does the array hold these two elements.
_END = "_end_of_payload"
_DECODE_SCHEMA = T.ArrayType(T.StructType(RAW_EVENT_SCHEMA.fields + [T.StructField(_END, T.StringType())]))
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}
# Spark writes some values into text anew: 1.50 as 1.5, -0 as 0, objects and lists without
# their spaces.  Where a message may have such a value, its values are cut out by position.
_REWRITTEN = r'"\s*+:\s*+(?:-0|-?\d+[.eE]|[\[{])'
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Values may be nested so deep; deeper ones stay as Spark writes them.
NESTING = 20


def _nested(depth: int) -> str:
    """An object or a list with others inside, up to ``depth`` levels."""
    inner = f"{_STRING}|{_nested(depth - 1)}" if depth > 1 else _STRING
    return rf'[\[{{][^"\[\]{{}}]*+(?:(?:{inner})[^"\[\]{{}}]*+)*+[\]}}]'


# A key of the payload itself and its value.
_PAIR = rf"(?s)(?:^\s*+\{{|\G(?!^)\s*+,)\s*+({_STRING})\s*+:\s*+({_STRING}|{_nested(NESTING)}|[^\s,}}\]]++)"
# JSON white space, allowed around the object.
_JSON_SPACE = " \t\n\r"

META_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_time")


def _parsed_payloads(messages: DataFrame) -> DataFrame:
    """Messages with the payload parsed once: ``_json`` (the payload and the end
    mark, or null), ``_utf8`` (valid UTF-8), ``_object`` (starts as an object) and
    ``_written`` (keys and values as written, where Spark may write them anew)."""
    text = F.col("value").cast("string")
    keys, values = (F.regexp_extract_all(text, F.lit(_PAIR), F.lit(part)) for part in (1, 2))
    return messages.select(
        "*",
        F.from_json(
            F.concat(F.lit("["), text, F.lit(f',{{"{_END}":""}}]')), _DECODE_SCHEMA, _STRICT_JSON
        ).alias("_json"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("_utf8"),
        F.coalesce(F.ltrim(text, F.lit(_JSON_SPACE)).startswith("{"), F.lit(False)).alias("_object"),
        F.when(text.rlike(_REWRITTEN), F.arrays_zip(keys.alias("key"), values.alias("value"))).alias("_written"),
    )


def _field(name: str, parsed: Column) -> Column:
    """A field as written: ``parsed`` if it is a string or null, else its text in the payload."""
    pairs = F.filter("_written", lambda pair: pair["key"] == F.lit(f'"{name}"'))
    value = F.try_element_at(pairs, F.lit(-1))["value"]  # of a repeated key, the last value counts
    return F.when(parsed.isNotNull() & ~value.startswith('"'), value).otherwise(parsed).alias(name)


def _decodable() -> Column:
    payload, end = F.get("_json", F.lit(0)), F.get("_json", F.lit(1))
    whole = (F.size("_json") == 2) & payload.isNotNull() & payload[_END].isNull() & end[_END].isNotNull()
    return F.col("_utf8") & F.col("_object") & F.coalesce(whole, F.lit(False))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decodable messages as events: message metadata plus the seven fields
    as written (absent or null keys give null, other keys are ignored).

    Undecodable messages are dropped by a generator over the parsed column
    rather than a filter, so the optimizer cannot push the test below the
    parse and run the JSON parser twice per message."""
    meta = [c for c in META_COLUMNS if c in messages.columns]
    parsed = _parsed_payloads(messages)
    kept = F.filter("_json", lambda j: _decodable() & j[_END].isNull())
    found = parsed.select(*meta, "_written", F.inline(kept))
    return found.select(*meta, *[_field(c, F.col(c)) for c in EVENT_COLUMNS])


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, unchanged, with ``reason``:
    'invalid_utf8' or 'not_json_object'."""
    parsed = _parsed_payloads(messages)
    return parsed.where(~_decodable()).select(
        *messages.columns,
        F.when(~F.col("_utf8"), F.lit("invalid_utf8")).otherwise(F.lit("not_json_object")).alias("reason"),
    )


def flagged_messages(messages: DataFrame) -> DataFrame:
    """Every message, unchanged, with the seven fields of its event and ``reason``:
    null, or why it does not decode, as in ``undecodable_messages``."""
    payload = F.get("_json", F.lit(0))
    why = F.when(~F.col("_utf8"), F.lit("invalid_utf8")).otherwise(F.lit("not_json_object"))
    return _parsed_payloads(messages).select(
        *messages.columns,
        *[_field(c, F.when(_decodable(), payload[c])) for c in EVENT_COLUMNS],
        F.when(~_decodable(), why).alias("reason"),
    )


def payload_values(messages: DataFrame) -> DataFrame:
    """(topic, kafka_time, key, type) for every key of every decodable payload, its JSON type
    being that of the key's last value.  Keys are compared after resolving escapes."""
    text = F.col("value").cast("string")
    keys, values = (F.regexp_extract_all(text, F.lit(_PAIR), F.lit(part)) for part in (1, 2))
    plain = F.transform(keys, lambda k: F.when(k.contains("\\"), F.from_json(F.concat(F.lit("["), k, F.lit("]")), "array<string>")[0]).otherwise(F.substring(k, F.lit(2), F.length(k) - 2)))
    first = F.substring("pair.value", 1, 1)
    kind = (
        F.when(first == '"', "string").when(first == "{", "object").when(first == "[", "array")
        .when(first == "n", "null").when(first.isin("t", "f"), "boolean").otherwise("number")
    )
    read = _parsed_payloads(messages).where(_decodable()).select("topic", "kafka_time", plain.alias("keys"), values.alias("values"))
    last = F.filter(F.arrays_zip(F.col("keys").alias("key"), F.col("values").alias("value"), F.sequence(F.lit(1), F.size("keys")).alias("at")),
                    lambda pair: ~F.array_contains(F.slice("keys", pair["at"] + 1, F.size("keys")), pair["key"]))
    pairs = read.where(F.size("keys") > 0).select("topic", "kafka_time", F.explode(last).alias("pair"))
    return pairs.select("topic", "kafka_time", F.col("pair.key").alias("key"), kind.alias("type"))


def encode_events(events: DataFrame, topic_format: str = PUBLISH_TOPIC_FORMAT) -> DataFrame:
    """(topic, value) per stage event: the topic of its type and a JSON object
    with exactly the seven fields, null fields written as JSON null.  Events of
    other types are not published."""
    return events.where(F.col("event_type").isin(*STAGES)).select(
        F.format_string(topic_format, F.col("event_type")).alias("topic"),
        F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"}).alias("value"),
    )


def send_messages(messages: DataFrame, bootstrap_servers: str | None, folder: str) -> None:
    """Send (topic, value) rows without a key: to the broker where one is named, else
    to files in ``folder``, one sub-folder per topic.  Either way every task's
    messages are flushed before it completes."""
    if bootstrap_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    else:
        messages.write.mode("append").partitionBy("topic").parquet(folder)


def read_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest"
) -> DataFrame:
    """Subscribe to topics as a stream, with the message columns renamed as in
    the stored message table (topic, kafka_partition, kafka_offset,
    kafka_time, value)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return from_kafka_columns(raw)


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the stored message layout."""
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_time"),
        F.col("value"),
    )


# DuckDB queries stating the expected results.
DECODED_MESSAGES_SQL = """
SELECT topic, kafka_partition, kafka_offset, kafka_time,
       j->>'transaction_id' AS transaction_id, j->>'timestamp' AS timestamp,
       j->>'user_id' AS user_id, j->>'event_type' AS event_type,
       j->>'product_id' AS product_id, j->>'device' AS device, j->>'location' AS location
FROM (SELECT *, TRY(decode(value)) AS t FROM event_messages) m,
     LATERAL (SELECT CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j) x
WHERE j IS NOT NULL
"""
DECODE_EVENT_MESSAGES_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, transaction_id, timestamp, user_id, event_type,
       product_id, device, location
FROM ({DECODED_MESSAGES_SQL}) d
"""
QUARANTINE_UNDECODABLE_MESSAGES_SQL = """
SELECT topic, kafka_partition, kafka_offset, kafka_time, value,
       CASE WHEN TRY(decode(value)) IS NULL THEN 'invalid_utf8' ELSE 'not_json_object' END AS reason
FROM event_messages
WHERE TRY(decode(value)) IS NULL OR NOT json_valid(TRY(decode(value)))
   OR json_type(TRY(decode(value))::JSON) <> 'OBJECT'
"""
PUBLISH_EVENTS_TO_TOPICS_SQL = """
SELECT 'synthetic_' || event_type || '_events' AS topic,
       to_json({'transaction_id': transaction_id, 'timestamp': timestamp, 'user_id': user_id,
                'event_type': event_type, 'product_id': product_id, 'device': device,
                'location': location})::VARCHAR AS value
FROM event_log WHERE event_type IN ('view', 'add_to_cart', 'purchase')
"""
DECODED_EVENTS_SQL = f"""
SELECT transaction_id, timestamp, user_id, event_type, product_id, device, location
FROM ({DECODED_MESSAGES_SQL}) d
"""
DEDUPED_MESSAGES_SQL = f"""
SELECT DISTINCT ON (transaction_id) * FROM ({DECODED_EVENTS_SQL}) e
WHERE transaction_id IS NOT NULL
"""
DECODED_PRODUCT_COUNTS_SQL = f"""
SELECT product_id, event_type, count(*)::BIGINT AS count FROM ({DECODED_EVENTS_SQL}) e GROUP BY 1, 2
"""
DECODED_DAILY_REVENUE_SQL = rf"""
SELECT timezone('UTC', ts)::DATE AS date, 50.0::DOUBLE * count(*) AS total_revenue
FROM (SELECT *, CASE WHEN regexp_full_match(timestamp,
                     '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
                     THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{{2}}:\d{{2}})$')
                                        THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts
      FROM ({DECODED_EVENTS_SQL}) e) x
WHERE event_type = 'purchase' AND ts IS NOT NULL GROUP BY 1
"""
