"""Schemas and fixed vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of an event, in the order producers write them.
EVENT_COLUMNS = (
    "transaction_id",
    "timestamp",
    "user_id",
    "event_type",
    "product_id",
    "device",
    "location",
)

# Events on the wire and in the archive: seven nullable strings.
RAW_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])

# Events after the timestamp text has been parsed.
PARSED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampType() if c == "timestamp" else T.StringType(), True)
        for c in EVENT_COLUMNS
    ]
)

# Funnel stages in order; the position (1-based) is the stage number.
STAGES = ("view", "add_to_cart", "purchase")
VIEW, CART, PURCHASE = STAGES

# Revenue per purchase when the events carry no price.
UNIT_PRICE = 50.0

# Topic of each stage on the clickstream broker.
STAGE_TOPICS = {
    "view": "clickstream_view",
    "add_to_cart": "clickstream_add_to_cart",
    "purchase": "clickstream_purchase",
}

# Topic name pattern the event producer publishes to.
PUBLISH_TOPIC_FORMAT = "synthetic_%s_events"
# Topic of messages that belong to no stage.
DEAD_LETTER_TOPIC = "synthetic_invalid_events"

# Topic messages as stored or as delivered by the Kafka source after renaming.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_time", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")

# Committed positions of consumer groups.
CONSUMER_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("commit_time", T.TimestampType(), True),
    ]
)

# A daily revenue file as text, before parsing.
REVENUE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType(), True),
        T.StructField("total_revenue", T.StringType(), True),
    ]
)

# Element type of a user history.
HISTORY_ELEMENT = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
    ]
)
