"""Jobs that write: the archive, exports, streams and report pipelines.

Each runs its writes in a fresh folder under the session's checkpoint root
and returns what was written, read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import quality, revenue, topics
from shopflow.operators.activity import (
    daily_store_metrics,
    product_event_counts,
    product_event_counts_daily,
    user_histories,
)
from shopflow.operators.prepare import parse_events
from shopflow.operators.revenue import daily_revenue, parse_revenue_file
from shopflow.plans import reports
from shopflow.schema import MESSAGE_SCHEMA, PARSED_EVENT_SCHEMA, PURCHASE, STAGE_TOPICS, UNIT_PRICE
from shopflow.sources import files
from shopflow.sources.messages import (
    decode_messages,
    encode_events,
    flagged_messages,
    read_topic_stream,
    send_messages,
    undecodable_messages,
)
from shopflow.sources.parts import append_to_parts, parts_of, read_parts, write_parts
from shopflow.sources.tables import (
    read_consumer_offsets,
    read_event_log,
    read_event_messages,
    read_revenue_snapshot,
    table_path,
)
from shopflow.sources.versions import complete_versions, current_version, replace_version
from shopflow.streaming import jobs
from shopflow.streaming.sources import event_file_stream, message_file_stream
from shopflow.workspace import run_folder, stored

PRODUCT_KEY = ["product_id", "event_type"]
PRODUCT_COUNTS_SCHEMA = "product_id string, event_type string, count bigint"
DAILY_REVENUE_SCHEMA = "date date, total_revenue double"
DAILY_COUNTS_SCHEMA = "date date, product_id string, event_type string, count bigint"


def _table_glob(tables_dir: str, name: str) -> str:
    """A pattern that only the table matches: a file stream opens a folder or a
    pattern, and a table may be one file or a folder of files."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_file_stream(spark, _table_glob(tables_dir, "event_log"))


def _broker(spark: SparkSession) -> str | None:
    """The broker named by the setting spark.shopflow.bootstrap.servers, if any."""
    return spark.conf.get("spark.shopflow.bootstrap.servers", None)


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage topics: live where a broker is named, else the messages stored in the folder."""
    if broker := _broker(spark):
        return read_topic_stream(spark, broker, list(STAGE_TOPICS.values()))
    return message_file_stream(spark, _table_glob(tables_dir, "event_messages"))


def _snapshot(spark: SparkSession, job: str, aggregate: DataFrame) -> DataFrame:
    root = run_folder(spark, job)
    jobs.run(jobs.start_snapshot(aggregate, jobs.overwrite_parquet(f"{root}/snapshot"), f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/snapshot")


def _running(spark: SparkSession, root: str, aggregate: DataFrame, keys: list[str]) -> DataFrame:
    """The aggregate's rows after the stream has been read, each batch having written only what it changed."""
    jobs.run(jobs.start_changes(aggregate, f"{root}/changes", f"{root}/checkpoint"))
    return jobs.latest(spark.read.parquet(f"{root}/changes"), keys)


def _appended(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    root = run_folder(spark, job)
    jobs.run(jobs.start_append(rows, f"{root}/output", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/output")


# Streams over the archive
def stream_product_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running events per product and type over the archive read as a file stream."""
    counts = jobs.stream_product_event_counts(_event_stream(spark, tables_dir))
    return _running(spark, run_folder(spark, "stream_product_event_counts"), counts, PRODUCT_KEY)


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running daily revenue over the archive stream; late events update their day."""
    return _snapshot(spark, "stream_daily_revenue", jobs.stream_daily_revenue(_event_stream(spark, tables_dir)))


def stream_user_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user event lists over the archive stream, from events stored by user."""
    root = run_folder(spark, "stream_user_histories")
    jobs.run(jobs.start_user_events(_event_stream(spark, tables_dir), f"{root}/events", f"{root}/checkpoint"))
    return user_histories(spark.read.schema(PARSED_EVENT_SCHEMA).parquet(f"{root}/events"))


def stream_approx_funnel_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running approximate distinct users per stage, sketches kept as state."""
    return _snapshot(
        spark, "stream_approx_funnel_users", jobs.stream_approx_funnel_users(_event_stream(spark, tables_dir))
    )


# Streams over the topics
def stream_hourly_counts_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event-time counts from the topic stream with a one-hour watermark."""
    return _appended(
        spark,
        "stream_hourly_counts_with_watermark",
        jobs.stream_hourly_counts_with_watermark(_message_stream(spark, tables_dir)),
    )


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per transaction id from the topic stream."""
    return _appended(spark, "stream_dedupe_messages", jobs.stream_dedupe_messages(_message_stream(spark, tables_dir)))


def snapshot_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running product counts from the topic stream, written as a CSV snapshot."""
    root = run_folder(spark, "snapshot_product_counts")
    counts = product_event_counts(decode_messages(_message_stream(spark, tables_dir)))
    files.write_report(_running(spark, root, counts, PRODUCT_KEY), f"{root}/product_counts")
    return files.read_report(spark, f"{root}/product_counts", PRODUCT_COUNTS_SCHEMA)


def snapshot_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running daily revenue from the topic stream, written as a date-sorted CSV."""
    root = run_folder(spark, "snapshot_daily_revenue")
    totals = daily_revenue(parse_events(decode_messages(_message_stream(spark, tables_dir))))
    jobs.run(
        jobs.start_snapshot(totals, jobs.overwrite_csv(f"{root}/daily_revenue", ["date"]), f"{root}/checkpoint")
    )
    return files.read_report(spark, f"{root}/daily_revenue", DAILY_REVENUE_SCHEMA)


def _archive_batch(flagged: DataFrame, batch: int, out_dir: str) -> DataFrame:
    """Write one batch of flagged messages to the archive and the quarantine; return its events.
    Files lie in folders named by the batch, so a repeated batch replaces its own."""
    events = flagged.where("reason IS NULL")
    (
        files.by_type(events)
        .withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(files.ARCHIVE_FOLDER, "batch")
        .json(f"{out_dir}/archive")
    )
    rejected = flagged.where("reason IS NOT NULL").select(*MESSAGE_SCHEMA.names, "reason")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch}")
    return events


def _count_batch(events: DataFrame, batch: int, out_dir: str) -> None:
    """Add a batch's events to the daily counts, then renew the two snapshots from these."""
    spark, counts = events.sparkSession, f"{out_dir}/daily_counts"
    product_event_counts_daily(parse_events(events)).write.mode("overwrite").parquet(f"{counts}/batch={batch}")
    # A batch that stopped midway and was never repeated can only be a later one.
    known = spark.read.schema(f"{DAILY_COUNTS_SCHEMA}, batch bigint").parquet(counts).where(F.col("batch") <= batch)
    products = known.groupBy("product_id", "event_type").agg(F.sum("count").alias("count"))
    jobs.overwrite_csv(f"{out_dir}/product_counts")(products, batch)
    bought = known.where((F.col("event_type") == PURCHASE) & F.col("date").isNotNull())
    revenue_by_day = bought.groupBy("date").agg((F.sum("count") * UNIT_PRICE).alias("total_revenue"))
    jobs.overwrite_csv(f"{out_dir}/daily_revenue", ["date"])(revenue_by_day, batch)


def ingest(
    messages: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, snapshots: bool = True
) -> StreamingQuery:
    """Start ingesting a message stream: every batch is decoded once and feeds the archive (JSON
    lines by event type), the quarantine of undecodable messages and, with ``snapshots``, the
    daily counts behind the CSV files of product counts and daily revenue.

    A batch that stopped between two outputs is repeated from the checkpoint and replaces what
    it had written, so no message is lost or counted twice."""

    def write(batch: DataFrame, number: int) -> None:
        # Only messages that are set aside need their payload any more.
        payload = F.when(F.col("reason").isNotNull(), F.col("value"))
        flagged = flagged_messages(batch).withColumn("value", payload).persist()
        events = _archive_batch(flagged, number, out_dir)
        if snapshots:
            _count_batch(events, number, out_dir)
        flagged.unpersist()

    return jobs.start_batches(messages, write, checkpoint_dir, trigger)


def clickstream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topics as a stream and return the archive it wrote.  With the setting
    spark.shopflow.ingest.folder, every run goes on where the last one stopped."""
    root = spark.conf.get("spark.shopflow.ingest.folder", None) or run_folder(spark, "clickstream_ingest")
    jobs.run(ingest(_message_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return files.read_archive(spark, f"{root}/out/archive")


def topics_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topics, compute the store's reports from that archive alone, and
    return its summary by product, location and device."""
    root = run_folder(spark, "topics_to_reports")
    jobs.run(ingest(_message_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint", snapshots=False))
    return reports.store_reports(spark, files.read_archive(spark, f"{root}/out/archive"), f"{root}/reports")["summary"]


def forward_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every message to the topic of its event's type or the dead-letter topic, and
    return the routed messages.  Where a broker is named they are sent to it as well; after a
    stop the last batch may be sent again, but none is skipped."""
    root, broker = run_folder(spark, "forward_topic_messages"), _broker(spark)

    def forward(batch: DataFrame, number: int) -> None:
        folder = f"{root}/output/batch={number}"
        batch.write.mode("overwrite").parquet(folder)
        if broker:
            routed = spark.read.schema(batch.schema).parquet(folder)
            send_messages(routed.select(F.col("target_topic").alias("topic"), "value"), broker, folder)

    routed = topics.route_messages(_message_stream(spark, tables_dir))
    jobs.run(jobs.start_batches(routed, forward, f"{root}/checkpoint"))
    return spark.read.schema(routed.schema).parquet(f"{root}/output").select(routed.columns)


def stream_cart_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in a cart for an hour.  State is one row per carted or bought
    product of a user, so a purchase withdraws its reminder however late it arrives."""
    states = topics.cart_states(_message_stream(spark, tables_dir))
    return topics.cart_reminders(
        _running(spark, run_folder(spark, "stream_cart_reminders"), states, ["user_id", "product_id"])
    )


# Batch writes
def publish_events_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the archive's stage events to their topics and return what was sent.  The
    broker is named by the setting spark.shopflow.bootstrap.servers; without it,
    messages are stored as files by topic."""
    events = encode_events(read_event_log(spark, tables_dir))
    folder = f"{run_folder(spark, 'publish_events_to_topics')}/topics"
    broker = _broker(spark)
    send_messages(events, broker, folder)
    return events if broker else spark.read.schema(events.schema).parquet(folder).select(events.columns)


def standardized_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive as a typed table with one row per event and one spelling per value."""
    return stored(quality.standardized_events(read_event_log(spark, tables_dir)), "standardized_events")


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the archive to a JSON-lines folder split by event type and read it back."""
    root = run_folder(spark, "archive_events")
    files.archive_events(read_event_log(spark, tables_dir), f"{root}/archive")
    return files.read_archive(spark, f"{root}/archive")


def export_events_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a raw event CSV and read it back."""
    root = run_folder(spark, "export_events_csv")
    files.export_events_csv(read_event_log(spark, tables_dir), f"{root}/events_csv")
    return files.read_events_csv(spark, f"{root}/events_csv")


# Report pipelines
def event_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the event analysis report; return its top products per location."""
    root = run_folder(spark, "event_analysis_report")
    parts = reports.event_analysis_report(
        spark,
        read_event_log(spark, tables_dir), parse_revenue_file(read_revenue_snapshot(spark, tables_dir)), root
    )
    return parts["top_products"]


def product_conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the conversion report; return the per-product conversion."""
    root = run_folder(spark, "product_conversion_report")
    return reports.product_conversion_report(spark, read_event_log(spark, tables_dir), root)["product_conversion"]


def product_insights_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the insights report; return the most viewed products nobody bought."""
    root = run_folder(spark, "product_insights_report")
    return reports.product_insights_report(spark, read_event_log(spark, tables_dir), root)["viewed_never_purchased"]


# Consumers of the stored backlog
def resume_and_archive(
    spark: SparkSession,
    messages: DataFrame,
    offsets: DataFrame,
    group: str,
    archive_path: str,
    quarantine_path: str,
    offsets_path: str,
) -> DataFrame:
    """Process what ``group`` has not read yet: archive the decodable events,
    quarantine the rest, and only then write the advanced offsets table to
    ``offsets_path``.  Both outputs go to a folder named by the offsets they
    start from.  A failure before the last write leaves the old offsets in
    force; the next run then writes the same folder anew, and each message is
    archived once.  Returns the messages that were processed."""
    pending = topics.resume_from_committed_offsets(messages, offsets, group)
    pending = pending.checkpoint()
    batch = f"batch={topics.commit_name(offsets, group)}"
    events = files.by_type(decode_messages(pending))
    events.write.mode("overwrite").partitionBy(files.ARCHIVE_FOLDER).json(f"{archive_path}/{batch}")
    undecodable_messages(pending).write.mode("overwrite").parquet(f"{quarantine_path}/{batch}")
    topics.advance_offsets(offsets, pending, group).write.mode("overwrite").parquet(offsets_path)
    return pending


def resume_from_committed_offsets(spark: SparkSession, tables_dir: str, group: str = "archive-writer") -> DataFrame:
    """Archive what the group has not processed, commit, and return those messages."""
    root = run_folder(spark, "resume_from_committed_offsets")
    pending = resume_and_archive(
        spark,
        read_event_messages(spark, tables_dir),
        read_consumer_offsets(spark, tables_dir),
        group,
        f"{root}/archive",
        f"{root}/quarantine",
        f"{root}/offsets",
    )
    return pending


def _set_aside(messages: DataFrame, path: str) -> DataFrame:
    """Write undecodable messages and those without a transaction id to ``path``; return the events of the rest."""
    # Only messages that are set aside need their payload any more.
    payload = F.when(F.col("transaction_id").isNull(), F.col("value"))
    flagged = stored(flagged_messages(messages).withColumn("value", payload), "merge")
    reason = F.coalesce("reason", F.lit("no_transaction_id")).alias("reason")
    rejected = flagged.where("transaction_id IS NULL").select(*messages.columns, reason)
    rejected.write.mode("overwrite").parquet(path)
    return flagged.where("reason IS NULL")


def merge_into_archive(
    spark: SparkSession, archive: DataFrame, messages: DataFrame, archive_root: str, set_aside_path: str
) -> DataFrame:
    """Merge the decoded messages into the archive and set aside undecodable messages
    and those without a transaction id.  The merged archive becomes the current
    version of ``archive_root`` only once it is complete."""
    merged = topics.merge_messages_into_archive(archive, _set_aside(messages, set_aside_path))
    return read_parts(spark, replace_version(spark, archive_root, lambda folder: write_parts(merged, folder)))


def extend_archive(spark: SparkSession, messages: DataFrame, archive_root: str, set_aside_path: str) -> DataFrame:
    """Add the events that are new to the archive ``merge_into_archive`` wrote, and return it whole.

    An archived row always stays as it is, so only ids are compared, and only in the parts that the
    messages fall into.  If a run stops while its files are put in place, readers may see some of its
    events; running it again adds the others.  One job at a time may write to an archive."""
    decoded = _set_aside(messages, set_aside_path)
    path = current_version(spark, archive_root)
    known, parts = parts_of(decoded.where("transaction_id IS NOT NULL"), path)
    append_to_parts(topics.new_events(known, decoded), path, parts)
    return read_parts(spark, path)


def _merged_archive(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, str]:
    """The archive with the events of the topics, and the folder the job keeps its tables in.  Where
    the setting spark.shopflow.archive.folder names one, a merged archive found there is extended."""
    root = spark.conf.get("spark.shopflow.archive.folder", None) or run_folder(spark, job)
    messages, aside = read_event_messages(spark, tables_dir), f"{root}/set_aside/{uuid.uuid4().hex}"
    if complete_versions(spark, f"{root}/archive"):
        return extend_archive(spark, messages, f"{root}/archive", aside), root
    return merge_into_archive(spark, read_event_log(spark, tables_dir), messages, f"{root}/archive", aside), root


def merge_messages_into_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the archive up to date with the events of the topics."""
    return _merged_archive(spark, tables_dir, "merge_messages_into_archive")[0]


def refresh_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the topics into the archive, then replace the daily store figures."""
    archive, root = _merged_archive(spark, tables_dir, "refresh_daily_metrics")
    metrics = daily_store_metrics(parse_events(archive.where("transaction_id IS NOT NULL")))
    return spark.read.parquet(replace_version(spark, f"{root}/daily_metrics", metrics.write.parquet))


def restate_revenue_file(spark: SparkSession, revenue_file: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Write the restated daily revenue as one CSV sorted by date with a header.  It
    becomes the current version of ``root`` only once it is complete."""
    restated = revenue.restate_daily_revenue(revenue_file, events)
    path = replace_version(spark, root, lambda folder: files.write_report(restated, folder, sort_by=["date"]))
    return files.read_report(spark, path, DAILY_REVENUE_SCHEMA)


def restate_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the revenue file by one restated from the archive."""
    root = run_folder(spark, "restate_daily_revenue")
    return restate_revenue_file(
        spark,
        parse_revenue_file(read_revenue_snapshot(spark, tables_dir)),
        parse_events(read_event_log(spark, tables_dir)),
        f"{root}/daily_revenue",
    )


def invalid_events_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid and quarantined rows apart; return the quarantined rows."""
    root = run_folder(spark, "invalid_events_quarantine")
    quality.write_quarantine(read_event_log(spark, tables_dir), f"{root}/valid", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")
