"""Consumers of the stored topic backlog: resume, merge and restate jobs."""
from shopflow.plans import streams
from shopflow.sources.messages import decode_messages, undecodable_messages
from shopflow.sources.tables import (
    read_event_log,
    read_event_messages,
)


def test_merge_is_idempotent(spark, sf001, scratch):
    messages = read_event_messages(spark, sf001)
    once = streams.merge_into_archive(
        spark, read_event_log(spark, sf001), messages, f"{scratch}/m1", f"{scratch}/s1"
    )
    twice = streams.merge_into_archive(spark, once, messages, f"{scratch}/m2", f"{scratch}/s2")
    assert once.count() == once.select("transaction_id").distinct().count()
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    reasons = {r.reason for r in spark.read.parquet(f"{scratch}/s1").select("reason").distinct().collect()}
    assert reasons <= {"invalid_utf8", "not_json_object", "no_transaction_id"}
    undecodable = undecodable_messages(messages)
    set_aside = spark.read.parquet(f"{scratch}/s1").where("reason <> 'no_transaction_id'")
    assert sorted(set_aside.collect(), key=repr) == sorted(undecodable.collect(), key=repr)
