"""Exact duplicates by progressive refinement.

Documents are first grouped by length, then by a hash of their first
characters, and only those that still share a group are hashed in full.  Each
step keeps the documents whose group has more than one member, so the full text
is hashed only where a duplicate is still possible.  Texts are compared after
every run of white space is replaced by one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.rows import few, without_ids
from shopflow.workspace import stored

PREFIX = 256


def normalised(text: Column) -> Column:
    """``text`` (null: empty) with every run of ASCII white space as one space."""
    # Single spaces, nearly all white space there is, are left as they stand.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), runs, " ")


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose values of ``keys`` occur more than once."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    repeated = stored(repeated, "exact-duplicates")
    return rows.join(F.broadcast(repeated) if few(repeated) else repeated, keys, "left_semi")


def duplicate_groups(docs: DataFrame, prefix: int = PREFIX) -> DataFrame:
    """(doc_id, keep_id, group_size, text_sha256) for every document whose text occurs
    more than once; keep_id is the smallest doc_id of the group.

    Null texts count as empty and are equal to each other.  A row that repeats
    a doc_id counts towards group_size."""
    text = normalised(F.col("text"))
    shape = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.length("text").alias("length"), F.xxhash64(F.substring("text", 1, prefix)).alias("head")
    )
    shape = stored(shape, "exact-duplicates")
    alike = stored(_shared(_shared(shape, ["length"]), ["length", "head"]).select("doc_id").distinct(), "exact-duplicates")
    digest = F.sha2(text.cast("binary"), 256).alias("text_sha256")
    if few(alike):
        full = docs.join(F.broadcast(alike), "doc_id", "left_semi").select("doc_id", digest)
    else:  # hashing every text costs less than a shuffle of the texts
        full = docs.select("doc_id", digest).join(alike, "doc_id", "left_semi")
    full = stored(full, "exact-duplicates")
    groups = full.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "exact-duplicates")
    # Sent to the copies, so that those of one text don't meet in one task; where there are
    # too many groups for that, Spark can split the copies of a stored table by itself.
    return full.join(F.broadcast(groups) if few(groups) else groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts: the one with the
    smallest doc_id.  Rows that share a doc_id stay or go together."""
    return without_ids(docs, stored(duplicate_groups(docs).where("doc_id <> keep_id").select("doc_id"), "exact-duplicates"))
