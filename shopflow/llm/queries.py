"""Text-corpus jobs over a folder of Parquet tables: each takes the session
and the folder, applies one operator to a whole table and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.decontaminate import mark_benchmark_passages
from shopflow.llm.exact_duplicates import duplicate_groups, normalised
from shopflow.llm.labels import labelled_texts
from shopflow.llm.language import fit_languages, identify_languages
from shopflow.llm.near_duplicates import near_duplicate_groups
from shopflow.llm.packing import pack_documents
from shopflow.llm.pages import extract_text
from shopflow.llm.personal_data import KINDS, fit_personal_data, mark_personal_data, spans_of, written_spans
from shopflow.llm.quality import resample
from shopflow.llm.sharding import shard_documents
from shopflow.llm.token_counts import section_tokens
from shopflow.llm.toxicity import fit_toxicity, score_toxicity
from shopflow.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie inside benchmark passages and
    which benchmark items they come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(docs, _table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the document that stands for all copies of its text, how
    many copies there are, and the digest of the normalised text.  A repeated row is
    returned as often as it occurs."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")).cast("binary"), 256).alias("text_sha256"))
    keys = ["doc_id", "text_sha256"]
    found = digests.join(duplicate_groups(docs).dropDuplicates(keys), keys, "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the packed training sequences."""
    return pack_documents(_table(spark, folder, "documents").select("doc_id", "text"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(_table(spark, folder, "documents").select("doc_id", "text"))


def _fold(parts: int) -> Column:
    """The part of the documents, from 0, that a document is assigned to by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.where(_fold(4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


SHARDS = 40


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = shard_documents(_table(spark, folder, "documents").select("doc_id", "text"), shards=SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labelled = labelled_texts(docs, _table(spark, folder, "labels").where(_fold(5) != 0), "toxic")
    scored = score_toxicity(docs, fit_toxicity(labelled))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the documents labelled as good, and whether it
    is drawn; as large a share is drawn as the labels call good."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = labelled_texts(docs, labels.where("quality = 1"), "quality")
    return resample(docs, good, round(docs.count() * (1.0 if share is None else share)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data the strict patterns find, a digest of their
    spans, and all spans with those that the trained model adds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_personal_data(docs, fit_personal_data(docs))
    counts = [F.size(spans_of(F.col("strict"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return marked.select(
        "doc_id", *counts, F.sha2(written_spans(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
        written_spans(F.concat("strict", "added")).alias("spans"),
    )
