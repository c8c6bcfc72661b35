"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the folder of tables; its result is written as Parquet and
read again as the input of the next.  All but the last return documents with their
own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm.decontaminate import decontaminate
from shopflow.llm.exact_duplicates import drop_exact_duplicates
from shopflow.llm.language import fit_languages, identify_languages
from shopflow.llm.near_duplicates import drop_near_duplicates
from shopflow.llm.packing import pack_documents
from shopflow.sources.tables import table_path
from shopflow.workspace import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or far from every language of the labelled ones."""
    return identify_languages(docs, fit_languages(docs)).where("not rejected").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first of the documents with equal texts."""
    return drop_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate(docs, spark.read.parquet(table_path(folder, "benchmark")))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokens of all documents left into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_fingerprints),
    ("benchmark", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
