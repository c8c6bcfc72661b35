"""Labelled documents, joined without moving their texts while there are few labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.rows import few


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, text, label) of the documents that have one; null labels and null texts are left out."""
    marks = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    marks = F.broadcast(marks) if few(marks) else marks
    return docs.select("doc_id", "text").where("text is not null").join(marks, "doc_id")
