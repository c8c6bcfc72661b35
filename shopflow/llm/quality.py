"""Quality by importance resampling towards a target corpus.

Two generative models draw hashed words and word pairs: one fitted on documents of
the wanted quality, one on the whole corpus.  A document's weight is the
log-likelihood ratio of the two.  Adding Gumbel noise to the weights and keeping the
k largest sums draws k documents without replacement, each in proportion to its
weight: what reads like the target stays, what does not goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import Scorer, from_text
from shopflow.llm.cuts import ROW_BITS, weighted_cuts
from shopflow.workspace import stored

BUCKETS = 1 << 16


def ngram_buckets(text: bytes) -> np.ndarray:
    """The buckets of the text's words and of its pairs of neighbouring words."""
    words = text.lower().split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = (hashes[:-1] * np.uint32(31) + hashes[1:]) * np.uint32(2654435761)  # Knuth's multiplicative hash
    return np.concatenate([hashes, pairs >> np.uint32(16)]) % BUCKETS


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for frame in frames:
        for text in frame["text"]:
            counts += np.bincount(ngram_buckets(text), minlength=BUCKETS)
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": counts})


def _log_chances(docs: DataFrame) -> np.ndarray:
    """The log-chance of each bucket in all texts of ``docs``, every bucket counted once more."""
    texts = docs.select(F.col("text").cast("binary").alias("text")).where("text is not null")
    counts = texts.mapInPandas(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    n = np.ones(BUCKETS)
    n[counts["bucket"]] += counts["n"]
    return np.log(n / n.sum())


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``docs`` with ``log_weight``: how much likelier the model of the ``target``
    texts is to write the document than the model of all ``docs``.  Null and empty
    texts weigh 0.  An existing column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(_log_chances(target) - _log_chances(docs))

    def prepare() -> Scorer:
        ratios = shared.value
        return lambda texts: [(float(ratios[ngram_buckets(text)].sum()),) for text in texts]

    weighed = docs.drop("log_weight").withColumn("_w", from_text(F.col("text"), "log_weight: double", prepare))
    return weighed.withColumn("log_weight", F.col("_w.log_weight")).drop("_w")


def sample_by_importance(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """``weighted`` (doc_id, log_weight and any others) with ``selected``, true for
    ``k`` rows drawn by their weights.  The same seed draws the same rows, in any
    order of the input.  Rows that repeat a doc_id are drawn together."""
    # A number strictly between 0 and 1 from the document's hash.
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = F.col("log_weight") - F.log(-F.log(chance))
    # As a whole number of 48 bits that keeps the order.
    rank = F.floor((F.greatest(F.lit(-6e7), F.least(F.lit(6e7), key)) + 6.5e7) * (1 << 20))
    place = F.shiftleft(rank, ROW_BITS).bitwiseOR(F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROW_BITS)))
    drawn = weighted.drop("selected").withColumn("_place", place)
    rows = drawn.select(F.col("_place").alias("place"), F.lit(1).cast("long").alias("size"), F.lit(0).alias("leaf"))
    total = rows.count()
    if k >= total or k <= 0:
        return drawn.drop("_place").withColumn("selected", F.lit(k > 0))
    cut = weighted_cuts(rows, {0: total - k}, {0: -1})[0]
    return drawn.withColumn("selected", F.col("_place") >= cut).drop("_place")


def resample(docs: DataFrame, target: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, selected) for every document: ``k`` are selected."""
    weighted = importance_weights(docs.select("doc_id", "text"), target).select("doc_id", "log_weight")
    return sample_by_importance(stored(weighted, "quality"), k, seed)
