"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled
to length one.  Labelled texts of a language are clustered, so that a language
written in several manners has a centroid for each.  A text gets the language of
the centroid with the greatest cosine, and is rejected when even that one is too
far away, or when it has no letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import Scorer, from_text

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
# Centroids are fitted on about so many labelled texts, shared equally by the
# languages; document frequencies come from all of them.
SAMPLE_TEXTS = 3000
CENTROIDS = 3
# Texts with a smaller cosine to every centroid are rejected.  Texts of fewer different trigrams
# than ENOUGH_TRIGRAMS are less like any language by chance, so less is asked of them.
MIN_SIMILARITY = 0.12
ENOUGH_TRIGRAMS = 80
UNKNOWN = "und"

# ASCII letters in lower case; other ASCII characters separate words.
_LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def trigram_weights(text: bytes) -> np.ndarray:
    """Damped counts of the text's letter trigrams, word boundaries included."""
    words = b" ".join([b"", *text.translate(_LETTERS).split(), b""])
    at = np.frombuffer(words, np.uint8).astype(np.uint32)
    grams = (at[:-2] << 16 | at[1:-1] << 8 | at[2:]) * np.uint32(2654435761)  # Knuth's multiplicative hash
    return np.log1p(np.bincount(grams >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors by k-means under cosine, started from
    the mean and then from the vector farthest from all centroids so far."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        farthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([vectors[nearest == c].mean(axis=0) for c in np.unique(nearest)]))
    return centroids


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    rarity: np.ndarray  # inverse document frequency of each bucket


def _document_frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    texts, seen = 0, np.zeros(BUCKETS, dtype=np.int64)
    for frame in frames:
        for text in frame["text"]:
            texts += 1
            seen += trigram_weights(text) > 0
    yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate([[texts], seen])})


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learns from the columns text and lang; rows without either are left out.

    Centroids are fitted on a sample of about ``sample_texts`` rows, spread evenly
    over the languages, or on all rows where there are fewer."""
    known = labelled.select(F.col("text").cast("binary").alias("text"), "lang").dropna()
    counted = known.select("text").mapInPandas(_document_frequencies, "bucket int, n long")
    seen = dict(counted.groupBy("bucket").agg(F.sum("n")).collect())
    rarity = np.log((1 + seen.get(-1, 0)) / (1 + np.array([seen.get(b, 0) for b in range(BUCKETS)])))

    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), rarity.astype(np.float32))
    share = sample_texts / len(sizes)
    wanted = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, share / n))])
    picked = known.where(F.rand(seed=17) < wanted[F.col("lang")])
    weigh = from_text(F.col("text"), "w: binary", lambda: lambda texts: [(trigram_weights(t).tobytes(),) for t in texts])
    rows = picked.select("lang", weigh.alias("t")).select("lang", "t.w").collect()
    languages, found = [], []
    for lang in sorted({r.lang for r in rows}):
        vectors = np.array([np.frombuffer(r.w, np.float32) for r in rows if r.lang == lang]) * rarity
        made = cluster(_unit(vectors), centroids)
        found.append(made)
        languages += [lang] * len(made)
    return LanguageModel(languages, np.vstack(found).astype(np.float32), rarity.astype(np.float32))


def _predictor(model: LanguageModel, min_similarity: float) -> Scorer:
    def predict(text: bytes) -> tuple:
        if not any(map(str.isalpha, text.decode())):
            return UNKNOWN, 0.0, True
        if not model.languages:
            return UNKNOWN, 0.0, False
        weights = trigram_weights(text)
        similar = model.centroids @ _unit(weights * model.rarity)
        best = int(similar.argmax())
        score = min(1.0, max(0.0, float(similar[best])))
        certain = min(1.0, np.count_nonzero(weights) / ENOUGH_TRIGRAMS)
        return model.languages[best], score, score < min_similarity * certain**2

    return lambda texts: list(map(predict, texts))


def identify_languages(docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with ``lang_pred``, the language of the nearest centroid; ``score``,
    its cosine; and ``rejected``, whether that is below ``min_similarity`` (less for short
    texts).  Of languages equally near, the first in the alphabet is taken.

    Null texts and texts without a letter are rejected with ``und`` and score 0.  If the
    model has learned nothing, all others get ``und`` and score 0 too, but none is rejected.
    Existing columns with these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    made = from_text(
        F.col("text"), "lang_pred: string, score: double, rejected: boolean",
        lambda: _predictor(shared.value, min_similarity),
    )
    names = ["lang_pred", "score", "rejected"]
    found = docs.drop(*names).withColumn("_found", made)
    return found.withColumns({name: F.col(f"_found.{name}") for name in names}).drop("_found")
