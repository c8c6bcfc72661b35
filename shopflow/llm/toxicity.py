"""Toxicity by two language models, one of toxic and one of ordinary documents.

Each model gives the chance of a word in two steps: of its beginning, and of the whole word
after this beginning.  Both are smoothed by the method of Kneser and Ney: what a class has seen
too rarely is filled in from the counts of both classes together, and these from how many
different words begin alike.  The models so agree on what tells nothing, and a form of an insult
that was never seen is still recognised by its beginning.

A document's log-likelihood ratio, toxic against ordinary, is divided by its length.  A logistic
curve, fitted on labelled documents that the models have not seen, turns it into a score from 0
to 1.  It looks at two numbers: the ratio over all words, which sums up many mildly telling ones,
and the part of it that comes from words on which the models clearly disagree, since a few
insults in a long text would drown in the first.

The models learn from a bounded sample of labelled documents, so that their counts fit into
every worker, and the documents to be scored are read once, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import Scorer, from_text
from shopflow.workspace import stored

# At most so many labelled documents are learned from, chosen by a hash of their ids.
LABELLED_DOCUMENTS = 10_000
WINDOW = 12  # characters that are looked at together; longer words are several pieces
BEGINNING = 4
DISCOUNT = 0.75
# The models clearly disagree on a word from this log-likelihood ratio on; it counts less itself.
MARGIN = 3.0
# Added to the length, so that a single word of a short text is no proof.
EXTRA_WORDS = 20
# One in so many labelled documents fits the curve; the others train the models.
CALIBRATION_PART = 5
# Each Python worker remembers so many words that it has met.
KEPT_WORDS = 400_000
_END = "$"
# ASCII characters that are no letters separate words.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS).split()


# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: no space parts their words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _pieces(word: bytes) -> list[str]:
    """A word as spelled.  Of a long one, a window slides over all characters; where
    words are not parted by spaces, one may begin at any character."""
    text = word.decode()
    if not text.isascii() and _UNSPACED.search(text):
        starts = len(text)
    else:
        starts = max(1, len(text) - WINDOW + 1)
    return [text[k : k + WINDOW] + (_END if k + WINDOW >= len(text) else "") for k in range(starts)]


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for label, texts in frame.groupby("label")["text"]:
            counts: Counter = Counter()
            for text in texts:
                counts.update(_words(text))
            pieces = [(piece, n) for word, n in counts.items() for piece in _pieces(word)]
            yield pd.DataFrame({"word": [p for p, _ in pieces], "label": label, "n": [n for _, n in pieces]})


@dataclass
class ToxicityModel:
    """Log-likelihood ratios, toxic against ordinary: ``words`` of every known piece of a word,
    ``beginnings`` of other pieces that begin in a known way.  ``slopes`` and ``offset`` are the
    curve from a document's two numbers to its score."""

    words: dict[str, float] = field(default_factory=dict)
    beginnings: dict[str, float] = field(default_factory=dict)
    slopes: tuple[float, float] = (0.0, 0.0)
    offset: float = -math.inf


def _smoothed(n: pd.Series, kinds: pd.Series | int, total: pd.Series | int, below: pd.Series) -> pd.Series:
    return ((n - DISCOUNT).clip(lower=0) + DISCOUNT * kinds * below) / total


def _learned(counts: pd.DataFrame) -> ToxicityModel:
    """From the columns word, ordinary and toxic, the counts in each class."""
    if not (counts["ordinary"].any() and counts["toxic"].any()):
        return ToxicityModel()
    counts = counts.assign(begin=counts["word"].str[:BEGINNING], o_kinds=counts["ordinary"] > 0, t_kinds=counts["toxic"] > 0, kinds=1)
    begun = counts.groupby("begin")[["ordinary", "toxic", "o_kinds", "t_kinds", "kinds"]].sum()
    low = begun["kinds"] / len(counts)
    toxic = _smoothed(begun["toxic"], (begun["toxic"] > 0).sum(), begun["toxic"].sum(), low)
    begun["ratio"] = np.log(toxic / _smoothed(begun["ordinary"], (begun["ordinary"] > 0).sum(), begun["ordinary"].sum(), low))

    # What follows a beginning tells more only where both classes have it.
    shared = begun[(begun["ordinary"] > 0) & (begun["toxic"] > 0)]
    rows = counts.join(shared, on="begin", rsuffix="_all", how="inner")
    most = rows[["o_kinds_all", "t_kinds_all"]].max(axis=1)
    both = _smoothed(rows["ordinary"] + rows["toxic"], most, rows["ordinary_all"] + rows["toxic_all"], 1 / (rows["kinds_all"] + 1))
    toxic = _smoothed(rows["toxic"], rows["t_kinds_all"], rows["toxic_all"], both)
    more = np.log(toxic / _smoothed(rows["ordinary"], rows["o_kinds_all"], rows["ordinary_all"], both))
    words = counts["begin"].map(begun["ratio"]).add(more, fill_value=0.0)
    other = begun["ratio"].add(np.log(shared["t_kinds"] / shared["toxic"] * shared["ordinary"] / shared["o_kinds"]), fill_value=0.0)
    return ToxicityModel(dict(zip(counts["word"], words.tolist(), strict=True)), other.to_dict())


def _weigher(model: ToxicityModel) -> Scorer:
    known: dict[bytes, tuple[float, float, int]] = {}

    def weigh(word: bytes) -> tuple[float, float, int]:
        found = known.get(word)
        if found is None:
            pieces = _pieces(word)
            ratios = [model.words.get(p, model.beginnings.get(p[:BEGINNING], 0.0)) for p in pieces]
            found = sum(r - MARGIN for r in ratios if r > MARGIN), sum(ratios), len(pieces)
            if len(known) < KEPT_WORDS:
                known[word] = found
        return found

    def evidence(text: bytes) -> tuple:
        clear, ratio, length = 0.0, 0.0, EXTRA_WORDS
        for some, all_, pieces in map(weigh, _words(text.decode())):
            clear += some
            ratio += all_
            length += pieces
        # The magnitude of clear evidence counts rather than its amount.
        return math.log(clear / length + 0.01), ratio / length

    return lambda texts: list(map(evidence, texts))


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``_evidence``: a document's two numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("_evidence", from_text(F.col("text"), "clear: double, ratio: double", lambda: _weigher(shared.value)))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, float], float]:
    """Slopes and offset by logistic regression with a slight ridge.  More evidence never lowers
    a score: a number that would do so is left out."""
    used = [0, 1]
    while True:
        x = np.column_stack([evidence[:, used], np.ones(len(evidence))])
        beta, ridge = np.zeros(len(used) + 1), np.diag([0.05] * len(used) + [1e-6])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            step = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge
            beta = beta + np.linalg.solve(step, x.T @ (toxic - p) - ridge @ beta)
        if all(beta[:-1] >= 0):
            slopes = dict(zip(used, map(float, beta), strict=False))
            return (slopes.get(0, 0.0), slopes.get(1, 0.0)), float(beta[-1])
        used.pop(int(np.argmin(beta[:-1])))


def fit_toxicity(labelled: DataFrame, most: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Learns from the columns doc_id, text and label (1 toxic, 0 ordinary) of at most so many
    documents.  If one of the two labels is missing there is nothing to tell apart, and all
    scores are 0."""
    ids = labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = stored(labelled.select("doc_id", "text", "label").join(F.broadcast(ids), "doc_id", "left_semi"), "toxicity")
    apart = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(CALIBRATION_PART)) == 0
    texts = sample.where(~apart).select("label", F.coalesce("text", F.lit("")).alias("text"))
    words, toxic = texts.mapInPandas(_count_words, "word string, label int, n long"), F.col("label") == 1
    counts = words.groupBy("word").agg(
        F.sum(F.when(toxic, 0).otherwise(F.col("n"))).alias("ordinary"), F.sum(F.when(toxic, F.col("n")).otherwise(0)).alias("toxic")
    )
    model = _learned(counts.toPandas())
    points = _with_evidence(sample.where(apart), model).select("_evidence.*", "label").toPandas()
    if model.words and points["label"].nunique() == 2:
        model.slopes, model.offset = _fit_curve(points[["clear", "ratio"]].to_numpy(float), points["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely a document is toxic.  Null
    texts count as empty.  An existing column of that name is replaced."""
    clear, ratio = model.slopes
    logit = F.col("_evidence.clear") * clear + F.col("_evidence.ratio") * ratio + F.lit(model.offset)
    return _with_evidence(docs, model).withColumn("score", 1 / (1 + F.exp(-logit))).drop("_evidence")
