"""Finds and removes benchmark passages in training documents.

Both sides are lower-cased (A-Z) and cut into words of ASCII letters, digits
and non-ASCII characters.  Every run of ``n`` words of a benchmark item is a
window; an item of fewer words is one window.  The windows go to the executors
as a hash set of word tuples, so a document is scanned in one pass over its own
windows, and a hit is an equality of words, never of hashes alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopflow.llm.columns import Scorer, from_text
from shopflow.llm.rows import few
from shopflow.workspace import stored

WINDOW = 10
# Benchmark text sent to the executors at once; a larger benchmark is scanned in several passes.
BLOCK_BYTES = 4 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Every byte of a word as its lower-case form, every other byte as a space.
_WORD_BYTES = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))
# A window is looked up where its first words occur.
_LEAD = 3
_HITS = "array<struct<start: int, end: int>>"


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _runs(words: list[bytes], n: int) -> Iterator[tuple[bytes, ...]]:
    """Every ``n`` consecutive words."""
    return zip(*(words[k:] for k in range(n)), strict=False)


def benchmark_windows(items: list[tuple[str | None, bytes]], n: int) -> dict[int, dict[tuple, set[str]]]:
    """Window length -> window -> ids of the items that hold it; an item may have none."""
    found: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = _words(text)
        size = min(n, len(words))
        for window in _runs(words, size) if size else ():
            found[size][window].update([item] if item is not None else ())
    return {size: dict(windows) for size, windows in found.items()}


def _scanner(known: dict[int, dict[tuple, set[str]]]) -> Scorer:
    starts = {size: {window[:_LEAD] for window in windows} for size, windows in known.items()}

    def scan(text: bytes) -> tuple:
        words = _words(text)
        inside: set[int] = set()
        items: set[str] = set()
        for size, windows in known.items():
            first = starts[size]
            for at in [at for at, run in enumerate(_runs(words, min(size, _LEAD))) if run in first]:
                if (found := windows.get(tuple(words[at : at + size]))) is not None:
                    inside.update(range(at, at + size))
                    items |= found
        places = enumerate(_WORD.finditer(text)) if inside else ()
        return len(words), [{"start": w.start(), "end": w.end()} for at, w in places if at in inside], sorted(items)

    return lambda texts: [scan(text) for text in texts]


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``; ``hits``, the byte offsets (UTF-8) of every
    word inside a benchmark window; and ``items``, the ids of the benchmark
    items found, sorted as text.

    Null and empty texts have no words; items without words match nothing, and items without
    an id count as hits but can't be named.  Existing columns with these names are replaced.

    The windows of a benchmark take many times the memory of its text.  A large one is therefore
    scanned in blocks, each in a pass of its own that stores what it finds."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    items = items.where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    marked = docs.drop("n_words", "hits", "items")

    def scanned(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(benchmark_windows([(r.id, bytes(r.text)) for r in rows], n))
        return from_text(F.col("text"), f"n_words: long, hits: {_HITS}, items: array<string>", lambda: _scanner(shared.value))

    if blocks == 1:
        return marked.withColumn("_found", scanned(0)).select(*marked.columns, "_found.*")
    # Equal texts have equal hits, so the digest of a text stands for it.
    digest = F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")).alias("_text")
    found = [
        stored(docs.select(digest, scanned(block).alias("f")).where(F.size("f.hits") > 0).select("_text", "f.hits", "f.items"), "benchmark")
        for block in range(blocks)
    ]
    # A text has at most one row in each block, but for its copies.
    hits = reduce(DataFrame.unionByName, [block.dropDuplicates(["_text"]) for block in found])
    hits = hits.groupBy("_text").agg(*[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items")])
    hits = stored(hits, "benchmark")
    words = from_text(F.col("text"), "n_words: long", lambda: lambda texts: [(len(_words(text)),) for text in texts])
    counted = marked.select("*", digest, words["n_words"].alias("n_words"))
    joined = counted.join(F.broadcast(hits) if few(hits) else hits, "_text", "left")
    empty = {"hits": F.array().cast(_HITS), "items": F.array().cast("array<string>")}
    return joined.select(*marked.columns, "n_words", *[F.coalesce(c, none).alias(c) for c, none in empty.items()])


def _without(text: str, hits: list[dict[str, int]]) -> str:
    """``text`` without the hit words and what stands between neighbouring ones."""
    data, kept, last = text.encode(), [], 0
    for hit in sorted(hits, key=lambda h: h["start"]):
        if not (kept and _WORD.search(data, last, hit["start"]) is None):
            kept.append(data[last : hit["start"]])
        last = hit["end"]
    return b"".join([*kept, data[last:]]).decode()


@F.pandas_udf(StringType())
def _cut(text: pd.Series, hits: pd.Series) -> pd.Series:
    return pd.Series([_without(t, h) if len(h) else t for t, h in zip(text, hits, strict=True)], dtype=object)


def decontaminate(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, in their own columns.

    ``remove="documents"`` drops every document that holds a window of a
    benchmark item; ``remove="spans"`` keeps them all and cuts the hit
    passages out of their texts."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    marked = mark_benchmark_passages(docs, benchmark, n)
    if remove == "documents":
        return marked.where(F.size("hits") == 0).select(docs.columns)
    cut = F.when(F.size("hits") > 0, _cut("text", "hits")).otherwise(F.col("text"))
    return marked.withColumn("text", cut).select(docs.columns)
