"""Packs tokenized documents into training sequences with as little slack as possible.

Only lengths matter to a packing, and a sequence holds few different ones, so
Spark counts the pieces of each length and the plan is made from these counts:
at most one number per length, however many documents there are.  The plan fills
one sequence at a time: the longest piece left, then the combination of other
lengths that leaves the least room, found by subset-sum dynamic programming over
a bitset.  The same combination is used again for as long as there are pieces for
it.  Spark then numbers the pieces of each length and joins them to their places.
"""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import Scorer, from_text
from shopflow.llm.rows import numbered
from shopflow.llm.tokens import tokens, vocabulary_path
from shopflow.workspace import stored

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2


def _cutter(path: str, capacity: int, end: int, keep_ids: bool) -> Scorer:
    vocabulary = tokens(path)
    last = end.to_bytes(4, "little")

    def pieces(text: bytes) -> tuple:
        ids = vocabulary.encode(text.decode()).tobytes() + last
        count = len(ids) // 4
        cuts = [0, *range(count % capacity or min(count, capacity), count + 1, capacity)]
        return (
            [
                {"start": a, "length": b - a, "ids_crc32": zlib.crc32(part := ids[4 * a : 4 * b])}
                | ({"ids": part} if keep_ids else {})
                for a, b in zip(cuts, cuts[1:], strict=False)
            ],
        )

    return lambda texts: list(map(pieces, texts))


def token_pieces(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT,
    vocabulary: str | None = None, keep_ids: bool = False,
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): the token ids of every
    document, closed by the id ``end``.  Longer ones are cut into pieces of
    ``capacity`` tokens, of which the first may be shorter.  A null text is empty
    and yields one piece, the closing id.  ``ids`` are little-endian 32-bit numbers."""
    path = vocabulary_path(vocabulary)
    fields = "start: long, length: long, ids_crc32: long" + ", ids: binary" * keep_ids
    cut = from_text(F.col("text"), f"p: array<struct<{fields}>>", lambda: _cutter(path, capacity, end, keep_ids))
    return docs.select("doc_id", cut.alias("cut")).select("doc_id", F.posexplode("cut.p").alias("piece", "p")).select(
        "doc_id", "piece", "p.*"
    )


def fullest(counts: dict[int, int], room: int) -> Counter:
    """Of the lengths in ``counts``, each available so many times, a combination
    whose sum comes as close to ``room`` as any can without exceeding it."""
    reached, steps = 1, []  # bit s: some combination so far has the sum s
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (reached | reached << length) & within
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """How often to build which combination of lengths so that every piece is used."""
    left, plan = {n: c for n, c in counts.items() if c > 0}, []
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        chosen = fullest(others, capacity - longest)
        chosen[longest] += 1
        times = min(left[n] // k for n, k in chosen.items())
        plan.append((times, chosen))
        for n, k in chosen.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
    return plan


def _places(plan: list[tuple[int, Counter]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length of each combination: the range of piece numbers it takes,
    how many go into one sequence, the first sequence, and the offset there."""
    rows, used, sequence = [], Counter(), 0
    for times, chosen in plan:
        offset = 0
        for length, k in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * k, k, sequence, offset))
            used[length] += times * k
            offset += length * k
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with ``sequence_id`` and
    ``offset``, the place of a piece in its sequence; sequences have no gaps."""
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.createDataFrame(
        _places(plan_sequences(counts, capacity)),
        "length long, first long, stop long, per_sequence long, sequence long, at long",
    )
    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "_rank")
    # A few rows per length at most, whatever the number of pieces.
    placed = ranked.join(F.broadcast(places), "length").where("_rank >= first and _rank < stop")
    nth = F.col("_rank") - F.col("first")
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT,
    vocabulary: str | None = None, keep_ids: bool = False,
) -> DataFrame:
    """Tokenizes documents and packs them: one row per piece with its sequence and offset."""
    return pack(stored(token_pieces(docs, capacity, end, vocabulary, keep_ids), "packing"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids) from packed pieces that kept their ids: the
    sequences to train on, ids as little-endian 32-bit numbers."""
    parts = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return parts.select("sequence_id", "length", joined.alias("ids"))
