"""Shards of nearly equal bytes that hold documents alike, by a k-d tree.

All rows start in one leaf.  Each leaf that stands for more than one shard is
split in two at the weighted median of the metadata dimension in which its rows
spread widest, until every leaf is one shard.  A split for an odd number of shards
divides the bytes accordingly.

Medians are exact and found without sorting: a row's place along a dimension is a
62-bit number, and Spark adds up bytes by its leading bits, then by the next bits
of the rows at the median, and so on.  Only one row per leaf reaches the driver.

Equal texts have equal places, so they stay together unless a split between them
is needed to keep sizes equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.cuts import ROW_BITS, by_leaf, weighted_cuts
from shopflow.llm.rows import numbered
from shopflow.workspace import stored

# A row's place: 16 bits of the dimension, 32 of the text's checksum, and the document's hash.
_TEXT_BITS = 32
# Equal texts are kept together where this moves no more than this share of a shard.
TOGETHER = 0.005


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``rows`` with a ``shard`` from 0 to ``shards`` - 1.

    ``rows`` has doc_id, ``size`` (bytes, more than 0), ``text_crc32`` and the
    ``dimensions``, numbers of 0 or more, which are compared by magnitude (null: 0).
    With fewer rows than shards some shards stay empty."""
    # 1,024 steps for each doubling.
    steps = [F.floor(F.log2(F.coalesce(d, F.lit(0)) + 1) * 1024).alias(f"_d{k}") for k, d in enumerate(dimensions)]
    own_bits = F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROW_BITS))
    tail = F.shiftleft(F.col("text_crc32"), ROW_BITS).bitwiseOR(own_bits)
    tree = rows.select("*", *steps, tail.alias("_tail"), F.lit(0).alias("leaf"))
    width = {0: shards}  # leaf, named by its first shard -> its number of shards
    while max(width.values()) > 1:
        tree = stored(tree, "sharding")
        spread = [F.max(f"_d{k}") - F.min(f"_d{k}") for k in range(len(dimensions))]
        leaves = tree.groupBy("leaf").agg(F.sum("size").alias("bytes"), F.array(*spread).alias("spread")).collect()
        split = {r.leaf: r for r in leaves if width[r.leaf] > 1}
        if not split:
            break
        widest = {leaf: max(range(len(r.spread)), key=r.spread.__getitem__) for leaf, r in split.items()}
        along = F.element_at(F.array(*[F.col(f"_d{k}") for k in range(len(dimensions))]), by_leaf(widest) + 1)
        place = F.shiftleft(along, _TEXT_BITS + ROW_BITS).bitwiseOR(F.col("_tail"))
        goals = {leaf: max(1, r.bytes * (width[leaf] // 2) // width[leaf]) for leaf, r in split.items()}
        near = {leaf: TOGETHER * r.bytes / width[leaf] for leaf, r in split.items()}
        tree = tree.withColumn("place", place)
        cuts = weighted_cuts(tree, goals, near)
        upper = {leaf: leaf + width[leaf] // 2 for leaf in split}
        moved = F.when(F.col("place") >= by_leaf(cuts), by_leaf(upper)).otherwise(F.col("leaf"))
        tree = tree.withColumn("leaf", moved).drop("place")
        for leaf in list(width):
            count = width[leaf]
            if count > 1:
                width[leaf], width[leaf + count // 2] = count // 2, count - count // 2
    return tree.select(*rows.columns, F.col("leaf").alias("shard"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): documents in shards of nearly equal
    size, and their place there, gapless from 0.

    Give the number of shards, or the bytes that one should have.  A document
    counts its UTF-8 bytes and 16 more; null texts count as empty.  Documents are
    laid out by their bytes and their number of lines."""
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long").alias("_lines"),
    )
    rows = stored(rows, "sharding")
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    placed = assign_shards(rows, ["size", "_lines"], shards).drop("_lines")
    return numbered(placed, ["shard"], ["doc_id"], "slot")
