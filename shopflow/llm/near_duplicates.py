"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are compared through a smaller space.  Each is cut into segments of
two bits and mapped to the number of set bits in every segment.  The Manhattan
distance between two such count vectors is never more than the number of
differing bits, so fingerprints that link lie close together there.  The
segments are dealt to more groups than bits may differ; if ``b`` bits differ,
at most ``b`` groups differ, and the two vectors share a grid cell in at least
one choice of the remaining groups.  Candidates that share a cell are checked
by Manhattan distance and then by the bits themselves, so no link is missed and
none is guessed.

A cell yields a spanning forest of its links, not every pair.  Fingerprints from
crowded cells, as large families of near copies make them, are compared in a
finer grid of single bits whose cells hold 4,096 different fingerprints at most.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shopflow.llm.columns import Scorer, from_text
from shopflow.llm.rows import without_ids
from shopflow.operators.graph import connected_components
from shopflow.workspace import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Cells with more fingerprints than this are split by the finer grid.
CROWDED = 4096

_LOW = 0x5555555555555555  # the lower bit of every segment of two
# _BITS[256 * p + v, b]: whether bit b of a hash is set when byte p of its digest, highest first, is v.
_BITS = np.kron(np.eye(8)[:, ::-1], (np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
_PLACES = np.arange(8, dtype=np.int64) * 256


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit number: bit b is set if it is
    set in more than half of the shingles' hashes.  A text of fewer words is one
    shingle; without words the fingerprint is 0."""
    parts = text.lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    shingles = map(b" ".join, zip(*(parts[k:] for k in range(size)), strict=False))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    counts = np.bincount((digests + _PLACES).ravel(), minlength=2048).astype(np.float64) @ _BITS
    return int(np.packbits(counts * 2 > len(digests), bitorder="little").view("<i8")[0])


def _fingerprinter(words: int) -> Scorer:
    return lambda texts: [(simhash(text, words),) for text in texts]


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document; null texts count as empty."""
    made = from_text(F.col("text"), "fingerprint: long", lambda: _fingerprinter(words))
    return docs.select("doc_id", made.alias("made")).select("doc_id", "made.fingerprint")


def _thermometer(bits: Column) -> Column:
    """The set bits of every segment, moved to the segment's lower end: counts 0, 1
    and 2 become 00, 01 and 11, so that the bits in which two results differ add up
    to the Manhattan distance of the counts."""
    upper = F.shiftrightunsigned(bits, 1)
    return bits.bitwiseOR(upper).bitwiseAND(F.lit(_LOW)).bitwiseOR(
        F.shiftleft(bits.bitwiseAND(upper).bitwiseAND(F.lit(_LOW)), 1)
    )


def _masks(groups: int, width: int, differing: int) -> list[int]:
    """For each choice of ``differing`` groups of neighbouring segments, ``width``
    bits each, the bits of all other groups, as signed 64-bit numbers."""
    segments = [((1 << width) - 1) << at for at in range(0, 64, width)]
    dealt = [sum(segments[k] for k in part.tolist()) for part in np.array_split(np.arange(len(segments)), groups)]
    kept = (sum(g for g in dealt if g not in out) for out in combinations(dealt, differing))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in kept]


def _cells(nodes: DataFrame, place: Column, masks: list[int]) -> DataFrame:
    """Every node once for each mask, with the cell it falls into."""
    cells = F.array(*[F.struct(F.lit(k).alias("grid"), place.bitwiseAND(F.lit(m)).alias("at")) for k, m in enumerate(masks)])
    return nodes.select("node", "fingerprint", F.explode(cells).alias("cell"))


def spanning_links(fingerprints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between nodes that connect all those whose fingerprints link directly or through others."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    upper, low = bits >> np.uint64(1), np.uint64(_LOW)
    counts = ((bits | upper) & low) | ((bits & upper & low) << np.uint64(1))
    left, links = np.arange(len(bits)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(counts[left] ^ counts[at]) <= max_bits
            near[near] = np.bitwise_count(bits[left[near]] ^ bits[at]) <= max_bits
            links += [(int(nodes[at]), int(nodes[other])) for other in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def _links(cells: DataFrame, max_bits: int) -> DataFrame:
    """Spanning links (src, dst) of the fingerprints in each cell."""

    @F.pandas_udf(DataType.fromDDL("array<struct<src: long, dst: long>>"))
    def linked(fingerprints: pd.Series, nodes: pd.Series) -> pd.Series:
        found = map(spanning_links, fingerprints, nodes, [max_bits] * len(nodes))
        return pd.Series([[{"src": a, "dst": b} for a, b in links] for links in found], dtype=object)

    members = cells.groupBy("cell").agg(F.collect_list(F.struct("fingerprint", "node")).alias("m")).where("size(m) > 1")
    return members.select(F.explode(linked("m.fingerprint", "m.node")).alias("link")).select("link.*")


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, crowded: int = CROWDED
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document; component_id is the
    smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits, the document's own included."""
    prints = stored(fingerprints(docs, words), "near-duplicates")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna(), "near-duplicates")

    bits = F.col("fingerprint")
    # Every node becomes many cells, so few nodes are already work for many tasks.
    spread = nodes.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node")
    coarse = _cells(spread, _thermometer(bits), _masks(max_bits + 3, 2, max_bits))
    full = stored(coarse.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded), "near-duplicates")
    dense = coarse.join(full, "cell", "left_semi").select("node", "fingerprint").distinct()
    fine = _cells(dense, bits, _masks(16, 1, max_bits))
    links = _links(coarse.join(full, "cell", "left_anti"), max_bits).unionByName(_links(fine, max_bits))

    groups = connected_components(links)
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with
    the smallest doc_id.  Rows that share a doc_id stay or go together."""
    groups = near_duplicate_groups(docs, words, max_bits)
    return without_ids(docs, stored(groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates"))
