"""Exact and near duplicates, connected by brute force on small tables made up for the tests."""

import hashlib
import random
import re

import xxhash

from shopflow.llm.exact_duplicates import drop_exact_duplicates, duplicate_groups
from shopflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, simhash, spanning_links
from shopflow.llm.queries import exact_duplicate_report

DOCS = "doc_id long, text string, lang string, full string"


def _near_texts(seed=3):
    """Families of texts that differ in a few words, repeated, short and odd texts."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(500)]
    texts = [None, "", "  ", "One", "one", "one two", "a b c", "Ünïcode text \x00 here"]
    for _ in range(12):
        base = rng.choices(words, k=300)
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 3)):
                copy[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def _reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints):
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_match_brute_force(spark):
    texts = _near_texts()
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    prints = {i: _reference_fingerprint(t) for i, t in enumerate(texts)}
    expected = _components(prints)
    for crowded in (4096, 1):  # the second sends every shared cell through the finer grid
        rows = near_duplicate_groups(docs, crowded=crowded).collect()
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
        assert {r.doc_id: r.component_id for r in rows} == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_spanning_links_connect_without_all_pairs():
    import numpy as np

    links = spanning_links(np.array([0, 1, 3, 7, 1 << 40, -1]), np.arange(6), 1)
    assert sorted(map(sorted, links)) == [[0, 1], [0, 4], [1, 2], [2, 3]]
    assert simhash(b"") == 0


def test_exact_duplicates(spark):
    texts = ["a  b", "a b", "a\tb", "a b ", None, "", "x" * 1000 + "1", "x" * 1000 + "2", "x" * 1000 + "1", "lone"]
    docs = spark.createDataFrame([(i, t, None, "y") for i, t in enumerate(texts)], DOCS)
    groups = {}
    for i, t in enumerate(texts):
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
        groups.setdefault(digest, []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in duplicate_groups(docs).collect()} == expected
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}


def test_report_returns_repeated_rows_once_each(spark, scratch):
    rows = [(1, "a b"), (2, "a  b"), (2, "a  b"), (2, "other"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicate_report(spark, scratch).collect())
    assert found == [(1, 1, 3, True), (2, 1, 3, False), (2, 1, 3, False), (2, 2, 1, True), (3, 3, 1, True)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert drop_exact_duplicates(empty).count() == drop_near_duplicates(empty).count() == 0
