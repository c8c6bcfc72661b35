"""Personal data in texts; all addresses and numbers are invented for the tests."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from shopflow.llm import personal_data, queries
from shopflow.llm.personal_data import KINDS, find_spans, fit_personal_data, mark_personal_data, strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(d) for d in found if d.isdigit()]
    doubled = [d if k % 2 == 0 else sum(map(int, str(2 * d))) for k, d in enumerate(digits[::-1])]
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) <= 255 for part in found.split(".")),
        "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_strict_spans_match_plain_patterns():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choice("aé0123456789..@@-_+ ()%\n") for _ in range(draw.randrange(40)))
        expected = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert strict_spans(text) == expected


def test_report_has_what_plain_patterns_find(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    report = queries.personal_data_report(spark, sf001).collect()
    assert len(report) == len(texts)
    for row in report:
        found = [[(k, *m.span()) for m in re.finditer(p, texts[row.doc_id]) if valid(k, m[0])] for k, p in PATTERNS.items()]
        spans = [f"{k}:{start}:{end}" for of_kind in found for k, start, end in of_kind]
        assert [row[f"n_{kind}"] for kind in KINDS] == list(map(len, found))
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data(spark.createDataFrame([(1, None), (2, "call +1 (555) 555-0142 or 10 20")], "doc_id long, text string"))


@pytest.mark.parametrize(
    ("text", "added"),
    [
        ("call (555) 555-0199 now", ["phone (555) 555-0199"]),
        ("jörg@müller.example wrote", ["email jörg@müller.example"]),
        ("4000.0000.0000.0002", ["card 4000.0000.0000.0002"]),
        ("on 2025-09-30 14:22:05", []), ("9203847561029384", []), ("192.0.2.300", []), ("version 3.11.2", []), ("", []),
        ("+1 555 555 0142 and a@b.example", []),  # the patterns have them
        ("1234567 " * 3_000, []), ("a" * 200_000, []), ("河" * 50_000 + "1", []),
    ],
)
def test_model_adds_what_the_patterns_miss(model, text, added):
    assert [f"{kind} {text[start:end]}" for kind, start, end in find_spans(text, model)[1]] == added


def test_best_reading_matches_brute_force(model):
    """Every choice of segments that don't overlap, with every kind."""
    draw = random.Random(4)
    for _ in range(40):
        stretch = " ".join(draw.choice(["555-0142", "(555)", "4000", "0000", "1.2.3.4", "a@b.example", "12"]) for _ in range(3))
        _, segments = personal_data._segments(stretch)
        options = [(s, e, k, sum(model.weights.get(f, (0,) * 4)[k] for f in seen)) for *_, s, e, seen in segments for k in range(len(KINDS))]
        options = sorted(o for o in options if o[3] > model.least)
        best = 0.0
        for n in (1, 2, 3):
            for chosen in combinations(options, n):
                if all(a[1] <= b[0] for a, b in zip(chosen, chosen[1:], strict=False)):
                    kinds = [-1, *[c[2] for c in chosen]]
                    best = max(best, sum(c[3] for c in chosen) + sum(model.after[a + 1][b] for a, b in zip(kinds, kinds[1:], strict=False)))
        found = personal_data._best_spans(stretch, model)
        score, last = 0.0, -1
        for kind, start, end in found:
            k = KINDS.index(kind)
            score += model.after[last + 1][k] + next(o[3] for o in options if o[:3] == (start, end, k))
            last = k
        assert score == pytest.approx(best)


def test_chances_match_enumeration():
    draw = np.random.default_rng(5)
    places, scores, after = [(0, 1), (0, 2), (1, 3), (2, 3)], draw.normal(size=(4, 4)), draw.normal(size=(5, 4))
    ways = [()] + [((i, k),) for i in range(4) for k in range(4)]
    ways += [((i, k), (j, m)) for i in range(4) for j in range(4) if places[i][1] <= places[j][0] for k in range(4) for m in range(4)]
    weight = {w: np.exp(sum(scores[s] for s in w) + sum(after[a[1] + 1 if a else 0, b[1]] for a, b in zip((None, *w), w, strict=False))) for w in ways}
    chances, _ = personal_data._chances(scores, after, 3, places)
    for i in range(4):
        for k in range(4):
            assert chances[i, k] == pytest.approx(sum(x for w, x in weight.items() if (i, k) in w) / sum(weight.values()))


def test_marked_documents_keep_their_rows_and_columns(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "é a@b.example 192.0.2.1", "x"), (3, "é a@b.example 192.0.2.1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, strict string")
    found = mark_personal_data(docs, model).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.strict]) for r in found) == [(1, []), (2, []), *[(3, [("email", 2, 13), ("ip", 14, 23)])] * 2]
    assert mark_personal_data(docs.limit(0), model).count() == 0
