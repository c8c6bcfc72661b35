"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Four strict patterns find what is written by the book.  A semi-Markov conditional random field
adds what they miss: phone numbers without a plus, cards grouped by dots, addresses with
accented letters.  It looks at stretches of words with digits or an at sign, and at every
segment of them that could be personal data, as a whole: its outline, the number of its digits,
its check digit and what stands beside it.  Dynamic programming over segments of bounded length
then picks boundaries and kinds together, so that the whole stretch reads best.

The field is trained where it is used: the patterns' own finds in a bounded sample of the
documents are its examples, also in the other spellings, and all other numbers there are its
counterexamples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import Scorer, from_text

KINDS = ("email", "ip", "card", "phone")
# (kind, start, end) in characters, the end exclusive.
Span = tuple[str, int, int]

# Each pattern can only begin where an unsuccessful attempt has not been before.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = str.maketrans("0123456789", "0246813579")

# Words with a digit or an at sign that follow one another.
_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:[ \t]{1,2}[^\s0-9@]*+[0-9@]\S*+)*+")
_TOKEN = re.compile(r"[^\W_]+|[\W_]")
# A segment has at most so many words and signs, and so many digits unless it has an at sign.
MAX_TOKENS = 15
MIN_DIGITS, MAX_DIGITS = 7, 19
_LETTER = re.compile(r"[^\W\d_]")
_DIGIT = re.compile(r"[0-9]")

SAMPLE_DOCUMENTS = 5_000
SAMPLE_STRETCHES = 2_000
_ROUNDS = 150
_RIDGE = 0.02

# Examples that any model starts from, personal data in braces.  All are invented.
_EXAMPLES = (
    "{phone:+1 (555) 555-0100}", "{phone:+44 20 5555 0101}", "{phone:(555) 555-0102}", "{phone:555-555-0103}",
    "{email:a.person@mail.example.com}", "{email:someone7@example.org}", "{email:jörg@müller.example}",
    "{ip:192.0.2.17}", "({ip:198.51.100.4})", "{card:4000 0000 0000 0002}", "{card:4000000000000002}", "{card:4000.0000.0000.0002}",
    "192.0.2.300", "10.20.30.999 1.2.3.256", "{ip:192.0.2.1} {ip:192.0.2.2}", "{phone:555-555-0104} {phone:(555) 555-0105}",
    "2025-09-30 14:22:05", "30.09.2025 08:15", "1,234,567.89", "12,500,000", "3.11.2", "v2.0.1.1024", "978-3-16-148410-0",
    "1990-2000 2001-2010", "4000000000000003", "9203847561029384", "20250930142205", "0x7f3a9910", "10 20 30 40 50 60 70",
    "@someone", "5@3", "12:30-14:00", "1234567", "10000000", "3.1415926535", "100200300", "0.123456789", "2024/12/31",
)
_MARK = re.compile(r"\{(\w+):([^}]*)\}")


def _luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    # Every second digit counts twice, less 9 if that has two digits.
    added = digits[-1::-2] + digits[-2::-2].translate(_DOUBLED)
    return (sum(added.encode()) - 48 * len(added)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        # The name before the sign, back to the last match.
        start = at
        while start > end and not _LOCAL_END.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def strict_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then place; finds of two kinds may overlap."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_octet(part) for part in m[0].split("."))]
    for kind, pattern, fewest, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = _NO_DIGIT.sub("", m[0])
            if fewest <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _side(character: str) -> str:
    return "word" if character.isalnum() else "space" if character.isspace() or not character else character


@lru_cache(maxsize=100_000)
def _features(outline: str, valid: bool, before: str, after: str) -> tuple[str, ...]:
    """What is seen of a segment as a whole.  ``outline`` has 0 for every digit and a for every
    letter; ``valid`` tells whether the check digit of a long number, or the parts of four, fit."""
    sides = ("any", f"before {before}", f"after {after}")
    name, at, domain = outline.partition("@")
    if at:
        odd = not re.fullmatch(r"[\w.%+-]+", name) or not re.fullmatch(r"[\w-]+(\.[\w-]+)*", domain)
        return *sides, f"address {bool(name)} {'.' in domain} {odd}"
    digits = outline.count("0")
    shape = re.sub("a+", "a", re.sub("0+", "0", outline))
    signs = "".join(sorted(set(shape) - {"a", "0"}))
    return (
        *sides, f"digits {digits}", f"signs {signs}", f"groups {shape.count('0')}", f"letters {'a' in shape}",
        f"first {shape[0]}", f"valid {valid} {digits >= 12} {signs == '.'}",
    )


# A segment that could be personal data: its first token, the one after it, its place and its features.
Segment = tuple[int, int, int, int, tuple[str, ...]]


def _segments(stretch: str) -> tuple[int, list[Segment]]:
    """The number of tokens and all segments of a stretch."""
    outline = _DIGIT.sub("0", stretch)
    if outline.count("0") < MIN_DIGITS and "@" not in stretch and stretch.count(".") < 3:
        return 0, []
    outline = _LETTER.sub("a", outline)
    tokens = [m.span() for m in _TOKEN.finditer(outline)]
    digits = [outline.count("0", start, end) for start, end in tokens]
    found = []
    for first, (start, _) in enumerate(tokens):
        if outline[start] not in "a0+(":
            continue
        n, at = 0, False
        for last in range(first, min(first + MAX_TOKENS, len(tokens))):
            end = tokens[last][1]
            n, at = n + digits[last], at or outline[end - 1] == "@"
            if n > MAX_DIGITS and not at:
                break
            if outline[end - 1] not in "a0":
                continue
            segment = outline[start:end]
            four = n < MIN_DIGITS + 6 and segment.count(".") == 3
            if n >= MIN_DIGITS or at or four:
                valid = _fits(stretch[start:end], n, four) if n >= 12 or four else False
                sides = _side(outline[start - 1 : start]), _side(outline[end : end + 1])
                found.append((first, last + 1, start, end, _features(segment, valid, *sides)))
    return len(tokens), found


def _fits(segment: str, digits: int, four: bool) -> bool:
    if four:
        parts = segment.split(".")
        return all(part.isdecimal() and _octet(part) for part in parts)
    return _luhn(_NO_DIGIT.sub("", segment))


@dataclass
class SpanModel:
    """``weights`` has a number for each feature and kind.  ``after`` is added by the kind of
    the last personal data in the same stretch (first row: none) and the kind that follows."""

    weights: dict[str, tuple[float, ...]]
    after: list[list[float]]

    def __post_init__(self) -> None:
        flat = [x for row in self.after for x in row]
        # Below this score, a segment can't improve any reading.
        self.least = min(flat) - 2 * max(flat)
        self.scores: dict[tuple[str, ...], list[tuple[int, float]]] = {}

    def promising(self, seen: tuple[str, ...]) -> list[tuple[int, float]]:
        """The kinds that a segment may be, with their scores."""
        if seen not in self.scores:
            sums = map(sum, zip((0.0,) * len(KINDS), *(self.weights[f] for f in seen if f in self.weights), strict=True))
            self.scores[seen] = [(kind, score) for kind, score in enumerate(sums) if score > self.least]
        return self.scores[seen]


def _best_spans(stretch: str, model: SpanModel) -> list[Span]:
    """The segments and kinds that together score highest; anything else scores 0."""
    length, segments = _segments(stretch)
    ending: dict[int, list] = {}
    for first, after, start, end, seen in segments:
        for kind, score in model.promising(seen):
            ending.setdefault(after, []).append((first, kind, score, start, end))
    if not ending:
        return []
    # For each place, the best score and its finds, by the kind that was found last (0: none).
    best = [[(0.0, None), *[(-np.inf, None)] * len(KINDS)]]
    for place in range(1, length + 1):
        here = list(best[-1])
        for first, kind, score, start, end in ending.get(place, ()):
            last = max(range(len(KINDS) + 1), key=lambda k: best[first][k][0] + model.after[k][kind])
            before, chain = best[first][last]
            total = before + model.after[last][kind] + score
            if total > here[kind + 1][0]:
                here[kind + 1] = total, ((KINDS[kind], start, end), chain)
        best.append(here)
    chain, spans = max(best[-1], key=lambda path: path[0])[1], []
    while chain:
        span, chain = chain
        spans.append(span)
    return spans[::-1]


def find_spans(text: str, model: SpanModel, known: dict[str, list[Span]] | None = None) -> tuple[list[Span], list[Span]]:
    """The spans of the strict patterns, and those that the model adds beside them."""
    strict, added = strict_spans(text), []
    taken = sorted((start, end) for _, start, end in strict)
    at = 0
    for m in _STRETCH.finditer(text):
        found = known.get(m[0]) if known is not None else None
        if found is None:
            found = _best_spans(m[0], model)
            if known is not None and len(known) < 50_000 and len(m[0]) < 200:
                known[m[0]] = found
        for kind, start, end in found:
            start, end = start + m.start(), end + m.start()
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if not any(s < end and e > start for s, e in taken[at : at + len(KINDS) + 1]):
                added.append((kind, start, end))
    return strict, sorted(added, key=lambda span: (KINDS.index(span[0]), span[1]))


def _respelled(stretch: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """A stretch as it is and, where it holds just one find, in spellings that the patterns miss."""
    yield stretch, spans
    if len(spans) != 1:
        return
    ((kind, start, end),) = spans
    found = stretch[start:end]
    others = {
        "phone": (found[1:], found.partition(" ")[2], found[1:].replace(" ", ".")),
        "card": tuple(sign.join(re.findall("....|.+", _NO_DIGIT.sub("", found))) for sign in "./"),
        "email": (found.translate(str.maketrans("aeou", "áéöü")),),
    }
    for other in others.get(kind, ()):
        if sum(map(str.isdigit, other)) >= MIN_DIGITS or kind == "email":
            yield stretch[:start] + other + stretch[end:], [(kind, start, start + len(other))]


def _examples() -> Iterator[tuple[str, list[Span]]]:
    for example in _EXAMPLES:
        text, spans, last = "", [], 0
        for mark in _MARK.finditer(example):
            text += example[last : mark.start()]
            spans.append((mark[1], len(text), len(text) + len(mark[2])))
            text, last = text + mark[2], mark.end()
        yield text + example[last:], spans


def _chances(scores: np.ndarray, after: np.ndarray, length: int, places: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """How likely each segment is of each kind, and how often each kind is expected after each."""
    odds, follow = np.exp(scores), np.exp(after)
    starting, ending = [[] for _ in range(length + 1)], [[] for _ in range(length + 1)]
    for i, (first, end) in enumerate(places):
        starting[first].append(i)
        ending[end].append(i)
    # Ways to read what comes before and after each place, by the kind that was found last.
    ahead, behind = np.zeros((2, length + 1, len(KINDS) + 1))
    ahead[0, 0] = behind[length] = 1
    for place in range(1, length + 1):
        ahead[place] = ahead[place - 1]
        for i in ending[place]:
            ahead[place, 1:] += ahead[places[i][0]] @ follow * odds[i]
    for place in range(length - 1, -1, -1):
        behind[place] = behind[place + 1]
        for i in starting[place]:
            behind[place] += follow @ (odds[i] * behind[places[i][1], 1:])
    first, end = np.array(places).T
    rest = odds * behind[end, 1:] / ahead[length].sum()
    return ahead[first] @ follow * rest, ahead[first].T @ rest * follow


def train_spans(stretches: list[tuple[str, list[Span]]]) -> SpanModel:
    """Fits the weights by gradient steps on the likelihood of the given spans."""
    names: dict[str, int] = {}
    cases, rows, truth = {}, [], []
    for stretch, spans in stretches:
        length, segments = _segments(stretch)
        marked = {(start, end): KINDS.index(kind) for kind, start, end in spans}
        kinds = [marked.get((start, end), -1) for _, _, start, end, _ in segments]
        if not segments or sum(k >= 0 for k in kinds) < len(spans):
            continue
        case = length, tuple((first, end, seen, kind) for (first, end, _, _, seen), kind in zip(segments, kinds, strict=True))
        if case not in cases:  # stretches that look alike count once
            cases[case] = len(rows), [(first, end) for first, end, *_ in segments]
            rows += [[names.setdefault(f, len(names)) for f in seen] for *_, seen in segments]
            truth += kinds
    seen, goal = np.zeros((len(rows), len(names))), np.zeros((len(rows), len(KINDS)))
    follows = np.zeros((len(KINDS) + 1, len(KINDS)))
    for i, (features, kind) in enumerate(zip(rows, truth, strict=True)):
        seen[i, features] = 1
        goal[i, kind] = kind >= 0
    for start, places in cases.values():
        found = [kind for kind in truth[start : start + len(places)] if kind >= 0]
        for last, kind in zip([-1, *found], found, strict=False):
            follows[last + 1, kind] += 1
    weights, mean, spread = np.zeros((3, len(names) + len(KINDS) + 1, len(KINDS)))
    for turn in range(1, _ROUNDS + 1):
        scores, expected, after = np.clip(seen @ weights[: len(names)], -30, 30), np.zeros_like(goal), np.zeros_like(follows)
        for (length, _), (start, places) in cases.items():
            part = slice(start, start + len(places))
            expected[part], more = _chances(scores[part], weights[len(names) :], length, places)
            after += more
        slope = np.vstack([seen.T @ (goal - expected), follows - after]) - _RIDGE * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return SpanModel({name: tuple(map(float, weights[i])) for name, i in names.items()}, weights[len(names) :].tolist())


def fit_personal_data(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, sample_stretches: int = SAMPLE_STRETCHES) -> SpanModel:
    """Trains on at most so many stretches of at most so many documents (doc_id, text),
    chosen by hash.  Without any documents only built-in examples are used."""
    order = F.xxhash64("doc_id")
    ids = docs.select("doc_id").distinct().orderBy(order, "doc_id").limit(sample_documents)
    some = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    found = from_text(F.col("text"), "stretches: array<string>", lambda: _stretches)["stretches"]
    stretches = some.select(F.explode(found).alias("stretch")).distinct().orderBy(F.xxhash64("stretch"), "stretch").limit(sample_stretches)
    texts = [row.stretch for row in stretches.collect()]
    labelled = [case for text in texts for case in _respelled(text, strict_spans(text))]
    return train_spans([*labelled, *_examples()])


def _stretches(texts: list[bytes]) -> list[tuple]:
    """The stretches of up to 100 characters in each text."""
    return [([m[0] for m in _STRETCH.finditer(text.decode()) if len(m[0]) <= 100],) for text in texts]


def _finder(model: SpanModel) -> Scorer:
    known: dict[str, list[Span]] = {}

    def find(text: bytes) -> tuple:
        return tuple([dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans] for spans in find_spans(text.decode(), model, known))

    return lambda texts: list(map(find, texts))


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def mark_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``strict``, the spans of the patterns, and ``added``, those of the model
    that overlap none of them.  Both are sorted by kind (as in ``KINDS``) and place; places
    count characters, the end exclusive.

    Null and empty texts have none, and repeated rows have the same.  Existing columns of these
    names are replaced."""
    found = from_text(F.col("text"), f"strict: {_SPANS}, added: {_SPANS}", lambda: _finder(model))
    marked = docs.drop("strict", "added").withColumn("_found", found)
    return marked.withColumns({"strict": F.col("_found.strict"), "added": F.col("_found.added")}).drop("_found")


def spans_of(spans: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda span: span.kind == kind)


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end`` by kind, as in ``KINDS``, and place, joined by commas."""
    of_kind = [F.array_sort(spans_of(spans, kind), lambda a, b: a.start - b.start) for kind in KINDS]
    return F.array_join(F.transform(F.concat(*of_kind), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
