"""Token counts of the sections of documents.

A document is encoded once, as a whole, so its sections' counts add up to the
real length of the document.  Every token covers a span of characters; every
section covers one too.  A token belongs to the section that holds its first
character.  A token that begins in the text between two sections, or before the
first one, belongs to the next section; one behind the last section belongs to
the last."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import Scorer, from_text
from shopflow.llm.tokens import tokens, vocabulary_path

# Sections are lines that hold more than white space.
SECTION = r"[^\n]*\S[^\n]*"
_FIELDS = "section: int, start: long, end: long, n_tokens: long, n_crossing: long"


def attribute(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them end beyond it.  Tokens follow each
    other without gaps, as do their ends; sections are in order and don't overlap."""
    token_starts = np.concatenate([[0], token_ends[:-1]])
    # The first section that ends behind the token's first character.
    owner = np.minimum(np.searchsorted(ends, token_starts, side="right"), len(ends) - 1)
    crossing = (token_ends > ends[owner]) & (token_starts >= starts[owner]) & (token_starts < ends[owner])
    return np.bincount(owner, minlength=len(ends)), np.bincount(owner[crossing], minlength=len(ends))


def _counter(path: str, pattern: str) -> Scorer:
    vocabulary, section = tokens(path), re.compile(pattern)

    def count(raw: bytes) -> tuple:
        text = raw.decode()
        spans = np.array([m.span() for m in section.finditer(text) if m.end() > m.start()] or [(0, len(text))])
        # Characters up to each byte, so that tokens that split a character end inside it.
        characters = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
        ends = np.cumsum(vocabulary.token_bytes[vocabulary.encode(text)])
        ends = characters[ends - 1] if len(ends) else ends
        owned, crossing = attribute(ends, spans[:, 0], spans[:, 1]) if len(ends) else ([0], [0])
        return (
            [
                {"section": k, "start": int(a), "end": int(b), "n_tokens": int(n), "n_crossing": int(c)}
                for k, ((a, b), n, c) in enumerate(zip(spans, owned, crossing, strict=True))
            ],
        )

    return lambda texts: list(map(count, texts))


def section_tokens(docs: DataFrame, section: str = SECTION, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, section, start, end, n_tokens, n_crossing): per section of each
    document, its character span, its tokens, and how many of these reach beyond
    its end.  ``section`` is the pattern of a section.  A document without one,
    null and empty texts included, is a single section."""
    path = vocabulary_path(vocabulary)
    counted = from_text(F.col("text"), f"s: array<struct<{_FIELDS}>>", lambda: _counter(path, section))
    return docs.select("doc_id", counted.alias("counted")).select("doc_id", F.inline("counted.s"))
