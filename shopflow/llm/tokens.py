"""Token ids of whole texts, for a byte-level BPE vocabulary.

The vocabulary file holds one token per line: its bytes in base64, a space, its
id.  The tokenizer's JSON file of the same name, if there is one beside it, lists
added tokens: wherever a text holds the name of one, it has that token's single id.
Texts are split before tokens are merged, so the ids of a text are those of
its pieces, one after another.  Most pieces occur again and again; their ids are
kept by each Python worker and looked up, which is several times faster than
encoding every text anew and gives the same ids."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How the vocabulary splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# A worker keeps the ids of so many pieces; rarer ones are encoded each time.
KEPT_PIECES = 150_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Tokens(dict):
    """Encodes texts; as a dict, the ids of pieces seen before, as little-endian 32-bit numbers."""

    # A piece ends before a space that another character follows: no token crosses that place.
    _next_piece = re.compile(r"(?= \S)")
    _space_after_space = re.compile(r"\s ")

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int] | None = None):
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        #: Bytes of text that each token id stands for.
        self.token_bytes = np.zeros(max([*ranks.values(), *(added or {}).values()]) + 1, dtype=np.int64)
        for token, rank in [*ranks.items(), *((name.encode(), rank) for name, rank in (added or {}).items())]:
            self.token_bytes[rank] = len(token)
        self._added = {name: np.array([rank], dtype="<u4").tobytes() for name, rank in (added or {}).items()}
        # Of two names that begin at the same place, the longer one counts.
        names = "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        self._next_added = re.compile(f"({names})") if names else None

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._encoding.encode_ordinary(piece), dtype="<u4").tobytes()
        if len(self) < KEPT_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, names of added tokens included."""
        if self._next_added and self._next_added.search(text):
            parts = self._next_added.split(text)  # every second one is a name
            ids = b"".join(self._added[part] if k % 2 else self._ordinary(part) for k, part in enumerate(parts))
        else:
            ids = self._ordinary(text)
        return np.frombuffer(ids, dtype="<u4")

    def _ordinary(self, text: str) -> bytes:
        if self._space_after_space.search(text):
            pieces = self._next_piece.split(text)
        else:  # the same places, found faster
            pieces = text.replace(" ", "\0 ").split("\0") if "\0" not in text else self._next_piece.split(text)
        return b"".join(map(self.__getitem__, pieces))


def added_tokens(path: str) -> dict[str, int]:
    """The added tokens of the tokenizer whose vocabulary is in ``path``, with their ids."""
    tokenizer = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(tokenizer):
        return {}
    with open(tokenizer, encoding="utf-8") as file:
        found = json.load(file).get("added_tokens", [])
    for token in found:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"{tokenizer}: added token {token['content']!r} takes in more or less than its name")
    return {token["content"]: token["id"] for token in found}


@lru_cache(maxsize=2)
def tokens(path: str) -> Tokens:
    """The vocabulary of a file, loaded once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Tokens(ranks, added_tokens(path))
