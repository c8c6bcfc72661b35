"""Token ids, packing and token counts; texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from shopflow.llm.packing import fullest, pack_documents, plan_sequences, sequences
from shopflow.llm.token_counts import section_tokens
from shopflow.llm.tokens import tokens, vocabulary_path

TEXTS = [
    None, "", " ", "One line.", "a  b   c\n \n\td  ", "it's 42 <|endoftext|> 日本語 naïve\n\nnext", " lead", "x\0y z",
    "<|endoftext|>", "a <|endoftext|><|endoftext|>  b <|endoftext| >\n",
    "word " * 1500, "tail\n" * 1023, "end",
]


def _ids(text):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return reference.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizer():
    vocabulary = tokens(vocabulary_path())
    for text in TEXTS:
        assert vocabulary.encode(text or "").tolist() == _ids(text)


def test_packed_sequences_give_back_every_document(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    packed = pack_documents(docs, keep_ids=True)
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(TEXTS):
        mine = [r for r in rows if r.doc_id == i]
        assert np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist() == [*_ids(text), 2]
        assert all(r.length == 1024 for r in mine[1:]) and all(r.ids_crc32 == zlib.crc32(r.ids) for r in mine)
    built = {r.sequence_id: r for r in sequences(packed).collect()}
    assert all(len(s.ids) == 4 * s.length <= 4096 for s in built.values())
    for r in rows:
        assert built[r.sequence_id].ids[4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    total = sum(r.length for r in rows)
    assert len(built) <= -(-total // 1024) + 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_fullest_combination_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        counts = Counter(rng.randrange(1, 30) for _ in range(rng.randrange(0, 8)))
        room = rng.randrange(0, 60)
        sums = {0}
        for n in counts.elements():
            sums |= {s + n for s in sums if s + n <= room}
        chosen = fullest(counts, room)
        assert sum(chosen.elements()) == max(sums) and chosen <= counts


def test_plan_uses_every_piece():
    counts = Counter(random.Random(2).choices(range(1, 101), k=3000))
    plan = plan_sequences(dict(counts), 100)
    used = Counter()
    for times, chosen in plan:
        assert sum(chosen.elements()) <= 100
        used.update({n: k * times for n, k in chosen.items()})
    assert used == counts
    assert sum(times for times, _ in plan) <= sum(counts.elements()) / 100 * 1.01 + 1


def test_section_tokens_add_up(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = section_tokens(docs).collect()
    for i, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in mine) == len(_ids(text))
        assert [r.section for r in mine] == list(range(len(mine)))
        assert [(text or "")[r.start : r.end].strip() != "" for r in mine] == [bool((text or "").strip())] * len(mine)
    # With sections of two characters, a token that spans both belongs to the first.
    pairs = section_tokens(spark.createDataFrame([(1, "the cat")], "doc_id long, text string"), section="..").collect()
    assert [(r.n_tokens, r.n_crossing) for r in pairs] == [(1, 1), (1, 1), (0, 0)]
