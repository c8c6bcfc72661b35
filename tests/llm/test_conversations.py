"""Repair and prefix trees of conversations; all turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from shopflow.llm import conversation_repair, conversation_tree
from shopflow.llm.conversation_repair import cheapest_edits, conversation_faults, repair_conversations
from shopflow.llm.groups import digest_numbers


def brute_force_edits(turns):
    """Tries every way to edit the turns, with up to two inserted ones in each gap."""
    choices = []
    for role, must_go, truncated in turns:
        stay = [] if must_go else [("K", role, truncated), ("R", "u", 2 + truncated), ("R", "a", 2 + truncated)]
        choices.append([("D", "", 3), *stay])
    gaps = [("", "", 0), *(("I", r, 2) for r in "ua"), *(("II", r + s, 4) for r, s in product("ua", repeat=2))]
    best = None
    for picked in product(gaps, *(x for c in choices for x in (c, gaps))):
        if re.fullmatch("(s?(ua)+)?", "".join(p[1] for p in picked)):
            found = sum(p[2] for p in picked), "".join(p[0] for p in picked)
            best = min(best or found, found)
    return best


@pytest.mark.parametrize("block", [256, 1, 2])
def test_cheapest_edits_match_brute_force(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    draw = random.Random(5)
    for n in (0, 1, 2, 3, 3):
        for _ in range(10):
            turns = [(draw.choice("suuaa "), draw.random() < 0.2, draw.random() < 0.3) for _ in range(n)]
            assert cheapest_edits(turns) == brute_force_edits(turns)


def test_blocks_do_not_change_the_edits_of_long_conversations(monkeypatch):
    draw = random.Random(6)
    turns = [(draw.choice("suuaa"), draw.random() < 0.1, draw.random() < 0.3) for _ in range(700)]
    in_blocks = cheapest_edits(turns)
    monkeypatch.setattr(conversation_repair, "BLOCK", 1000)
    assert cheapest_edits(turns) == in_blocks


TURNS = [
    (1, 0, "user", "Hello?", "x"), (1, 1, "assistant", "Hi.", "x"),  # nothing to do
    (2, 0, "system", "Be brief.", "x"), (2, 1, "user", "Why", "x"), (2, 1, "user", "Why", "x"), (2, 5, "assistant", "So.", "x"),
    (3, None, "user", " \t", "x"), (3, 4, None, "Who?", "x"), (3, 4, None, "Who?", "x"),
    (4, None, None, None, "x"),
    (5, 0, "user", "One.", "x"), (5, 1, "user", "Two.", "x"), (5, 2, "assistant", "Three. \n", "x"),
    (None, 7, "user", "Lost!", "x"),
]


def test_conversations_are_repaired(spark):
    # The last column has the name of a result.
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, audit string")
    faults = conversation_faults(turns)
    found = {r.conv_id: tuple(r)[1:] for r in faults.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 0, 1, 1, 1, 4, "KKDK"),
        3: (0, 1, 1, 0, 2, 9, "DDD"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        5: (0, 0, 0, 0, 1, 2, "KIKK"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    texts = {}
    for r in sorted(repair_conversations(turns, faults).collect(), key=lambda r: (r.conv_id or 0, r.place)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {
        1: ["user:Hello?", "assistant:Hi."],
        2: ["system:Be brief.", "user:Why", "assistant:So."],
        5: ["user:One.", "assistant:", "user:Two.", "assistant:Three. \n"],
        None: ["user:Lost!", "assistant:"],
    }
    assert conversation_faults(turns.limit(0)).count() == 0


def plain_tree(conversations):
    """(members, depth, children, leaves, saved) of every node, keyed by its turns."""
    nodes = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for top, members in nodes.items():
        branch = [n for n in nodes if n[: len(top)] == top]
        leaves = [n for n in branch if not any(len(o) == len(n) + 1 and o[:-1] == n for o in nodes)]
        children = sum(len(n) == len(top) + 1 for n in branch)
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in branch if n)
        parent = nodes[top[:-1]][0] if top else None
        found[members[0], len(top)] = parent, len(members), children, len(leaves), saved
    return found


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_prefix_tree_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_tree, "BLOCK", block)
    draw = random.Random(8)
    pieces = [("user", "one two"), ("user", ""), ("assistant", "a b  c"), ("", "x")]
    conversations = {c: [pieces[draw.randrange(4 if k else 2)] for k in range(draw.randrange(6))] for c in range(60)}
    conversations |= {c: [pieces[0], pieces[2]] for c in range(100, 130)}  # many copies
    rows = [(c, k, r or None, t or None, 5) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = conversation_tree.prefix_tree(turns, ids)
    found = {(r.conv_id, r.depth): tuple(r)[3:] for r in tree.nodes.collect()}
    assert found == plain_tree(conversations)
    assert {r.conv_id for r in tree.ends.collect()} == set(conversations) and tree.ends.count() == len(conversations)
    shuffled = tree.ends.select(F.lit("all").alias("key"), "conv_id")
    expected = hashlib.sha256(",".join(map(str, sorted(conversations))).encode()).hexdigest()
    assert [tuple(r) for r in digest_numbers(shuffled).collect()] == [("all", expected)]


def test_empty_and_unnumbered_conversations_have_a_tree(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_tree.prefix_tree(spark.createDataFrame([], schema)).nodes.count() == 0
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, None, "user", "a"), (None, 0, "user", "a"), (2, 3, "user", "b"), (2, 3, "user", "b")]
    nodes = conversation_tree.prefix_tree(spark.createDataFrame(rows, schema)).nodes.collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in nodes} == {(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 3, 1)}
