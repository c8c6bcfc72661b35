"""Repairs conversations so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Each turn is kept, given the other role or deleted, and empty turns may be
inserted; the cheapest edits win.  Blank and repeated turns must go.

Edits are chosen as a shortest path through a graph whose nodes are the places between turns,
once for each role that can have come last.  The weight of a path is one integer: its high
digits are the cost, its low digits spell the letters of its edits from the left, with zeros
after the last.  The smaller of two integers is so the cheaper path, and among equally cheap
ones the one whose letters come first in the alphabet.

Two paths that meet at a node with equal costs never begin one another: the longer would have
the same edits and inserted turns besides, which cost something.  What follows the node can
therefore not reverse their order, and one path for each node is enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.llm.groups import fold_groups

DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4  # digits in the order of their letters
LETTERS = "DIKR"
PRICES = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# Added for a turn that breaks off and stays.
TRUNCATED_PRICE = 1
DIGIT = 4  # bits of a letter
# A long conversation is solved in blocks of so many turns, so that most integers stay short.
BLOCK = 256

_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # what came last
_LEGAL = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}

_SPACE = " \t\n\x0b\f\r"

# A turn for the search: the first letter of its role, whether it must go, whether it breaks off.
Turn = tuple[str, bool, bool]
# The weight of a path and its number of edits.
Path = tuple[int, int]


def _due(last: int) -> int:
    """The role that a new turn must have."""
    return _ASSISTANT if last == _USER else _USER


class _Paths:
    """The lightest path to each role that can come last, all with ``room`` letters."""

    def __init__(self, room: int, found: dict[int, Path]) -> None:
        self.room, self.found = room, found

    def offer(self, last: int, path: Path, edits: int, count: int, price: int) -> None:
        """Extends ``path`` by ``count`` edits, given by their digits."""
        weight, n = path
        weight += (price << DIGIT * self.room) + (edits << DIGIT * (self.room - n - count))
        if last not in self.found or weight < self.found[last][0]:
            self.found[last] = weight, n + count

    def insert(self) -> None:
        """Allows up to two inserted turns here; more are never needed."""
        for _ in range(2):
            for last, path in list(self.found.items()):
                self.offer(_due(last), path, INSERT, 1, PRICES[INSERT])

    def after(self, turn: Turn) -> _Paths:
        role, must_go, truncated = turn
        self.insert()
        then = _Paths(self.room, {})
        for last, path in self.found.items():
            then.offer(last, path, DELETE, 1, PRICES[DELETE])
            if not must_go:
                extra = TRUNCATED_PRICE if truncated else 0
                then.offer(_due(last), path, REROLE, 1, PRICES[REROLE] + extra)
                if (last, role) in _LEGAL:
                    then.offer(_LEGAL[last, role], path, KEEP, 1, PRICES[KEEP] + extra)
        return then


def _room(turns: int) -> int:
    """The most letters that the edits of so many turns can have."""
    return 3 * turns + 2


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The cost and the letters of the best edits of a conversation."""
    paths = _Paths(_room(len(turns)), {_START: (0, 0)})
    for block in batched(turns, BLOCK):
        joined = _Paths(paths.room, {})
        for first, path in paths.found.items():
            inside = _Paths(_room(len(block)), {first: (0, 0)})
            for turn in block:
                inside = inside.after(turn)
            for last, (weight, n) in inside.found.items():
                price, letters = divmod(weight, 1 << DIGIT * inside.room)
                joined.offer(last, path, letters >> DIGIT * (inside.room - n), n, price)
        paths = joined
    paths.insert()
    weight, n = min(paths.found[last] for last in (_START, _ASSISTANT) if last in paths.found)
    price, letters = divmod(weight, 1 << DIGIT * paths.room)
    digits = f"{letters:0{paths.room}x}"[:n]
    return price, digits.translate(str.maketrans("1234", LETTERS))


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _order() -> list[Column]:
    """Turns by number, a missing one first; equal numbers by a hash of role and text."""
    role, text = _text("role"), _text("text")
    return [F.col("turn"), F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))]


def _judged(conversation: object, rows: Iterator[tuple]) -> Iterable[tuple]:
    """One row for a conversation, from its turns in order."""
    turns: list[Turn] = []
    seen: set[str] = set()
    numbers: list[int] = []  # the lowest and the highest
    distinct = blank = duplicate = truncated = illegal = 0
    before = ""
    for number, same, role, end in rows:
        if number is not None and (not numbers or number != numbers[-1]):
            numbers, distinct = [*numbers[:1], number], distinct + 1
        repeated, broken = same in seen, end not in ".!?"
        if not end:
            blank += 1
        elif repeated:
            duplicate += 1
        elif broken:
            truncated += 1
        illegal += bool(turns) and before + role not in ("su", "ua", "au")
        turns.append((role, not end or repeated, broken))
        seen.add(same)
        before = role
    cost, audit = cheapest_edits(turns)
    gaps = numbers[-1] - numbers[0] + 1 - distinct if numbers else 0
    yield conversation, gaps, blank, duplicate, truncated, illegal, cost, audit


def conversation_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text; other columns are left out).

    ``gaps`` counts the turn numbers missing between the lowest and the highest; ``blank``,
    ``duplicate`` and ``truncated`` the turns without text, with role and text of an earlier
    turn, or that end without a full stop, question or exclamation mark (each turn counts for
    the first that holds); ``illegal`` the neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` are the cheapest edits, one letter each: Keep, Rerole, Delete, Insert.

    Missing roles and texts count as empty, and an empty or unknown role can't be kept.  Turns
    without a number come first, turns of equal numbers in the order of a hash.  An empty table
    has no conversations.  Only a few bytes of each turn are held in memory, never its text."""
    number, same = _order()
    last = F.substring(F.rtrim(_text("text"), F.lit(_SPACE)), -1, 1)
    rows = turns.select("conv_id", number.alias("turn"), same.alias("same"), F.substring(_text("role"), 1, 1).alias("role"), last.alias("end"))
    schema = StructType([turns.schema["conv_id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    return fold_groups(rows, ["turn", "same"], _judged, schema.add("audit", "string"))


def _repaired(conversation: object, rows: Iterator[tuple]) -> Iterable[tuple]:
    """Applies the letters in the first row to the turns in those after it."""
    last, place = _START, 0
    for letter in next(rows)[0] or "":
        role, text = ("", "") if letter == "I" else next(rows)[1:3]
        if letter == "D":
            continue
        if letter == "K":
            last = _LEGAL[last, role[0]]
        else:
            last = _due(last)
            role = "user" if last == _USER else "assistant"
        yield conversation, place, role, text
        place += 1


def repair_conversations(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text), ``place`` counting from 0.

    ``faults`` is the result of ``conversation_faults`` for the same turns.  The turns of a
    conversation follow one another in one partition.  A conversation that loses all turns has
    no rows."""
    number, same = _order()
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), _text("role").alias("role"), _text("text").alias("text"), number.alias("turn"), same.alias("same"))
    # The edits of a conversation come before its turns.
    both = faults.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    schema = StructType([turns.schema["conv_id"]]).add("place", "long").add("role", "string").add("text", "string")
    return fold_groups(both, [F.col("audit").isNull(), "turn", "same"], _repaired, schema)
