"""The tree of common beginnings of conversations.

A node stands for one sequence of first turns; its members are the conversations that begin
with it.  Members of a node could share the computation of its turns, and the tree tells how
many tokens that saves in every branch.

What lies below a node is summed by an Euler tour: a walk around the tree that enters and
leaves every node once.  Each step of the walk knows only the step after it.  Stretches that
stay with one conversation are walked at once, and the place of each stretch is found by
pointer jumping: in every round it learns the distance to twice as many stretches ahead.
The steps between entering and leaving a node are those of its branch, so a running sum over
the whole tour, taken at these two places, gives the sum of the branch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.llm.groups import fold_groups
from shopflow.workspace import stored

_SPACE = r"[\x20\x09-\x0D]+"
# Running sums are taken inside blocks of so many steps first.
BLOCK = 1 << 16


@dataclass
class PrefixTree:
    """``nodes``: node (a hash of its turns), conv_id (its smallest member), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens.  ``ends``: the node that
    each conversation ends at (node, conv_id)."""

    nodes: DataFrame
    ends: DataFrame


def _beginnings(conversation: object, rows: Iterator[tuple]) -> Iterable[tuple]:
    """A row for every number of first turns, with the hash of these turns and of all but the last."""
    row = (conversation, 0, b"", None, 0)
    for _, turn, words in rows:
        if turn is not None:
            yield *row, False
            row = conversation, row[1] + 1, hashlib.md5(row[2] + turn.encode()).digest(), row[2], words
    yield *row, True


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", "turn",
        F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")).alias("same"),
        F.size(F.filter(F.split(text, _SPACE), lambda word: word != "")).alias("words"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    schema = StructType([turns.schema["conv_id"]]).add("depth", "long").add("node", "binary").add("parent", "binary")
    schema = schema.add("words", "long").add("last", "boolean")
    return fold_groups(rows.where("conv_id is not null"), ["turn", "same"], _beginnings, schema)


def _with_parents(prefixes: DataFrame) -> DataFrame:
    """One row per node, numbered by ``id``, with the number and the smallest member of its parent."""
    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "parent", "words")],
    )
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "conversation-tree")
    parents = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.join(parents, "parent")
    return stored(below.unionByName(nodes.where("parent is null"), allowMissingColumns=True).drop("parent"), "conversation-tree")


def _with_relatives(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the first child, the next sibling and the number of children of each.

    Children come in parts, so that no task sees all children of a node.  The child with the
    node's own smallest member is the first."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.when(F.col("conv_id") == F.col("parent_conv_id"), -1).otherwise(F.pmod(F.xxhash64("id"), F.lit(parts)))
    children = nodes.where("parent_id is not null").select("id", "parent_id", part.alias("part"))
    inside = F.lead("id").over(Window.partitionBy("parent_id", "part").orderBy("id"))
    firsts = children.groupBy("parent_id", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    after = firsts.withColumn("after", F.lead("first").over(Window.partitionBy("parent_id").orderBy("part")))
    siblings = children.withColumn("inside", inside).join(after, ["parent_id", "part"])
    siblings = siblings.select("id", F.coalesce("inside", "after").alias("sibling"))
    families = firsts.groupBy(F.col("parent_id").alias("id")).agg(F.min_by("first", "part").alias("child"), F.sum("n").alias("n_children"))
    return nodes.join(siblings, "id", "left").join(families, "id", "left").fillna(0, "n_children")


def _stretches(_: object, rows: Iterator[tuple]) -> Iterable[tuple]:
    """Numbers the steps of one conversation from the first step of their stretch.  The last
    step of a stretch also tells its length and the step after it."""
    steps = {step: rest for step, *rest in rows}
    for start in steps.keys() - {after for after, *_ in steps.values()}:
        step, offset = start, 0
        while True:
            after, leaves, saved = steps[step]
            ends = after not in steps
            yield step, start, offset, leaves, saved, offset + 1 if ends else None, after if ends else None
            if ends:
                break
            step, offset = after, offset + 1


def _tour(nodes: DataFrame) -> DataFrame:
    """The steps of the tour: node ``id`` is entered by step 2 * id and left by the next number."""
    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    into = F.struct(
        enter.alias("step"), F.coalesce(F.col("child") * 2, leave).alias("after"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    zero = F.lit(0).cast("long")
    out = F.struct(
        leave.alias("step"), F.coalesce(F.col("sibling") * 2, F.col("parent_id") * 2 + 1).alias("after"),
        zero.alias("leaves"), zero.alias("saved"),
    )
    steps = nodes.select("conv_id", F.inline(F.array(into, out)))
    schema = StructType()
    for name in ("step", "start", "offset", "leaves", "saved", "length", "after"):
        schema = schema.add(name, "long")
    return stored(fold_groups(steps, [], _stretches, schema), "conversation-tree")


def _distances(stretches: DataFrame) -> DataFrame:
    """(start, ahead): the number of steps from each stretch's start to the end of the tour.
    ``stretches`` has the start, the length and the start of the next one, null at the end."""
    known = stretches.select("start", F.col("length").alias("ahead"), "after")
    for _ in range(max(0, stretches.count() - 1).bit_length()):
        far = known.select(F.col("start").alias("after"), F.col("ahead").alias("further"), F.col("after").alias("next"))
        jumped = known.join(far, "after").select("start", (F.col("ahead") + F.col("further")).alias("ahead"), F.col("next").alias("after"))
        known = stored(jumped.unionByName(known.where("after is null")), "conversation-tree")
    return known.select("start", "ahead")


def _branch_sums(steps: DataFrame) -> DataFrame:
    """(id, n_leaves, saved_tokens) of the branch of every node."""
    distances = _distances(steps.where("length is not null"))
    # Places count from the end of the tour, so that the sum runs from there.
    placed = steps.join(distances, "start").withColumn("place", F.col("ahead") - F.col("offset"))
    placed = placed.select("step", "leaves", "saved", "place", (F.col("place") - F.col("place") % BLOCK).alias("block"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("block").agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
    blocks = blocks.select("block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("l", "s")])
    inside = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = placed.withColumns({c: F.sum(c).over(inside) for c in ("leaves", "saved")}).join(blocks, "block")
    sign = F.when(F.col("step") % 2 == 0, 1).otherwise(-1)
    return sums.groupBy(F.shiftright("step", 1).alias("id")).agg(
        F.sum(sign * (F.col("leaves") + F.col("l"))).alias("n_leaves"),
        F.sum(sign * (F.col("saved") + F.col("s"))).alias("saved_tokens"),
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of common beginnings of ``turns`` (conv_id, turn, role, text; other columns are left out).

    ``conversations`` may name further ones by conv_id, without any turns; they belong to the
    root alone.  Missing roles and texts count as empty.  Turns without a number come first,
    turns of equal numbers in the order of a hash; repeated rows are turns of their own.
    Conversations without an id are left out, and without conversations there is no root.

    ``saved_tokens`` sums over the branch of a node what its members but one need not compute
    again: the words of each node's last turn."""
    prefixes = stored(_prefixes(turns, conversations), "conversation-tree")
    nodes = stored(_with_relatives(_with_parents(prefixes)), "conversation-tree")
    sums = _branch_sums(_tour(nodes))
    columns = ("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return PrefixTree(nodes.join(sums, "id").select(*columns), prefixes.where("last").select("node", "conv_id"))
