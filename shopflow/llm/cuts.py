"""Exact weighted quantiles of many groups at once, without sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A place is a number of 62 bits; the last of them tell rows apart that are otherwise equal.
ROW_BITS = 14
_STEPS = ((46, 16), (30, 16), (14, 16), (0, 14))  # bits read in each step: lowest one, how many


def by_leaf(values: dict[int, int]) -> Column:
    """The value that belongs to a row's leaf."""
    return F.create_map(*[F.lit(x) for leaf, value in values.items() for x in (leaf, value)])[F.col("leaf")]


def weighted_cuts(rows: DataFrame, goals: dict[int, int], near: dict[int, float]) -> dict[int, int]:
    """For each leaf, the place before which about ``goals`` bytes lie."""
    before = dict.fromkeys(goals, 0)
    prefix = dict.fromkeys(goals, 0)
    cuts: dict[int, int] = {}
    running = F.sum("bytes").over(Window.partitionBy("leaf").orderBy("digit"))
    for low, width in _STEPS:
        open_leaves = [leaf for leaf in goals if leaf not in cuts]
        if not open_leaves:
            break
        higher = F.shiftright("place", low + width)
        there = rows.where(F.col("leaf").isin(open_leaves)).where(higher == by_leaf(prefix).cast("long"))
        digit = F.shiftright("place", low).bitwiseAND(F.lit((1 << width) - 1))
        sums = there.groupBy("leaf", digit.alias("digit")).agg(F.sum("size").alias("bytes"))
        left = by_leaf({leaf: goals[leaf] - before[leaf] for leaf in open_leaves})
        found = sums.withColumn("upto", running).where((F.col("upto") >= left) & (F.col("upto") - F.col("bytes") < left))
        for row in found.collect():
            leaf = row.leaf
            prefix[leaf] = prefix[leaf] << width | row.digit
            start = before[leaf] + row.upto - row.bytes
            short, over = goals[leaf] - start, start + row.bytes - goals[leaf]
            if low == 0 or low == ROW_BITS and min(short, over) <= near[leaf]:
                cuts[leaf] = prefix[leaf] + (over < short) << low
            before[leaf] = start
    return cuts
