"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.workspace import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """For every ``a``, the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.where("b > a").join(_smallest_neighbour(both), "a")
    return linked.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them.
    Edges run from the larger node ``a`` to the smaller ``b``."""
    roots = _smallest_neighbour(edges)
    moved = edges.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(roots.select("a", F.col("root").alias("b"))).where("a > b").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node with an edge; component is the
    smallest node that can be reached.

    Alternates two steps that turn each component into a star around its
    smallest node.  Chains shrink by a constant factor a round, so rounds grow
    with the logarithm of the longest chain, and no step needs all neighbours
    of a node in one task.  Rounds run until nothing changes.  Edges with a
    null end are ignored; a node linked only to itself is its own component."""
    pairs = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).dropna()
    pairs = stored(
        pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "components"
    )
    alone = pairs.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    stars = pairs.where("a > b")
    seen = None
    while True:
        stars = stored(_small_star(_large_star(stars)), "components")
        # Two tables with the same number of edges and the same sum of edge
        # hashes are the same table.
        state = stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen = state
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    linked = members.unionByName(roots)
    return linked.unionByName(alone.join(linked, "node", "left_anti"))
