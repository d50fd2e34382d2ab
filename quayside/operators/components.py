"""Connected components of a graph whose edges don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: (node, root), without the roots themselves.

    ``edges`` has columns ``a`` and ``b``, numbers that name nodes. Alternates the large-star and
    small-star steps, which keep the number of edges in bounds: neighbours are tied to the
    smallest node that either end knows, until each component is a star around its root.
    Every step aggregates before it shuffles, so a node with very many neighbours is no
    burden on one task. Edges from a node to itself, repeated edges and nulls don't matter.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct())
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        tied = large.join(least, F.col("a") == F.col("n"))
        small = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = materialize(small.distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)
