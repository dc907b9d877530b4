"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (``a``, ``b``: comparable, not null) with the least node each can
    reach: (``node``, ``component``).  Nodes without an edge to another are left out.

    Alternating star contractions: every node hangs its larger neighbours, then its smaller
    ones, below its least neighbour, until only stars are left.  The number of edges
    never grows, the rounds grow with the logarithm of the longest path, and a hub's
    edges are never brought together in one row.
    """
    edges = written(_ordered(edges.select("a", "b")), "edges")
    state = None
    while True:
        edges = written(_small_star(_large_star(edges)), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end ``a`` to its smaller end ``b``."""
    return (edges.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _ordered(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a")
    return _ordered(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                    .union(least.select("a", F.col("least").alias("b"))))
