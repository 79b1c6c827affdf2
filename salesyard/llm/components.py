"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.shared import saved


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, to): every node of the edges but the least of its component, with that one.

    Edges (node, to) are turned into stars round by round: first each node's larger
    neighbours, then its smaller ones, are tied to its least neighbour. The number of
    rounds grows with the logarithm of the longest path. A node's neighbours are never
    gathered in one row, so nodes with very many neighbours do no harm.
    """
    larger, smaller = F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")
    edges = saved(edges.where("node != to").select(larger, smaller).distinct(), "edges")
    before = _mark(edges)
    while before[0]:
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        up = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = up.groupBy("node").agg(F.min("to").alias("least"))
        down = up.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = saved(down.union(least).distinct(), "edges")
        after = _mark(edges)
        if after == before:
            break
        before = after
    return edges
