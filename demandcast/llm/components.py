"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node but the roots.

    ``links`` has two long columns. Links are rewired in turns towards the smallest neighbour
    until every component is a star; the number of turns grows with the logarithm of its size.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "links")
    state = _summary(edges)
    while True:
        edges = stored(_to_smaller(_to_larger(edges)), "links")
        if (new := _summary(edges)) == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = new


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour, itself included."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(smallest.select("u", F.col("m").alias("v"))).distinct()
