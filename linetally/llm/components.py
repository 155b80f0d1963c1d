"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of `edges` (left, right); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Components shrink
    to stars in a number of rounds that grows with the logarithm of their size. Each
    round is saved in the checkpoint folder; only a count and a checksum reach the
    driver. Smallest neighbours are saved before they are joined, so that Spark can
    split the edges of a node that has very many.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return saved(pairs.groupBy("left").agg(F.min("right").alias("least")))

    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.select("left", "right").union(pairs.select(F.col("right").alias("left"), F.col("left").alias("right")))

    def linked(pairs: DataFrame) -> DataFrame:
        """Each pair once, from the larger node to the smaller."""
        return pairs.select(F.greatest("left", "right").alias("left"), F.least("left", "right").alias("right")) \
            .where("left > right").distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("left", "right").cast("decimal(38,0)"))).first()

    edges = saved(linked(edges.select("left", "right").where("left is not null and right is not null")))
    before = state(edges)
    while before[0]:
        neighbours = both_ways(edges)
        larger = (neighbours.where("right > left").join(smallest(neighbours), "left")
                  .select(F.col("right").alias("left"), F.least("least", "left").alias("right")))
        edges = saved(linked(larger))
        least = smallest(edges)
        smaller = (edges.join(least, "left").select(F.col("right").alias("left"), F.col("least").alias("right"))
                   .union(least.select("left", "least")))
        edges = saved(linked(smaller))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("left").alias("node"), F.col("right").alias("component")) \
        .union(edges.select(F.col("right").alias("node"), F.col("right").alias("component")).distinct())
