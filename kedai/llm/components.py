"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.llm.exchange import store


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``),
    where ``component`` is the least node that links reach.

    Each pass points every node's neighbours at the least of them, first the
    greater neighbours, then the smaller ones, until each component is a star
    around its least node; the number of passes grows with the logarithm of
    the longest chain. A pass sums up each node's neighbours before it
    shuffles, and reads the sums from a table, which lets Spark split the join
    of a node with very many greater neighbours over several tasks.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    while not _is_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = store(both.groupBy("a").agg(F.min("b").alias("m")), "least")
        upper = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(least, "a")
        edges = store(lower.select("a", F.col("m").alias("b"))
                      .union(lower.where("b <> m").select("b", "m")).distinct(), "links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node points at one other, which points at none."""
    ends = edges.select("a", F.lit(1).alias("out"), F.lit(0).alias("root")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("out"), F.lit(1).alias("root")))
    return not (ends.groupBy("a").agg(F.sum("out").alias("out"), F.max("root").alias("root"))
                .where("out + root > 1 and out > 0").take(1))
