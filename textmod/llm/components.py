"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.llm.stages import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) other than the smallest of its component, the root.

    Alternates two steps that keep components intact and pull every node
    towards the smallest one it can see; the number of passes grows with the
    logarithm of the longest chain.  All steps are joins and minima, so a
    node with very many neighbours is aggregated before it is shuffled.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node > root").distinct(), "component-edges")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        far = (both.join(lowest, "node").where("root > node")
               .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        nearest = far.groupBy("node").agg(F.min("root").alias("low"))
        near = far.join(nearest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(near.unionAll(nearest).distinct(), "component-edges")
    return edges
