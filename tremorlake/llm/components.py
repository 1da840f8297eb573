"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of edges (a, b); component is the smallest node.

    Each round first hangs every node's larger neighbours, then its smaller
    ones, on the smallest node that it knows of. Rounds grow with the logarithm
    of a component's size, and each is two aggregates and two joins.
    """
    current = saved(edges.where("a <> b")
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while (now := current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = saved(smaller.union(low).distinct(), "edges")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.toDF("node", "component").union(roots)
