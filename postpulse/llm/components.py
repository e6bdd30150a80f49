"""Connected components by alternating large-star and small-star steps.

The method of Kiveris and others (2014): each step links nodes to the smallest
node around them, and after a number of steps that grows with the logarithm of
the graph every node is linked straight to the smallest of its component. Links
stay in Spark tables throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (
        both.where("near > node")
        .join(least, "node")
        .select(F.col("near").alias("high"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links``: two id columns in any order and direction; a node linked to
    itself or to null adds nothing.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low and isnotnull(low)")
    seen = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.toDF("node", "component")
        seen = state
