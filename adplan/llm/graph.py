"""Connected components of an edge table, by alternating stars.

Each pass hangs every node on its smallest neighbour, so the number of passes
grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adplan.settings import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes but each component's smallest, which names it.

    ``edges`` has the columns ``a`` and ``b``; loops and repeated edges don't matter.
    """
    checkpoint_dir(edges.sparkSession)
    tree = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct()
    before = None
    while True:
        both = tree.union(tree.select("up", "node"))
        low = both.groupBy("node").agg(F.min("up").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.join(low, "node").where("up > node").select(F.col("up").alias("node"), F.col("low").alias("up"))
        low = large.groupBy("node").agg(F.min("up").alias("low"))
        small = large.join(low, "node").where("up != low").select(F.col("up").alias("node"), F.col("low").alias("up"))
        tree = small.union(low).distinct().checkpoint()
        now = tree.agg(F.count("*"), F.sum(F.hash("node", "up").cast("long"))).first()
        if now == before:
            return tree.select("node", F.col("up").alias("component"))
        before = now
