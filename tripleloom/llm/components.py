"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripleloom.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the component's smallest node.

    In each round a node takes the smallest root among its own and its neighbours', then that root's
    root, so a chain of n nodes settles in about log2(n) rounds.  Messages are minimised before they
    are shuffled; a node with very many links is one row on the labels' side of the join, and the
    links' side can be split.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node"))
    while True:
        heard = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), "root")
        least = labels.union(heard).groupBy("node").agg(F.min("root").alias("root"))
        old = labels.select("node", F.col("root").alias("old"))
        roots = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        labels = stored(least.join(roots, "root").join(old, "node").select(
            "node", F.least("root", "above").alias("root"), "old"), "labels")
        if labels.filter("root <> old").isEmpty():
            return labels.select("node", "root")
        labels = labels.select("node", "root")
