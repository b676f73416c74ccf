"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (a, b: long) with the smallest node it is connected with.

    Each pass points every node at its smallest neighbour, follows the pointers to their ends, and replaces nodes by
    those ends in the links that are left. Passes grow with the logarithm of the longest chain. Returns node, root;
    no links give no rows. Links with a null end are ignored.
    """
    edges = links.where("a <> b").select("a", "b").distinct().checkpoint()
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        parents = parents.select("node", F.least("node", "low").alias("up")).checkpoint()
        moving = True
        while moving:
            above = parents.select(F.col("node").alias("up"), F.col("up").alias("top"))
            jumped = parents.join(above, "up").select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved"))
            jumped = jumped.checkpoint()
            moving = not jumped.where("moved").isEmpty()
            parents = jumped.select("node", "up")
        labels = (
            labels.join(parents.withColumnRenamed("node", "root"), "root", "left")
            .select("node", F.coalesce("up", "root").alias("root"))
            .checkpoint()
        )
        for end in ("a", "b"):
            edges = edges.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("up", end)
        edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    return labels
