"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links lead to, for every node of ``links`` (a, b).

    Each round a node takes the least label among its neighbours, then the
    label of its label, so the rounds grow with the logarithm of the longest
    path.  Labels are kept in the shared checkpoint folder between rounds.
    """
    ends = checkpointed(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = checkpointed(ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"))
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = ends.join(labels, ends.b == labels.node).select(F.col("a").alias("node"), "component")
        least = near.union(labels).groupBy("node").agg(F.min("component").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        jumped = least.join(further, "label", "left")
        labels = checkpointed(jumped.select("node", F.least("label", "further").alias("component")))
