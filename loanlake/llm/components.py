"""Connected components of a link table, with every step as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links`` (columns a, b).

    Labels start at each node's smallest neighbour. Each round takes the smallest label among the
    neighbours and then the label's own label, so distances halve. Only minima are aggregated, so a
    node with very many links is summed up before the shuffle. Nodes without links are not returned.
    """
    pairs = links.select("a", "b").where("a <> b")
    edges = stage(pairs.union(pairs.select("b", "a")).distinct(), "component-edges")
    labels = stage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                   "component-labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("n")).agg(
            F.min("component").alias("near"))
        lower = stage(labels.join(near, F.col("node") == F.col("n")).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before")), "component-labels")
        roots = lower.select(F.col("node").alias("root"), F.col("component").alias("up"))
        moved = stage(lower.join(roots, F.col("component") == F.col("root"), "left").select(
            "node", F.coalesce("up", "component").alias("component"), "before"), "component-labels")
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
