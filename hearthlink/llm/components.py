"""Connected components of an undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.llm.storage import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; the component is its smallest node.

    Each round maps every node to the smallest node of its neighbourhood, renames the edges accordingly and
    drops those that became loops.  The graph shrinks until no edge is left, so a hub with many
    neighbours costs one aggregate and never a task of its own.
    """
    labels = None
    edges = edges.select("a", "b").where("a <> b")
    while True:
        both = edges.union(edges.select("b", "a"))
        step = store(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("next")), "step")
        if labels is None:
            labels = step.select("node", F.col("next").alias("component"))
        else:
            labels = (labels.join(step.withColumnRenamed("node", "component"), "component", "left")
                      .select("node", F.coalesce("next", "component").alias("component")))
        edges = store(
            edges.join(step.select(F.col("node").alias("a"), F.col("next").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("next").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "edges")
        if edges.isEmpty():
            return store(labels, "components")
