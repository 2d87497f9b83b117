"""Connected components of an edge table by iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) the rows (node, component): every node with the smallest
    node that it reaches. Each round takes the smallest label among a node and its
    neighbours, then follows the label's own label, so paths halve each time. An
    edge from a node to itself just makes the node appear."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = staged(both.distinct(), "edges")
    labels = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("further"))
        moved = stepped.join(jump, F.col("label") == F.col("at"), "left").select(
            "node", "old", F.least("label", "further").alias("label")
        )
        moved = staged(moved, "labels")
        labels = moved.drop("old")
        if moved.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
