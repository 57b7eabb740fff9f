"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges (a, b) with the smallest node it is connected to: node, component.

    Each round hooks every node's current label to the smallest label across its
    edges, follows the new labels' own labels, and keeps only the edges that
    still join different labels. Sums per label are formed before rows move, so
    a node with very many edges is no bottleneck. Rounds grow with the logarithm
    of the longest chain. No edges give no rows.
    """
    edges = stored(edges.where("a != b").distinct(), "component-edges")
    labels = stored(
        edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")),
        "component-labels",
    )
    while True:
        # The edges now join labels; each label moves to its smallest neighbour if that is smaller.
        moves = (
            edges.select(F.greatest("a", "b").alias("old"), F.least("a", "b").alias("new"))
            .groupBy("old")
            .agg(F.min("new").alias("new"))
        )
        moves = stored(moves, "component-moves")
        if moves.isEmpty():
            return labels
        # Follow chains of moves to their ends, halving them each time.
        while True:
            further = moves.toDF("new", "next")
            joined = moves.join(further, "new", "left")
            if joined.where("next is not null").isEmpty():
                break
            moves = stored(joined.select("old", F.coalesce("next", "new").alias("new")), "component-moves")
        labels = stored(
            labels.join(moves, F.col("component") == F.col("old"), "left").select(
                "node", F.coalesce("new", "component").alias("component")
            ),
            "component-labels",
        )
        edges = stored(
            edges.join(moves.toDF("a", "a2"), "a", "left")
            .join(moves.toDF("b", "b2"), "b", "left")
            .select(F.coalesce("a2", "a").alias("a"), F.coalesce("b2", "b").alias("b"))
            .where("a != b")
            .distinct(),
            "component-edges",
        )
