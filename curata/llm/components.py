"""Connected components of a graph held as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``edges`` (``a``, ``b``).

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so long chains shorten fast.  Labels are summed up
    before they move, which keeps nodes with very many neighbours cheap.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("to")).union(edges.select("b", "a"))
    labels = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("component"))
    labels = materialize(labels, "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "to"), "to").groupBy("node").agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("via"), F.col("component").alias("was"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        new = materialize(lower.join(jump, "via").select("node", F.least("via", "next").alias("component"), "was"), "labels")
        changed = new.where(F.col("component") < F.col("was")).limit(1).count()
        labels = new.select("node", "component")
        if not changed:
            return labels
