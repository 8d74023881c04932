"""Following chains of links (parent pointers, rename chains) in parallel.

Each node either links to another node or is terminal.  ``follow_links``
resolves, for every node, the terminal it reaches, by pointer jumping: each
round joins the unresolved nodes with the state of the node they point at, so
the distance covered doubles and a chain of length L takes about log2(L)
rounds.  A node whose walk covers more links than there are nodes is on a cycle
or leads into one.  Each round's state is checkpointed, so lineage stays short
and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.session import cut_lineage


def follow_links(nodes: DataFrame) -> DataFrame:
    """Resolve link chains.

    ``nodes`` has one row per node: ``node``, ``next`` (the node it links to;
    NULL for a terminal), and for terminals ``t_status``, ``t_value`` and
    ``t_hops`` (links to add at the stop; NULL makes the total NULL).
    Returns ``node, status, value, hops`` where ``hops`` counts the links
    followed; nodes that never reach a terminal get status ``cycle`` and NULL
    value and hops.
    """
    n_nodes = nodes.count()
    state = nodes.select(
        "node",
        F.col("next").alias("anc"),
        F.when(F.col("next").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
        F.col("next").isNull().alias("done"),
        F.when(F.col("next").isNull(), F.col("t_status")).alias("status"),
        F.when(F.col("next").isNull(), F.col("t_value")).alias("value"),
        F.when(F.col("next").isNull(), F.col("t_hops").cast("bigint")).alias("hops"),
    )
    state = cut_lineage(state)
    # Distances double each round and end at the number of nodes, so this stops.
    while not state.where(~F.col("done")).isEmpty():
        look = state.select(
            F.col("node").alias("_n"),
            F.col("anc").alias("_anc"),
            F.col("dist").alias("_dist"),
            F.col("done").alias("_done"),
            F.col("status").alias("_status"),
            F.col("value").alias("_value"),
            F.col("hops").alias("_hops"),
        )
        open_ = state.where(~F.col("done")).join(look, F.col("anc") == F.col("_n"), "left")
        reached = F.col("_done")
        dist = F.col("dist") + F.col("_dist")
        too_far = ~reached & (dist > F.lit(n_nodes))
        stepped = open_.select(
            "node",
            F.when(reached, F.col("anc")).otherwise(F.col("_anc")).alias("anc"),
            F.when(reached, F.col("dist")).otherwise(dist).alias("dist"),
            (reached | too_far).alias("done"),
            F.when(reached, F.col("_status")).when(too_far, F.lit("cycle")).alias("status"),
            F.when(reached, F.col("_value")).alias("value"),
            F.when(reached, F.col("dist") + F.col("_hops")).alias("hops"),
        )
        state = cut_lineage(state.where(F.col("done")).unionByName(stepped))
    return state.select("node", "status", "value", "hops")
