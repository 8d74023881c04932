"""Groups of members that share values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.session import cut_lineage


def linked_groups(pairs: DataFrame, member: str, value: str) -> DataFrame:
    """Smallest member (``kept``) of every member's group.

    ``pairs`` holds the values of each member; members with a common value
    belong together, and so do members linked by a chain of such pairs.  NULL
    members and values link nothing, so a member needs a value to appear.

    Each round hands the smallest known member of a group from members to
    values and back, then jumps to that member's own smallest one, so long
    chains shorten fast.  Both steps are aggregations: a value that very many
    members share costs one row per task.
    """
    pairs = cut_lineage(pairs.select(member, value).dropna().distinct())
    groups = cut_lineage(pairs.select(member, F.col(member).alias("kept")).distinct())
    while True:
        lowest = pairs.join(groups, member).groupBy(value).agg(F.min("kept").alias("lowest"))
        near = pairs.join(lowest, value).groupBy(member).agg(F.min("lowest").alias("near"))
        ahead = groups.select(F.col(member).alias("near"), F.col("kept").alias("ahead"))
        stepped = cut_lineage(groups.join(near, member).join(ahead, "near").select(member, F.col("kept").alias("was"), F.col("ahead").alias("kept")))
        groups = stepped.select(member, "kept")
        if stepped.where("kept < was").isEmpty():
            return groups
