"""Joining rows with those nearest in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def pair_nearest(asked: DataFrame, offered: DataFrame, key: str, time: str, value: str, slot: int = HOUR) -> DataFrame:
    """The offered row nearest in time to every row asked for, of the same ``key``.

    Adds ``nearest_<value>`` and ``nearest_<time>`` to ``asked``, NULL where the
    key offers nothing.  Of equally near rows the earlier is taken, then the one with the lowest
    ``value``.  NULL keys and times match nothing.

    Times are compared within slots of ``slot`` microseconds, so that a key of
    very many rows is spread over tasks.  What lies beyond a slot is known from the
    first and last offer of every other one, a row per key and slot.
    """
    both = asked.select(key, time, F.lit(None).cast(offered.schema[value].dataType).alias("_value"), F.lit(True).alias("_asks"))
    both = both.unionByName(offered.where(F.col(value).isNotNull()).select(key, time, F.col(value).alias("_value"), F.lit(False).alias("_asks")))
    moments = both.dropna(subset=[key, time]).groupBy(key, time).agg(F.min("_value").alias("_value"), F.max("_asks").alias("_asks"))
    offer = F.when(F.col("_value").isNotNull(), F.struct(F.col(time).alias("at"), F.col("_value").alias("value")))
    moments = moments.select(key, time, "_asks", F.floor(F.unix_micros(time) / slot).alias("_slot"), offer.alias("_offer"))

    slots = moments.groupBy(key, "_slot").agg(F.min("_offer").alias("_first"), F.max("_offer").alias("_last"))
    by_slot = Window.partitionBy(key).orderBy("_slot")
    earlier = F.last("_last", True).over(by_slot.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first("_first", True).over(by_slot.rowsBetween(1, Window.unboundedFollowing))
    slots = slots.select(key, "_slot", earlier.alias("_earlier"), later.alias("_later"))

    within = Window.partitionBy(key, "_slot")
    before = F.last("_offer", True).over(within.orderBy(time).rowsBetween(Window.unboundedPreceding, 0))
    # The same rows from the other end: a running value, not a new search from every row.
    after = F.last("_offer", True).over(within.orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, 0))
    placed = moments.withColumn("_before", before).withColumn("_after", after).where("_asks").join(slots, [key, "_slot"])
    placed = placed.withColumn("_before", F.coalesce("_before", "_earlier")).withColumn("_after", F.coalesce("_after", "_later"))

    def away(offer: str) -> Column:
        return F.abs(F.unix_micros(f"{offer}.at") - F.unix_micros(time))

    nearest = F.when(F.col("_after").isNull() | (away("_before") <= away("_after")), F.col("_before")).otherwise(F.col("_after"))
    found = placed.select(key, time, nearest.alias("_nearest"))
    return asked.join(found, [key, time], "left").select(
        *[asked[c] for c in asked.columns], F.col("_nearest.value").alias(f"nearest_{value}"), F.col("_nearest.at").alias(f"nearest_{time}")
    )
