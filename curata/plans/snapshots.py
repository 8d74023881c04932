"""Catalog history: snapshot retention, heads, summaries and lineage.

``table_snapshots`` holds one row per commit of a table on a branch.  The
retention rule expires a snapshot committed before a cutoff unless it is among
the newest ``retain_last`` of its (branch, table_name).  Nothing is deleted:
the jobs flag rows.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.operators.links import follow_links
from curata.sources.tables import read_table

AS_OF = dt.datetime(2024, 12, 31, 12, 0, 0)
RETAIN_DAYS = 7
RETAIN_LAST = 5
CUTOFF_HOUR = 4
GROUP = ("branch", "table_name")


def retention_cutoff(as_of: dt.datetime, retain_days: int = RETAIN_DAYS) -> dt.datetime:
    """04:00:00 on the calendar day ``retain_days`` days before ``as_of``."""
    day = (as_of - dt.timedelta(days=retain_days)).date()
    return dt.datetime(day.year, day.month, day.day, CUTOFF_HOUR, 0, 0)


def utc_instant(moment: dt.datetime):
    """A timestamp literal for a naive UTC datetime, whatever the session zone."""
    micros = calendar.timegm(moment.timetuple()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def newest_first(ts: str = "committed_at", tiebreak: str = "snapshot_id") -> list:
    return [F.desc(ts), F.desc(tiebreak)]


def expire_versions(
    history: DataFrame,
    as_of: dt.datetime = AS_OF,
    retain_days: int = RETAIN_DAYS,
    retain_last: int = RETAIN_LAST,
    keys=GROUP,
    ts: str = "committed_at",
    tiebreak: str = "snapshot_id",
    id_col: str = "snapshot_id",
) -> DataFrame:
    """Add ``expired`` to each version row.

    A version expires when ``ts`` is before the cutoff (04:00 UTC,
    ``retain_days`` days before ``as_of``) and it is not among the newest
    ``retain_last`` of its ``keys`` group (newest by ``ts``, then the larger
    ``tiebreak``).  The newest versions are found with a ranked top-k
    filter, which Spark evaluates as a per-task group limit before the
    shuffle, so a group with millions of versions sends only
    ``retain_last`` rows per task.  ``id_col`` must identify a version.
    """
    cutoff = retention_cutoff(as_of, retain_days)
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first(ts, tiebreak)))
    kept = history.withColumn("_rn", rn).where(F.col("_rn") <= retain_last).select(F.col(id_col).alias("_kept"))
    flagged = history.join(kept, F.col(id_col) == F.col("_kept"), "left")
    old = F.col(ts) < utc_instant(cutoff)
    return flagged.withColumn("expired", old & F.col("_kept").isNull()).drop("_kept")


def expire_table_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Flag snapshots to expire as of 2024-12-31 12:00 UTC (7 days, newest 5 kept)."""
    snaps = read_table(spark, root, "table_snapshots")
    return expire_versions(snaps).select("snapshot_id", "branch", "table_name", "committed_at", "expired")


def latest_snapshot_per_table(spark: SparkSession, root: str) -> DataFrame:
    """The head snapshot of every table on every branch, by one aggregation."""
    snaps = read_table(spark, root, "table_snapshots")
    head = F.max(F.struct("committed_at", "snapshot_id", "operation"))
    out = snaps.groupBy(*GROUP).agg(head.alias("_h"), F.count(F.lit(1)).alias("n_snapshots"))
    return out.select(
        *GROUP,
        F.col("_h.snapshot_id").alias("snapshot_id"),
        F.col("_h.committed_at").alias("committed_at"),
        F.col("_h.operation").alias("operation"),
        "n_snapshots",
    )


def snapshot_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and table: commits, first and last commit, roots, rows appended."""
    snaps = read_table(spark, root, "table_snapshots")
    appended = F.sum(F.when(F.col("operation") == "append", F.col("added_records")))
    return snaps.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
        F.count(F.when(F.col("parent_id").isNull(), F.lit(1))).alias("n_roots"),
        F.coalesce(appended, F.lit(0)).cast("bigint").alias("n_appended"),
    )


def snapshot_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Root snapshot and depth of every snapshot, following parent links.

    Status ``ok`` (reached a snapshot without parent), ``broken`` (reached a
    parent id that names no snapshot) or ``cycle``.
    """
    snaps = read_table(spark, root, "table_snapshots").select("snapshot_id", "parent_id")
    ids = snaps.select(F.col("snapshot_id").alias("_p")).distinct()
    nodes = snaps.join(ids, F.col("parent_id") == F.col("_p"), "left")
    has_parent = F.col("_p").isNotNull()
    resolved = follow_links(
        nodes.select(
            F.col("snapshot_id").alias("node"),
            F.when(has_parent, F.col("parent_id")).alias("next"),
            F.when(F.col("parent_id").isNull(), F.lit("ok")).otherwise(F.lit("broken")).alias("t_status"),
            F.col("snapshot_id").alias("t_value"),
            F.lit(0).cast("bigint").alias("t_hops"),
        )
    )
    return resolved.select(
        F.col("node").alias("snapshot_id"),
        F.col("value").alias("root_snapshot_id"),
        F.col("hops").cast("int").alias("depth"),
        "status",
    )
