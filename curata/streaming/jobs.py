"""Structured Streaming jobs over tables that arrive as files.

Every job reads new Parquet files of a table as a stream, keeps its state in
the checkpoint folder and writes each micro-batch idempotently: a micro-batch
that is replayed after a failure overwrites its own output partition
(``batch=<id>``) instead of appending twice.  Run with ``availableNow`` the
jobs process everything present and stop; restarted on the same checkpoint
they continue where they left off without double counting.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from curata.functions.geometry import geometry_matches, known_split, known_type
from curata.operators.ids import column_max, number_rows
from curata.plans.snapshots import AS_OF, RETAIN_DAYS, RETAIN_LAST, retention_cutoff
from curata.schemas import ANNOTATIONS, IMPORT_USER, MEDIA_OBJECTS, TABLE_SNAPSHOTS
from curata.functions.times import utc_date
from curata.session import adaptive_cache, run_dir, ship_package
from curata.sources.tables import read_table, table_path, write_table

ANNOTATION_COLUMNS = ("annotation_id", "split_name", "asset_id", "annotation_type", "category_id", "category_ids")


def read_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``source`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(path: str, partition_cols=("batch",)):
    """foreachBatch function writing each micro-batch to its own partition."""

    def write(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )

    return write


def _written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """What the micro-batches wrote to ``path``; no rows if none had any."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch (last write wins)."""
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    best = F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols])).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


# --- running counts -----------------------------------------------------------


def category_counts_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running count of annotation rows and distinct assets per class.

    The stream keeps one state entry per distinct (category_id, asset_id)
    pair, spread over state partitions by the pair's hash, so a hot class
    never sits in one task.  Each micro-batch writes only the pairs it
    changed; the result folds the latest count of every pair per class.
    """
    pairs_path = f"{out}/pairs"
    stream = read_stream(spark, source, ANNOTATIONS, files_per_trigger).select("category_id", "asset_id")
    counts = stream.groupBy("category_id", "asset_id").agg(F.count(F.lit(1)).alias("n"))
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(_batch_writer(pairs_path))
    )
    pairs = _latest(_written(spark, pairs_path, "category_id int, asset_id long, n long, batch long"), ["category_id", "asset_id"])
    return pairs.groupBy("category_id").agg(
        F.sum("n").cast("bigint").alias("n_annotations"),
        F.count("asset_id").alias("n_assets"),
    )


def imports_per_day_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Import log rows per dataset name and UTC day, late rows included.

    No row is dropped for lateness: state is one entry per (dataset, day,
    user), which grows with days and users, not with rows.
    """
    path = f"{out}/groups"
    stream = read_stream(spark, source, IMPORT_USER, files_per_trigger)
    day = utc_date(F.col("import_time")).alias("day")
    counts = stream.groupBy("dataset_name", day, "username").agg(F.count(F.lit(1)).alias("n"))
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(_batch_writer(path))
    )
    groups = _latest(_written(spark, path, "dataset_name string, day date, username string, n long, batch long"), ["dataset_name", "day", "username"])
    return groups.groupBy("dataset_name", "day").agg(
        F.sum("n").cast("bigint").alias("n_imports"),
        F.count("username").alias("n_users"),
    )


# --- snapshot retention -------------------------------------------------------------


def _retention_state(retain_last: int, cutoff_us: int):
    """applyInPandasWithState function keeping the newest ``retain_last``
    snapshots of one (branch, table_name)."""

    def run(key, frames, state):
        branch, table = key
        if state.exists:
            ids, ts = state.get
            top = list(zip(list(ts), list(ids)))
        else:
            top = []
        arrived = []
        for pdf in frames:
            arrived.extend(zip(pdf["committed_us"].astype("int64").tolist(), pdf["snapshot_id"].astype("int64").tolist()))
        before = set(top)
        ranked = sorted(set(top) | set(arrived), reverse=True)
        keep = ranked[:retain_last]
        kept = set(keep)
        out = []
        for item in set(arrived) | before:
            in_top = item in kept
            if item in before and in_top:
                continue  # unchanged: still kept
            ts_us, sid = item
            out.append((sid, branch, table, ts_us, (not in_top) and ts_us < cutoff_us))
        state.update(([sid for _, sid in keep], [t for t, _ in keep]))
        if out:
            yield pd.DataFrame(out, columns=["snapshot_id", "branch", "table_name", "committed_us", "expired"])

    return run


def snapshot_retention_stream(
    spark: SparkSession,
    source: str,
    out: str,
    files_per_trigger: int | None = None,
    as_of: dt.datetime = AS_OF,
    retain_days: int = RETAIN_DAYS,
    retain_last: int = RETAIN_LAST,
) -> DataFrame:
    """Flag snapshots to expire as commits stream in.

    State per (branch, table_name) is just its newest ``retain_last``
    snapshots.  A snapshot older than those is final on arrival; a kept one
    is re-emitted when a newer commit pushes it out.  Flags are written per
    micro-batch and the latest flag of each snapshot wins.
    """
    ship_package(spark)
    cutoff = retention_cutoff(as_of, retain_days)
    cutoff_us = int((cutoff - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    path = f"{out}/flags"
    stream = read_stream(spark, source, TABLE_SNAPSHOTS, files_per_trigger).select(
        "snapshot_id", "branch", "table_name", F.unix_micros("committed_at").alias("committed_us")
    )
    flags = stream.groupBy("branch", "table_name").applyInPandasWithState(
        _retention_state(retain_last, cutoff_us),
        "snapshot_id long, branch string, table_name string, committed_us long, expired boolean",
        "ids array<long>, ts array<long>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    _run(flags.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint").foreachBatch(_batch_writer(path)))
    latest = _latest(_written(spark, path, "snapshot_id long, branch string, table_name string, committed_us long, expired boolean, batch long"), ["snapshot_id"])
    return latest.select(
        "snapshot_id", "branch", "table_name", F.timestamp_micros("committed_us").alias("committed_at"), "expired"
    )


# --- validated ingestion ----------------------------------------------------------------


def _reasons(assets_known: str) -> Column:
    t, g = F.col("annotation_type"), F.col("geometry")
    bad_geometry = g.isNull() | ~F.coalesce(geometry_matches(t, g), F.lit(False))
    reasons = F.array(
        F.when(bad_geometry, F.lit("bad_geometry")),
        F.when(~F.coalesce(known_split(F.col("split_name")), F.lit(False)), F.lit("bad_split")),
        F.when(~F.coalesce(known_type(t), F.lit(False)), F.lit("bad_type")),
        F.when(F.col("annotation_id").isNull(), F.lit("null_id")),
        F.when(F.col(assets_known).isNull(), F.lit("unknown_asset")),
    )
    return F.array_sort(F.filter(reasons, lambda x: x.isNotNull()))


def ingest_annotations_stream(
    spark: SparkSession,
    source: str,
    assets: DataFrame,
    out: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate streamed annotations, quarantine bad rows, drop repeats and
    append the rest to the annotations table partitioned by annotation_type.

    Repeats are dropped across micro-batches by streaming deduplication on
    the whole row; the static assets table is joined to each micro-batch.
    Accepted rows land in ``<out>/annotations.parquet`` and rejected rows with
    their reasons in ``<out>/quarantine``, both written per micro-batch so a
    replayed batch overwrites itself.  Returns the accepted rows (without
    geometry).
    """
    adaptive_cache(spark)
    known = assets.select(F.col("asset_id").alias("_asset")).where(F.col("_asset").isNotNull()).distinct()
    stream = read_stream(spark, source, ANNOTATIONS, files_per_trigger).dropDuplicates()
    checked = stream.join(known, F.col("asset_id") == F.col("_asset"), "left").withColumn("reasons", _reasons("_asset")).drop("_asset")
    table = f"{out}/annotations.parquet"
    quarantine = f"{out}/quarantine"

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.withColumn("ingest_batch", F.lit(batch_id).cast("bigint")).persist()
        accepted = df.where(F.size("reasons") == 0).drop("reasons")
        (
            accepted.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("annotation_type", "ingest_batch")
            .parquet(table)
        )
        df.where(F.size("reasons") > 0).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "ingest_batch"
        ).parquet(quarantine)
        df.unpersist()

    _run(checked.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write))
    return _written(spark, table, ANNOTATIONS).select(*ANNOTATION_COLUMNS)


# --- registering streamed media -------------------------------------------------------------


def register_media_stream(
    spark: SparkSession,
    source: str,
    assets_root: str,
    out: str,
    prefix: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Register newly stored objects as they arrive, with gapless asset ids.

    Each micro-batch takes its objects under ``prefix`` that no asset row
    names, numbers them after the largest asset id in the assets table at
    ``assets_root``, writes them to ``<out>/registered/batch=<id>`` and appends
    them to the assets table.  A replayed micro-batch finds its numbered rows
    already written and only completes the append, so ids are never reused
    or skipped.  Returns uri, filename, asset_id.
    """
    registered = f"{out}/registered"

    def write(df: DataFrame, batch_id: int) -> None:
        from pyarrow import fs as pafs

        from curata.sources.store import open_store

        part = f"{registered}/batch={batch_id}"
        fs, base = open_store(part)
        if fs.get_file_info(f"{base}/_SUCCESS").type == pafs.FileType.NotFound:
            assets = read_table(spark, assets_root, "assets")
            known = assets.select("uri").where(F.col("uri").isNotNull())
            batch = (
                df.where(F.col("uri").startswith(prefix))
                .select("uri", F.substring_index("uri", "/", -1).alias("filename"))
                .distinct()
                .join(known, "uri", "left_anti")
            )
            start = column_max(assets, "asset_id") + 1
            number_rows(batch, [F.col("uri")], start, "asset_id").write.mode("overwrite").parquet(part)
        numbered = spark.read.parquet(part)
        fresh = numbered.join(read_table(spark, assets_root, "assets").select("uri"), "uri", "left_anti")
        if not fresh.isEmpty():
            write_table(fresh.select("asset_id", "filename", "uri"), assets_root, "assets", mode="append")

    stream = read_stream(spark, source, MEDIA_OBJECTS, files_per_trigger).select("uri")
    _run(stream.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write))
    return _written(spark, registered, "uri string, filename string, asset_id long").select("uri", "filename", "asset_id")


# --- the jobs over a folder of table files ------------------------------------------------


def table_files(root: str, name: str) -> str:
    """Stream source of a table, be it one file or a folder of files.

    A stream cannot start from the path of a single file, but from a pattern
    that matches it.
    """
    return f"{table_path(root, name)[:-1]}[t]"


def stream_category_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running count of annotation rows and distinct assets per class, from a
    stream of the annotations files under ``root``."""
    out = out or run_dir(spark, "stream_category_counts")
    return category_counts_stream(spark, table_files(root, "annotations"), out)


def stream_imports_per_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import log rows per dataset name and UTC day, from a stream of the import log."""
    out = out or run_dir(spark, "stream_imports_per_day")
    return imports_per_day_stream(spark, table_files(root, "import_user"), out)


def stream_snapshot_retention(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Retention flags of catalog snapshots, from a stream of commits."""
    out = out or run_dir(spark, "stream_snapshot_retention")
    return snapshot_retention_stream(spark, table_files(root, "table_snapshots"), out)


def stream_ingest_annotations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated, deduplicated ingestion of a stream of annotations files."""
    out = out or run_dir(spark, "stream_ingest_annotations")
    return ingest_annotations_stream(spark, table_files(root, "annotations"), read_table(spark, root, "assets"), out)
