"""Row-level table maintenance: ids, deduplication, pagination and relabeling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.operators.ids import max_id_frame, number_rows
from curata.operators.keys import dedup_by_key
from curata.operators.links import follow_links
from curata.session import run_dir
from curata.sources.tables import read_table, write_table

ANNOTATION_COLUMNS = ("annotation_id", "split_name", "asset_id", "annotation_type", "category_id", "category_ids")


def next_asset_id(spark: SparkSession, root: str) -> DataFrame:
    """The largest asset_id (new ids continue after it), -1 for no ids."""
    return max_id_frame(read_table(spark, root, "assets"), "asset_id")


def dedup_annotations_by_id(spark: SparkSession, root: str) -> DataFrame:
    """One whole annotation row (without geometry) per annotation_id value."""
    ann = read_table(spark, root, "annotations").select(*ANNOTATION_COLUMNS)
    return dedup_by_key(ann, ["annotation_id"])


def dedup_assets_by_uri(spark: SparkSession, root: str) -> DataFrame:
    """Per stored uri, the lowest asset_id is kept; every asset id maps to it."""
    pairs = (
        read_table(spark, root, "assets")
        .select("uri", "asset_id")
        .where(F.col("uri").isNotNull() & F.col("asset_id").isNotNull())
        .distinct()
    )
    kept = pairs.groupBy("uri").agg(F.min("asset_id").alias("kept_asset_id"))
    out = pairs.join(kept, "uri")
    return out.select("uri", "asset_id", "kept_asset_id", (F.col("asset_id") == F.col("kept_asset_id")).alias("is_kept"))


def paginate(df: DataFrame, page: int, page_size: int, order_by: list, number_col: str = "row_number") -> DataFrame:
    """Rows ``(page-1)*page_size + 1`` to ``page*page_size`` in ``order_by`` order.

    ``orderBy().offset().limit()`` plans as a per-task top-k followed by one
    merge, so only ``page*page_size`` rows per task are kept.  The page's
    rows get their 1-based place in the sorted table.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    if page_size < 1:
        raise ValueError("page_size must be positive")
    offset = (page - 1) * page_size
    rows = df.orderBy(*order_by).offset(offset).limit(page_size)
    place = F.row_number().over(Window.orderBy(*order_by)) + F.lit(offset)
    return rows.withColumn(number_col, place.cast("bigint"))


def paginate_assets(spark: SparkSession, root: str, page: int = 3, page_size: int = 50) -> DataFrame:
    """Page 3 (50 rows per page) of assets sorted by capture time, then asset_id."""
    assets = read_table(spark, root, "assets")
    return paginate(assets, page, page_size, [F.asc_nulls_first("timestamp"), F.asc_nulls_first("asset_id")])


def paginate_annotations(spark: SparkSession, root: str, page: int = 2, page_size: int = 500) -> DataFrame:
    """Page 2 (500 rows per page) of annotations sorted by annotation_id, then asset_id."""
    ann = read_table(spark, root, "annotations").select(*ANNOTATION_COLUMNS)
    return paginate(ann, page, page_size, [F.asc_nulls_first("annotation_id"), F.asc_nulls_first("asset_id")])


# --- ids ---------------------------------------------------------------------


def id_mapping(ids: DataFrame, column: str, start: int = 0) -> DataFrame:
    """``(old_<column>, new_<column>)``: distinct non-NULL ids renumbered
    densely from ``start`` in ascending order."""
    distinct = ids.select(F.col(column).alias("_old")).where(F.col("_old").isNotNull()).distinct()
    numbered = number_rows(distinct, [F.col("_old")], start, "_new")
    return numbered.select(F.col("_old").alias(f"old_{column}"), F.col("_new").alias(f"new_{column}"))


def remap_ids(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace matched ids in ``column``; unmatched and NULL ids stay."""
    joined = df.join(mapping, df[column] == mapping[f"old_{column}"], "left")
    new = F.coalesce(F.col(f"new_{column}"), df[column])
    return joined.select(*[new.alias(c) if c == column else df[c] for c in df.columns])


def compact_asset_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Renumber assets densely from 0 in the order of their ids, and carry the
    new ids into the annotations that refer to them.

    Writes the mapping ``(old_asset_id, new_asset_id)``, then ``assets`` and
    ``annotations`` with new ids, under ``out``; returns the mapping.
    """
    assets = read_table(spark, root, "assets")
    annotations = read_table(spark, root, "annotations")
    out = out or run_dir(spark, "compact_asset_ids")
    map_path = f"{out.rstrip('/')}/asset_id_map.parquet"
    id_mapping(assets, "asset_id").write.mode("overwrite").parquet(map_path)
    mapping = spark.read.parquet(map_path)
    write_table(remap_ids(assets, mapping, "asset_id"), out, "assets")
    write_table(remap_ids(annotations, mapping, "asset_id"), out, "annotations")
    return mapping


# --- class relabeling ----------------------------------------------------------


def _lookup(source: DataFrame, source_key: str, value_col: str) -> DataFrame:
    return (
        source.where(F.col(source_key).isNotNull())
        .groupBy(F.col(source_key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"), F.first(value_col).alias("_v"))
    )


def update_conflicts(target: DataFrame, source: DataFrame, target_key: str, source_key: str) -> DataFrame:
    """Target key values that match several source rows (an update would be ambiguous)."""
    counts = _lookup(source, source_key, source_key).where(F.col("_n") > 1)
    return target.select(target_key).join(counts, F.col(target_key) == F.col("_k"), "left_semi").distinct()


def update_from(
    target: DataFrame,
    source: DataFrame,
    target_key: str,
    source_key: str,
    set_col: str,
    value_col: str,
) -> DataFrame:
    """Where ``target[target_key] = source[source_key]``, set ``target[set_col]``
    to ``source[value_col]`` (a matched NULL overwrites).  Rows are never
    added, dropped or multiplied; NULL keys never match.  A target row
    matching several source rows fails the job when it is evaluated; check
    :func:`update_conflicts` first to fail before writing anything.
    """
    src = _lookup(source, source_key, value_col)
    joined = target.join(src, target[target_key] == F.col("_k"), "left")
    guard = F.when(
        F.col("_n") > 1, F.raise_error(F.concat(F.lit("several update rows match key "), F.col("_k").cast("string")))
    )
    value = F.when(F.col("_n").isNotNull(), F.coalesce(guard, F.col("_v"))).otherwise(target[set_col])
    return joined.select(*[value.cast(target.schema[c].dataType).alias(c) if c == set_col else target[c] for c in target.columns])


def apply_category_remap(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Relabel annotation classes from the remap table, in a single pass.

    Fails before writing when an annotation's category_id matches several
    remap rows.  Writes the corrected annotations, partitioned by
    annotation_type, to a new location and returns them without geometry.
    """
    annotations = read_table(spark, root, "annotations")
    remap = read_table(spark, root, "category_remap")
    if not update_conflicts(annotations, remap, "category_id", "old_category_id").isEmpty():
        raise ValueError("an annotation category_id matches several remap rows; nothing written")
    updated = update_from(annotations, remap, "category_id", "old_category_id", "category_id", "new_category_id")
    out = out or run_dir(spark, "apply_category_remap")
    write_table(updated, out, "annotations")
    return read_table(spark, out, "annotations").select(*ANNOTATION_COLUMNS)


def resolve_category_remap_chains(spark: SparkSession, root: str) -> DataFrame:
    """Resolve chains of class renames to their final class.

    Applying the result once equals applying the remap until nothing changes.
    Status is ``ok`` (final is the class reached), ``retired`` (the chain ends
    at a NULL new id), ``ambiguous`` (an id on the way has several remap rows)
    or ``cycle``.
    """
    remap = read_table(spark, root, "category_remap").distinct()
    per_old = (
        remap.where(F.col("old_category_id").isNotNull())
        .groupBy("old_category_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.first("new_category_id").alias("_new"))
    )
    olds = per_old.select(F.col("old_category_id").alias("_o"))
    nodes = per_old.join(olds, F.col("_new") == F.col("_o"), "left")
    ambiguous = F.col("_rows") > 1
    is_link = ~ambiguous & F.col("_new").isNotNull() & F.col("_o").isNotNull()
    resolved = follow_links(
        nodes.select(
            F.col("old_category_id").cast("bigint").alias("node"),
            F.when(is_link, F.col("_new")).cast("bigint").alias("next"),
            F.when(ambiguous, F.lit("ambiguous")).when(F.col("_new").isNull(), F.lit("retired")).otherwise(F.lit("ok")).alias("t_status"),
            F.when(~ambiguous, F.col("_new")).cast("bigint").alias("t_value"),
            F.when(~ambiguous, F.lit(1)).cast("bigint").alias("t_hops"),
        )
    )
    return resolved.select(
        F.col("node").cast("int").alias("old_category_id"),
        F.col("value").cast("int").alias("final_category_id"),
        F.col("hops").cast("int").alias("hops"),
        "status",
    )
