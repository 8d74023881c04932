"""Merging label classes that were registered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators.groups import linked_groups
from curata.session import materialize, run_dir
from curata.sources.tables import read_table, write_table


def normal_name(name: Column) -> Column:
    """A class name without outer white space, in lower case; accents stay."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def _replace(rows: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``rows`` with whole values of a column replaced as ``changes`` (``old``, ``new``) say.

    The changes are written first: their size is then known, and a small set is
    sent to the rows instead of shuffling them.  If rows are shuffled, those
    without a value are spread over all tasks.
    """
    changes = materialize(changes.select(F.col("old").alias("_old"), F.col("new").alias("_new"), F.lit(0).cast("long").alias("_none")), "changes")
    spread = F.when(F.col(column).isNull(), F.xxhash64(*rows.columns)).otherwise(F.lit(0))
    joined = rows.join(changes, (F.col(column) == F.col("_old")) & (spread == F.col("_none")), "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*rows.columns)


def replace_elements(rows: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``rows`` with elements of an array column replaced as ``changes`` (``old``, ``new``) say.

    Order, repeats and NULL elements stay.  Each different array is taken apart
    once, whatever the number of its rows, and only changed arrays are joined back.
    """
    kind = rows.schema[column].dataType
    arrays = rows.select(F.col(column).alias("_array")).where(F.col(column).isNotNull()).distinct()
    elements = arrays.select("_array", F.posexplode("_array").alias("_place", "old")).join(changes, "old", "left")
    # One array's elements come together again; an array is one value of a row.
    placed = F.sort_array(F.collect_list(F.struct("_place", F.coalesce("new", "old").alias("element"))))
    changed = elements.groupBy("_array").agg(F.count("new").alias("_n"), placed.alias("_placed")).where("_n > 0")
    return _replace(rows, column, changed.select(F.col("_array").alias("old"), F.col("_placed.element").cast(kind).alias("new")))


def replace_values(rows: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``rows`` with values of a column replaced as ``changes`` (``old``, ``new``) say."""
    return _replace(rows, column, changes)


def merge_duplicate_classes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge classes that carry one name under several ids, and relabel all annotations.

    Names are compared without case and outer white space; an id with several
    names links them all.  The lowest id of a group stays.  ``categories``
    without the other ids and ``annotations`` with both class columns relabelled
    are written as tables under ``out``; merging these again changes nothing.

    Returns one row per class id: category_id, kept_category_id and
    n_annotations, the annotations that held the id in either column before.
    """
    categories, annotations = read_table(spark, root, "categories"), read_table(spark, root, "annotations")
    out = out or run_dir(spark, "merge_duplicate_classes")
    groups = linked_groups(categories.select("category_id", normal_name(F.col("name")).alias("name")), "category_id", "name")
    changes = groups.where("kept < category_id").select(F.col("category_id").alias("old"), F.col("kept").alias("new"))

    relabelled = replace_elements(replace_values(annotations, "category_id", changes), "category_ids", changes)
    write_table(relabelled, out, "annotations")
    write_table(categories.join(changes, categories["category_id"] == changes["old"], "left_anti"), out, "categories")

    held = F.array_union(F.array("category_id"), F.coalesce("category_ids", F.array().cast("array<int>")))
    uses = annotations.select(F.explode(held).alias("category_id")).groupBy("category_id").agg(F.count("*").alias("n_annotations"))
    ids = categories.select("category_id").dropna().distinct()
    return ids.join(groups, "category_id", "left").join(uses, "category_id", "left").select(
        "category_id", F.coalesce("kept", "category_id").alias("kept_category_id"), F.coalesce("n_annotations", F.lit(0)).alias("n_annotations")
    )
