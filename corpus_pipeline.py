"""From raw documents to packed training sequences.

Text in no known language goes, then copies and near copies; what is left is
packed.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import exact_dedup, language_id, near_dedup, packing
from curata.session import materialize


def _order() -> Column:
    """Orders rows by id, a NULL id last; ``row_key`` tells rows of equal or no id apart."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key``, written once so that it never changes."""
    return materialize(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed")


def _keep(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` whose ``row_key`` is in ``kept``.  Their other columns stay as they are."""
    return rows.join(kept, "row_key", "left_semi").drop("row_key")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those that no language of the labelled ones explains."""
    labelled = docs.where("lang IS NOT NULL").select("text", "lang")
    found = language_id.identify_languages(docs.select(F.struct(*docs.columns).alias("doc"), "text"), labelled, keep_text=False)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("fit") > 0)).select("doc.*")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    rows = _keyed(docs)
    decisions = exact_dedup.group_equal_texts(rows.select(_order().alias("doc_id"), "text"))
    return _keep(rows, decisions.where("kept").select("doc_id.row_key"))


def drop_similar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    rows = _keyed(docs)
    groups = near_dedup.group_near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "doc_id"), "row_key")
    return _keep(rows, groups.groupBy("component_id").agg(F.min(_order()).alias("first")).select("first.row_key"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_equal_texts),
    ("near copies", drop_similar_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
