"""Exact deduplication by merging runs of digests up a tree.

Every task's documents form a run: its distinct digests with the best row of
each.  Runs are merged a few at a time, round after round, until one run per
digest is left; each merge keeps the best row and the sum of the counts.  A
text that a third of all documents share is merged once per run and round,
never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.session import materialize

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def digest_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, the digest and length of its text without white space, its code points and its run."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.translate(whole, BLANKS, "")
    return docs.select(
        F.col("doc_id"),
        F.unhex(F.sha2(bare.cast("binary"), 256)).alias("digest"),
        F.octet_length(bare).alias("n_bytes"),
        F.length(whole).alias("n_chars"),
        F.spark_partition_id().alias("run"),
    )


def merge_runs(runs: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per text: its best row (most code points, then smallest id) and the size of its group.

    The byte length is part of the key, so equal digests also need equal lengths.
    """
    n_runs = (runs.agg(F.max("run")).first()[0] or 0) + 1
    best: Column = F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("best")
    level = runs.groupBy("digest", "n_bytes", F.floor(F.col("run") / fan_in).alias("run")).agg(best, F.count("*").alias("group_size"))
    n_runs = -(-n_runs // fan_in)
    while n_runs > 1:
        level = level.groupBy("digest", "n_bytes", F.floor(F.col("run") / fan_in).alias("run")).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
        n_runs = -(-n_runs // fan_in)
    return level.select("digest", "n_bytes", F.col("best.doc_id").alias("keep_id"), "group_size")


def group_equal_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when they are identical without white space; NULL counts
    as empty.  Of equal texts the row with the most code points stays, then
    that with the smallest ``doc_id`` (a NULL id comes last).  Returns one row
    per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Rows that repeat the id that stays are all marked kept;
    other columns are not used, and no rows give no rows.
    """
    runs = materialize(digest_runs(docs, text), "digests")
    joined = runs.join(merge_runs(runs), ["digest", "n_bytes"])
    return joined.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
