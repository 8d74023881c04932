"""The corpus jobs over the tables of a folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import (
    bpe,
    context_model,
    exact_dedup,
    filter_audit,
    language_id,
    near_dedup,
    neighbours,
    packing,
    quality,
    resampling,
    token_counts,
    warc,
)
from curata.llm.texts import id_remainder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds 4,096 tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _tokenizer("piece_bpe_32k.model", tokenizers), keep_text=False)


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    labelled = docs.where(language_id.learned_from() & F.col("lang").isNotNull()).select("text", "lang")
    held_out = (~language_id.learned_from()).alias("held_out")
    return language_id.identify_languages(docs.select("doc_id", held_out, "text"), labelled, keep_text=False)


def pack_document_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))


def group_equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one of equal text that stays."""
    return exact_dedup.group_equal_texts(_table(spark, root, "documents"))


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(docs, _tokenizer("word_bpe_49k.json", tokenizers))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share four fifths of their two-word shingles."""
    return near_dedup.group_near_duplicates(_table(spark, root, "documents"), size=2)


def score_document_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them; the rest are held out."""
    held_out = id_remainder("doc_id", 5) == 1
    scored = context_model.score_documents(_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), *scored.columns[2:])


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.search_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def archive_web_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a web archive and read back.

    The table has no capture times; ids grow with time, so they stand in, a second each.
    """
    return warc.archive_pages(_table(spark, root, "pages"), F.lit(1_704_067_200) + F.coalesce("page_id", F.lit(0)) % 1_000_000_000)


def audit_document_filters(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes at every place of every order, per source."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))


def draw_benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn the likelier the more their words resemble the benchmark's."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones; the rest are held out."""
    docs = _table(spark, root, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).where(F.col("label").isNotNull() & ~held_out)
    labelled = docs.select("doc_id", "text").join(F.broadcast(quality.draw_labels(labels)), "doc_id").select("text", "label")
    return quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), labelled, keep_text=False)
