"""Draw documents that resemble a target corpus.

Words are hashed into buckets.  A bucket's gain says how much more frequent it
is in the target than in the documents; a document's weight is the mean gain of
its words, and random noise on top turns the highest scores into a weighted
draw without replacement.

Most words of a corpus are few different ones.  Their CRC states, and the
buckets of frequent pairs, are broadcast as a table of fixed size; the CRC of
any other word is computed where it occurs.  Both give the same buckets, so the
totals are exact whatever the table holds, and no word ever crosses a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.texts import text_slices, without
from curata.operators.ids import number_rows
from curata.session import materialize, ship_package

#: A-Z in lower case; every other ASCII character but a-z and 0-9 becomes a space.
_SPELLING = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_BLOCK = 4 << 20


def word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """A text's words in order, some megabytes at a time."""
    spelled = (text or "").encode("utf-8", "surrogatepass").translate(_SPELLING)
    at = 0
    while at < len(spelled):
        end = spelled.find(b" ", at + _BLOCK)
        end = len(spelled) if end < 0 else end
        yield spelled[at:end].split()
        at = end


def _pairs(words: list[bytes]) -> Iterator[bytes]:
    return map(b" ".join, zip(words, words[1:]))


class _States(dict):
    """CRC states of frequent words; others are computed directly."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class _Buckets(dict):
    """Buckets of frequent pairs; others are computed directly."""

    def __init__(self, known: dict, buckets: int):
        super().__init__(known)
        self.buckets = buckets

    def __missing__(self, pair: bytes) -> int:
        return crc32(pair) % self.buckets


def frequent_features(docs: DataFrame, longest: int, text: str = "text", most: int = 50_000, tracked: int = 400_000) -> list[bytes]:
    """The ``most`` frequent words, and pairs if ``longest`` is 2, as far as tasks can tell.

    A task tracks about ``tracked`` of them and lets rare ones go.  What is missed
    costs time, not exactness.
    """

    def count(batches):
        seen = Counter()
        for batch in text_slices(batches, text):
            for value in batch.column(text).to_pylist():
                for words in word_blocks(value):
                    seen.update(words)
                    if longest > 1:
                        seen.update(_pairs(words))
            floor = 1
            while len(seen) > tracked:
                seen = Counter({feature: n for feature, n in seen.items() if n > floor})
                floor *= 2
        kept = [(feature, n) for feature, n in seen.most_common(most) if len(feature) <= 64]
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())], names=["feature", "n"])

    found = docs.select(text).mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    return [bytes(row["feature"]) for row in found.orderBy(F.desc("n"), "feature").limit(most).collect()]


def share_vocabulary(docs: DataFrame, longest: int, buckets: int, text: str = "text") -> Broadcast:
    """Broadcast the states of frequent words and the buckets of frequent pairs."""
    frequent = frequent_features(docs, longest, text)
    states = {feature: crc32(feature) for feature in frequent if b" " not in feature}
    pairs = {feature: crc32(feature) % buckets for feature in frequent if b" " in feature}
    return docs.sparkSession.sparkContext.broadcast((states, pairs))


def _bucketing(vocabulary: tuple[dict, dict], longest: int, buckets: int):
    """A function that gives, block by block, the buckets of a text's features."""
    state, bucket = _States(vocabulary[0]).__getitem__, _Buckets(vocabulary[1], buckets).__getitem__

    def of(text: str | None) -> Iterator[np.ndarray]:
        last = []
        for words in word_blocks(text):
            yield np.fromiter(map(state, words), np.int64, len(words)) % buckets
            if longest > 1:
                last += words
                yield np.fromiter(map(bucket, _pairs(last)), np.int64)
                last = last[-1:]

    return of


def count_buckets(docs: DataFrame, vocabulary: Broadcast, longest: int, buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        of = _bucketing(vocabulary.value, longest, buckets)
        totals = np.zeros(buckets, np.int64)
        for batch in text_slices(batches, text):
            found = [part for value in batch.column(text).to_pylist() for part in of(value)]
            if found:
                totals += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the target's share of each bucket to the source's, rounded down."""
    buckets, of_source, of_target = len(source), float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = (((t + 1.0) * of_source) / ((s + 1.0) * of_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.fromiter((math.floor(1000 * math.log(ratio)) for ratio in ratios), np.int64, buckets)


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean gain of its features, rounded down) to every row.

    Features are the words and, if ``longest`` is 2, the pairs of neighbours.
    """
    if longest not in (1, 2):
        raise ValueError("features have one or two words")
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = share_vocabulary(docs, longest, buckets, text)
    totals = [count_buckets(texts, vocabulary, longest, buckets, text) for texts in (docs, target)]
    gains = spark.sparkContext.broadcast(bucket_gains(*totals))
    rest, passed, schema = without(docs, "n_words long, n_features long, weight long", text, keep_text)

    def weigh(batches):
        of = _bucketing(vocabulary.value, longest, buckets)
        for batch in text_slices(batches, text):
            rows = []
            for value in batch.column(text).to_pylist():
                n_words = n = gain = 0
                for k, found in enumerate(of(value)):
                    n_words += 0 if k % longest else len(found)
                    n += len(found)
                    gain += int(gains.value[found].sum())
                rows.append((n_words, n, gain // n if n else 0))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), *(pa.array(c, pa.int64()) for c in zip(*rows))], names=schema.names)

    return rest.mapInArrow(weigh, schema)


def random_noise(seed: int, key: str = "doc_id") -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the row's key alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(4294967296.0))))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, longest: int = 1, buckets: int = 10_000, text: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, the likelier the more they resemble ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` (weight and noise) and ``rank`` (from 1, by
    falling score, then by id; NULL if not drawn) for every row.  A NULL or empty
    text has no features and weight 0.  A NULL id counts as the empty text for
    the noise and comes behind the others of its score; rows that share an id
    share the noise and each take a rank.  Other columns are not used.  Without
    documents there are no rows; an empty ``target`` makes frequent words lose.
    """
    weighed = weigh_documents(docs.select("doc_id", text), target, longest, buckets, text, keep_text=False)
    scored = materialize(weighed.withColumn("score", F.col("weight") + random_noise(seed)), "scores")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    ranked = number_rows(able, [F.desc("score"), F.asc_nulls_last("doc_id")], 1, "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("doc_id").cast("long"), "n_features", "weight", "score", "rank")
