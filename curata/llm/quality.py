"""Text quality by a vote of the most similar labelled documents.

A text is a bag of terms: its words, short runs of letter cases and symbols,
and signs of repetition.  Latent semantic analysis of labelled documents
gives a small space in which texts of one kind lie close together.  The
labelled vectors are broadcast; every document is compared with all of them,
block by block, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.texts import WordCache, text_slices, without
from curata.session import materialize, ship_package

WORDS, SHAPES, TRAITS = 1500, 509, 16
TERMS = WORDS + SHAPES + TRAITS
#: A trait sums up a whole text, so it weighs as much as a term that occurs about fifty times.
TRAIT_WEIGHT = 4
#: Letters and digits by kind (lower case and all beyond ASCII: a), white space as a space.
_KINDS = bytes(
    32 if c in b" \t\n\v\f\r" else ord("a") if c > 127 or chr(c).islower() else ord("A") if chr(c).isupper() else ord("0") if chr(c).isdigit() else c
    for c in range(256)
)
_BLOCK = 1 << 20


def _hash_word(word: bytes) -> int:
    return crc32(word) % WORDS


def count_terms(text: str | None, of_word: WordCache) -> np.ndarray:
    """Weights of a text's terms, growing with the logarithm of their number.

    Traits mark the share of words that repeat the one before them, or any
    earlier one, in steps of two; the last one marks a text without words.
    """
    spelled = (text or "").encode("utf-8", "surrogatepass")
    found = np.zeros(TERMS)
    kinds = np.frombuffer(spelled.translate(_KINDS), np.uint8)
    for at in range(0, len(kinds) - 2, _BLOCK):
        part = kinds[at : at + _BLOCK + 2].astype(np.int32)
        runs = ((part[:-2] * 131 + part[1:-1]) * 131 + part[2:]) % SHAPES
        found[WORDS : WORDS + SHAPES] += np.bincount(runs, minlength=SHAPES)
    words = spelled.lower().split()
    found[:WORDS] = np.bincount(np.fromiter(map(of_word.__getitem__, words), np.int32, len(words)), minlength=WORDS)
    found = np.log1p(found)
    traits = found[WORDS + SHAPES :]
    if not words:
        traits[-1] = 1
        return found
    again = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    known = 1 - len(set(words)) / len(words)
    traits[:7] = again >= 0.5 ** np.arange(1, 8)
    traits[7:12] = known >= 1 - 0.5 ** np.arange(1, 6)
    traits *= TRAIT_WEIGHT
    return found


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


class LatentSpace:
    """Maps weighted terms to unit vectors of a few dimensions."""

    def __init__(self, terms: np.ndarray, dimensions: int):
        self.rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 0.1
        weighed = _unit(terms * self.rarity)
        values, axes = np.linalg.eigh(weighed.T @ weighed)
        self.axes = axes[:, np.argsort(-values)[:dimensions]]

    def place(self, terms: np.ndarray) -> np.ndarray:
        return _unit(terms * self.rarity @ self.axes).astype(np.float32)


def vote(asked: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int, power: int = 8, block: int = 256) -> np.ndarray:
    """Share of good labels among each row's nearest ``known`` rows, weighted by a power of the cosine.

    A row that is similar to none gets the share of good labels among all.
    """
    share = float(labels.mean()) if len(labels) else 0.5
    scores = np.full(len(asked), share)
    k = min(neighbours, len(known))
    for at in range(0, len(asked) if k else 0, block):
        cosines = asked[at : at + block] @ known.T
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(float) ** power
        total = weights.sum(axis=1)
        voted = (weights * labels[nearest]).sum(axis=1)
        scores[at : at + block] = np.where(total > 1e-9, voted / np.maximum(total, 1e-9), share)
    return np.clip(scores, 0, 1)


def draw_labels(labels: DataFrame, most: int = 10_000) -> DataFrame:
    """At most ``most`` rows of ``doc_id`` and ``label``, drawn by a hash of the id.

    Draw before texts are joined: so few rows can be sent to every task, and no text is shuffled.
    """
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)


def _sample(labelled: DataFrame, most: int, text: str) -> DataFrame:
    """At most ``most`` of the different rows, drawn by their hashes; whole texts move only for these."""
    hashed = labelled.withColumn("drawn", F.xxhash64(text, "label"))
    last = hashed.select("drawn").distinct().orderBy("drawn").limit(most).agg(F.max("drawn").alias("last")).first()["last"]
    return hashed.where(F.col("drawn") <= F.lit(last)).dropDuplicates(["drawn"]).select(text, "label")


def score_quality(
    docs: DataFrame,
    labelled: DataFrame,
    neighbours: int = 20,
    dimensions: int = 32,
    voters: int = 10_000,
    threshold: float = 0.3,
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from ``threshold`` on, else 0).

    ``labelled`` holds ``text`` and ``label`` (1 good, 0 bad; other rows teach
    nothing).  At most ``voters`` of its rows vote, and a fifth of them span
    the space, so what is broadcast has a fixed size however many there are.
    Rows equal in text and label have one vote.
    A NULL text is an empty one; texts without words resemble each other.
    Without labelled rows every score is 0.5.  Equal texts get equal
    scores; columns that bear one of the added names are replaced.  No rows
    give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def terms(batches):
        of_word = WordCache(_hash_word)
        for batch in text_slices(batches, text):
            found = [count_terms(value, of_word).astype(np.float32) for value in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float32()))], names=["label", "terms"])

    known = labelled.where("label IN (0, 1)").select(F.coalesce(text, F.lit("")).alias(text), F.col("label").cast("int"))
    known = materialize(_sample(known, voters, text).mapInArrow(terms, "label int, terms array<float>"), "terms")
    basis = known.limit(voters // 5).toArrow()
    if basis.num_rows:
        space = LatentSpace(np.stack(basis["terms"].to_numpy()).astype(float), dimensions)
    else:
        space = LatentSpace(np.zeros((1, TERMS)), dimensions)
    shared = spark.sparkContext.broadcast(space)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = shared.value.place(np.stack(batch.column("terms").to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(vectors), pa.list_(pa.float32()))], names=["label", "vector"])

    placed = known.mapInArrow(place, "label int, vector array<float>").toArrow()
    vectors = np.stack(placed["vector"].to_numpy()) if placed.num_rows else np.zeros((0, dimensions), np.float32)
    model = spark.sparkContext.broadcast((space, vectors, placed["label"].to_numpy()))
    rest, passed, schema = without(docs, "score double, predicted int", text, keep_text)

    def score(batches):
        of_word = WordCache(_hash_word)
        for batch in text_slices(batches, text, 2 << 20):
            space, vectors, labels = model.value
            found = np.stack([count_terms(value, of_word) for value in batch.column(text).to_pylist()])
            scores = vote(space.place(found), vectors, labels, neighbours)
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), pa.array(scores), predicted], names=schema.names)

    return rest.mapInArrow(score, schema)
