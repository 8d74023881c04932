"""A language model by context-tree weighting.

Every byte of a text is eight binary decisions, whose contexts are the last
bytes before it, none to ``DEPTH`` of them.  In each context a
Krichevsky-Trofimov estimate predicts the bit; the weighted tree mixes the
estimates of all depths by how well they served the whole training text.  The
code lengths of all bytes, the end's included, give the text's probability.

A byte's code length depends on it and its ``DEPTH`` predecessors alone, so it
is worked out once for each distinct run of bytes in all texts.  Every task gets
the most frequent runs; texts are joined with the others that they hold.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.texts import text_slices
from curata.session import materialize, ship_package

DEPTH = 5
#: The token that ends a text; no word contains it.
END = b"\n"
#: Bounds of the two broadcast tables: frequent runs of bytes (16 bytes each) and frequent words.
MAX_GRAMS, MAX_WORDS = 4_000_000, 200_000

# A tree node in 51 bits: bits of the byte so far (8), number of context bytes (3), context bytes, latest lowest (40).
_LEVEL, _BYTES = 8, 11


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, then its end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _gathered(batches, rows: int = 200_000):
    """Join small batches, so that equal nodes meet."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def count_words(docs: DataFrame, trained: str, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its count in the rows where ``trained`` holds (0 for words of other rows alone)."""

    def run(batches):
        seen: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in text_slices(batches, text):
            for value, learn in zip(batch.column(text).to_pylist(), batch.column(trained).to_pylist()):
                if learn:
                    seen.update(tokens(value))
                else:
                    seen.update(dict.fromkeys(tokens(value), 0))
            if len(seen) > 300_000:
                yield rows()
                seen.clear()
        yield rows()

    return docs.select(text, trained).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct bytes with their contexts, which of them each byte is, and where each text begins.

    Texts are given by their tokens: words with a space between them, and an end.  Bytes before a text count as 0.
    """
    spelled = [b" ".join(t[:-1]) + END for t in texts]
    sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
    starts = np.cumsum(sizes) - sizes
    codes = np.frombuffer(b"\0" * DEPTH + b"".join(spelled), np.uint8).astype(np.int64)
    gram = codes[DEPTH:].copy()
    for k in range(DEPTH):
        gram |= codes[DEPTH - 1 - k : len(codes) - 1 - k] << (8 * (k + 1))
    for k in range(DEPTH):  # a text's byte k has k bytes before it; the others are of the text before
        gram[starts[sizes > k] + k] &= (1 << (8 * (k + 1))) - 1
    at, distinct = pd.factorize(gram)
    return distinct, at, starts


def _contexts(grams: np.ndarray) -> list[np.ndarray]:
    """The grams' nodes for each number of context bytes, without bits."""
    return [(level << _LEVEL) | (((grams >> 8) & ((1 << (8 * level)) - 1)) << _BYTES) for level in range(DEPTH + 1)]


def count_grams(docs: DataFrame, trained: str, text: str = "text") -> DataFrame:
    """``gram``, ``n``, its count in all texts, and ``learned``, that in the rows where ``trained`` holds."""

    def run(batches):
        for batch in text_slices(batches, text, 4 << 20):
            distinct, at, starts = _grams([tokens(t) for t in batch.column(text).to_pylist()])
            learn = np.repeat(batch.column(trained).to_numpy(zero_copy_only=False), np.diff(np.append(starts, len(at))))
            counts = [np.bincount(x, minlength=len(distinct)) for x in (at, at[learn])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (distinct, *counts)], names=["gram", "n", "learned"])

    counted = docs.select(text, trained).mapInArrow(run, "gram long, n long, learned long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def count_nodes(grams: DataFrame) -> DataFrame:
    """``node``, ``zeros`` and ``ones``: how often each bit followed in each context where it was learned (0 for contexts of other texts alone)."""

    def nodes(batches):
        for table in _gathered(batches):
            gram, n = table["gram"].to_numpy(), table["learned"].to_numpy()
            for context in _contexts(gram):
                keys = np.concatenate([context | (1 << k) | ((gram & 255) >> (8 - k)) for k in range(8)])
                ones = np.concatenate([n * ((gram >> (7 - k)) & 1) for k in range(8)])
                at, distinct = pd.factorize(keys)
                sums = [np.bincount(at, x).astype(np.int64) for x in (np.tile(n, 8) - ones, ones)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (distinct, *sums)], names=["node", "zeros", "ones"])

    counted = grams.select("gram", "learned").mapInArrow(nodes, "node long, zeros long, ones long")
    return counted.groupBy("node").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function by Stirling's series, shifted to where it is exact enough."""
    shifted, product = x + 6, x
    for k in range(1, 6):
        product = product * (x + k)
    series = 1 / (12 * shifted) - 1 / (360 * F.pow(shifted, F.lit(3)))
    return (shifted - 0.5) * F.ln(shifted) - shifted + 0.9189385332046727 + series - F.ln(product)


def _parent(level: int) -> Column:
    """The node with one context byte less than a ``node`` of this level."""
    return F.col("node").bitwiseAND(F.lit((1 << (_BYTES + 8 * (level - 1))) - 1)) - (1 << _LEVEL)


def weigh_tree(nodes: DataFrame) -> DataFrame:
    """``node`` and ``one``, the model's probability of a one there, for all nodes of ``DEPTH`` context bytes.

    Works from the deepest contexts up: a node's probability of its bits is
    the mean of its own estimate's and the product of its children's.  Then
    down again: the estimates along a node's path are mixed by these weights, and
    the last context that was learned takes what is left.
    """
    zeros, ones = F.col("zeros"), F.col("ones")
    learned = zeros + ones > 0
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - 1.1447298858494002
    nodes = materialize(nodes.withColumn("own", F.when(learned, own).otherwise(0.0)), "nodes")
    levels, deeper = [], None
    for level in range(DEPTH, -1, -1):
        here = nodes.where(F.shiftright("node", _LEVEL).bitwiseAND(F.lit(7)) == level)
        if deeper is None:
            weighed = here.withColumn("all", F.col("own")).withColumn("stop", F.lit(1.0))
        else:
            children = deeper.groupBy(_parent(level + 1).alias("node")).agg(F.sum("all").alias("below"))
            gain = F.col("below") - F.col("own")
            # ln((e^own + e^below) / 2), without overflow.
            both = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(gain))) - 0.6931471805599453
            stop = F.when(gain > 700, 0.0).otherwise(1 / (1 + F.exp(gain)))
            weighed = here.join(children, "node").withColumn("all", both).withColumn("stop", stop).drop("below")
        deeper = materialize(weighed, "level")
        levels.insert(0, deeper)

    estimate = (ones + 0.5) / (zeros + ones + 1)
    path = levels[0].select("*", F.lit(0.0).alias("mixed"), F.lit(1.0).alias("left"), F.lit(0.5).alias("last"))
    for level in range(DEPTH + 1):
        if level:
            path = levels[level].withColumn("parent", _parent(level)).join(path.withColumnRenamed("node", "parent"), "parent")
        path = path.select(
            "node",
            F.when(learned, F.col("mixed") + F.col("left") * F.col("stop") * estimate).otherwise(F.col("mixed")).alias("mixed"),
            F.when(learned, F.col("left") * (1 - F.col("stop"))).otherwise(F.col("left")).alias("left"),
            F.when(learned, estimate).otherwise(F.col("last")).alias("last"),
        )
    return path.select("node", (F.col("mixed") + F.col("left") * F.col("last")).alias("one"))


def byte_logs(nodes: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grams and their log10 probabilities from all nodes of some contexts and the probabilities of a one there."""
    order = np.argsort(nodes)
    nodes, one = nodes[order], one[order]
    last = nodes[(nodes & 128) > 0]  # seven bits of the byte are known
    grams = np.concatenate([((last >> _BYTES) << 8) | ((last << 1) & 255) | bit for bit in (0, 1)])
    context, logs = np.tile(last >> _LEVEL << _LEVEL, 2), np.zeros(len(grams))
    for k in range(8):
        chance = one[np.searchsorted(nodes, context | (1 << k) | ((grams & 255) >> (8 - k)))]
        logs += np.log10(np.where((grams >> (7 - k)) & 1, chance, 1 - chance))
    return grams, logs


def score_grams(grams: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``log``, the log10 probability of its byte after the others, for all of ``grams``."""

    def run(batches):
        for batch in batches:
            bits = batch.column("bits").flatten()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in byte_logs(*(bits.field(k).to_numpy() for k in (0, 1)))], names=["gram", "log"])

    # A context has at most 255 nodes.
    contexts = weigh_tree(count_nodes(grams)).groupBy(F.shiftright("node", _LEVEL)).agg(F.collect_list(F.struct("node", "one")).alias("bits"))
    return grams.select("gram", "n").join(contexts.select("bits").mapInArrow(run, "gram long, log double"), "gram")


def _largest(rows: DataFrame, most: int) -> DataFrame:
    """Rows with the largest ``n``: all those above the count at which they are at most ``most``."""
    steps = rows.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("rows")).orderBy(F.desc("step")).collect()
    kept, least = 0, None
    for row in steps:
        kept += row["rows"]
        if kept > most:
            break
        least = row["step"]
    return rows.where(F.floor(F.log2("n") * 16) >= least) if least is not None else rows.limit(0)


def look_up_grams(texts: list[list[bytes]], known: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Of each text, given by its tokens: the sum of the ``logs`` of its grams that are ``known`` (sorted), its length in bytes and its other grams."""
    distinct, at, starts = _grams(texts)
    where = np.searchsorted(known, distinct)
    there = np.append(known, -1)[where] == distinct
    found = np.where(there, np.append(logs, 0.0)[where], 0.0)
    ends = np.append(starts, len(at))
    others = np.flatnonzero(~there[at])
    rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(others, ends), pa.int32()), pa.array(distinct[at[others]]))
    return np.add.reduceat(found[at], starts), np.diff(ends), rest


def score_documents(docs: DataFrame, trained: Column, text: str = "text") -> DataFrame:
    """Score every document by a model of those where ``trained`` holds.

    Returns one row per input row: ``doc_id``, ``trained``, ``n_tokens`` (its
    words and its end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed token counts), ``score``
    (log10 probability by the context tree) and ``bits_per_byte``.  A NULL text
    counts as empty: an end alone.  If nothing is trained on, bits are even.  Repeated rows are scored
    each; other columns are not used; no rows give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(trained, F.lit(False)).alias("trained"), F.col(text).alias("text"))
    words = materialize(count_words(docs, "trained"), "words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    grams = materialize(score_grams(materialize(count_grams(docs, "trained"), "grams")), "logs")
    frequent = _largest(grams, MAX_GRAMS).toArrow().sort_by("gram")
    model = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("gram", "log")))

    base = F.log10((F.col("n") + 0.5) / (total["n"] + 0.5 * (total["v"] + 1)))
    words = words.withColumn("base", base)
    common = _largest(words.where("n > 0"), MAX_WORDS).toArrow()
    shared = spark.sparkContext.broadcast((common["word"].to_pylist(), common["base"].to_numpy()))

    def look_up(batches):
        names, bases = shared.value
        known, logs = model.value
        of = dict(zip(names, range(len(names))))
        bases = np.append(bases, 0.0)
        row_id = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, "text", 4 << 20):
            texts = [tokens(value) for value in batch.column("text").to_pylist()]
            scores, sizes, others = look_up_grams(texts, known, logs)
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            ends = np.cumsum(lengths)
            words = list(chain.from_iterable(texts))
            at = np.fromiter(map(of.get, words, repeat(-1)), np.int64, len(words))
            missing = np.flatnonzero(at < 0)
            cuts = np.searchsorted(missing, np.append(0, ends)).tolist()
            missing = missing.tolist()
            rare = [Counter(words[k] for k in missing[start:end]) for start, end in zip(cuts, cuts[1:])]
            starts = ends - lengths  # a text has at least its end
            counted = [
                pa.array(np.arange(row_id, row_id + len(texts))),
                pa.array(lengths),
                pa.array(lengths - np.diff(cuts)),
                pa.array(np.add.reduceat(bases[at], starts)),
                pa.array([list(r) for r in rare], pa.list_(pa.binary())),
                pa.array([list(r.values()) for r in rare], pa.list_(pa.int64())),
            ]
            row_id += len(texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("trained"), *counted, pa.array(scores), pa.array(sizes), others], names=names_out)

    schema = "doc_id long, trained boolean, row long, n_tokens long, n_known long, base_score double, rare array<binary>, times array<long>, score double, n_bytes long, grams array<long>"
    names_out = [part.split()[0] for part in schema.split(", ")]
    scored = materialize(docs.mapInArrow(look_up, schema), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    rest = rare.join(words, "word").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"), F.sum(F.col("base") * F.col("times")).alias("base")
    )
    unusual = scored.select("row", F.explode("grams").alias("gram")).join(grams, "gram").groupBy("row").agg(F.sum("log").alias("log"))
    score = F.col("score") + F.coalesce("log", F.lit(0.0))
    return scored.drop("rare", "times", "grams").join(rest, "row", "left").join(unusual, "row", "left").select(
        "doc_id",
        "trained",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        score.alias("score"),
        (-score * np.log2(10).item() / F.col("n_bytes")).alias("bits_per_byte"),
    )
