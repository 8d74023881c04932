"""Language identification of texts that may mix languages.

A document is a mixture: each word comes from one of its languages, with the
likelihood of the word's letter trigrams there.  Expectation-maximisation
finds the proportions, and the set of languages is the one with the best
likelihood after a penalty for each language in it.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.texts import id_remainder, text_slices, without
from curata.session import ship_package

UNKNOWN = "und"
BUCKETS = 1 << 16
#: The most that one word can say for a language against another (natural log); keeps single odd words from adding a language.
WORD_EVIDENCE = 5.0


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all words, where each word starts among them, and each text's first word.

    A word is a run of letters, padded by a blank at each end; the trigram at a
    letter is the letter and the two before it, and one more closes the word.
    """
    lengths = np.fromiter((len(t) + 2 for t in texts), np.int64, len(texts))
    codes = np.frombuffer(("  ".join(texts) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 0)
    one, two = np.roll(codes, 1), np.roll(codes, 2)
    two[one == 0] = 0
    used = letter | (one != 0)
    used[0] = letter[0]
    hashed = codes * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA6B) + two * np.uint32(0xC2B2AE35)
    hashed ^= hashed >> np.uint32(15)
    at = np.flatnonzero(used)
    first = letter[at] & (one[at] == 0)
    starts = np.flatnonzero(first)
    first_words = np.searchsorted(at[starts], np.cumsum(lengths) - lengths)
    return (hashed[at] % BUCKETS).astype(np.int64), starts, first_words


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order and the log-probabilities of their trigrams, from every labelled text.

    The model has one row of ``BUCKETS`` numbers per language, whatever the size of the corpus.
    """
    ship_package(labelled.sparkSession)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, text):
            of: dict[str, list[str]] = {}
            for name, value in zip(batch.column(lang).to_pylist(), batch.column(text).to_pylist()):
                if name is not None and value:
                    of.setdefault(name, []).append(value.lower())
            for name, values in of.items():
                sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                sums[name] += np.bincount(_trigrams(values)[0], minlength=BUCKETS)
        for name, n in sums.items():
            there = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(there), pa.string()), pa.array(there, pa.int64()), pa.array(n[there], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    rows = labelled.select(F.col(lang).alias(lang), text).mapInArrow(count, "lang string, bucket long, n long")
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["lang"].unique())
    counts = np.full((len(names), BUCKETS), 0.5)
    counts[[names.index(x) for x in table["lang"]], table["bucket"].to_numpy(np.int64)] += table["n"].to_numpy(np.float64)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(likelihood: np.ndarray, starts: np.ndarray, active: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each text's mixture of its active languages.

    likelihood: words by languages; starts: first word of each text; active: texts by languages.
    """
    sizes = np.diff(np.append(starts, len(likelihood)))
    weights = active / active.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        parts = likelihood * np.repeat(weights.astype(np.float32), sizes, axis=0)
        parts /= parts.sum(axis=1, keepdims=True)
        weights = np.add.reduceat(parts, starts, axis=0, dtype=np.float64) / sizes[:, None]
    parts = (likelihood * np.repeat(weights.astype(np.float32), sizes, axis=0)).sum(axis=1)
    return weights, np.add.reduceat(np.log(parts), starts, dtype=np.float64)


def infer_mixtures(texts: list[str], model: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of each text and how well they fit it.

    The fit is the mean log-likelihood of a trigram in its word's best language, above that of
    a random trigram.  A text without letters has zeros.
    """
    found, fit = np.zeros((len(texts), len(model))), np.zeros(len(texts))
    grams, starts, first_words = _trigrams([t.lower() for t in texts])
    n_words = np.diff(np.append(first_words, len(starts)))
    worded = np.flatnonzero(n_words)
    if not len(worded) or not len(model):
        return found, fit
    scores = np.stack([np.add.reduceat(row[grams], starts) for row in model], axis=1)
    best = scores.max(axis=1, keepdims=True)
    scores -= best
    likelihood = np.exp(np.maximum(scores, -WORD_EVIDENCE))
    begins, sizes = first_words[worded], n_words[worded]
    in_words = np.diff(np.append(starts, len(grams)))
    fit[worded] = np.add.reduceat(best[:, 0], begins, dtype=np.float64) / np.add.reduceat(in_words, begins) + np.log(BUCKETS)
    penalty = 1.0 + 0.5 * np.log(sizes)
    alone = np.add.reduceat(np.log(likelihood), begins, axis=0, dtype=np.float64)
    weights = np.eye(len(model))[alone.argmax(axis=1)]
    # No mixture has a log-likelihood over 0 here: a text whose best single language comes that close keeps it.
    left = np.flatnonzero(alone.max(axis=1) < -penalty)
    active = np.ones((len(left), len(model)))
    now = None
    while len(left):
        words = np.repeat(begins[left] - np.append(0, np.cumsum(sizes[left])[:-1]), sizes[left]) + np.arange(sizes[left].sum())
        there = np.append(0, np.cumsum(sizes[left])[:-1])
        new, reached = _mixture(likelihood[words], there, active, rounds)
        if now is None:  # all languages fit at least as well as any set: one language may already do
            better = alone[left].max(axis=1) < reached - penalty[left]
        else:  # a language less is better unless the fit suffers by more than the penalty
            better = reached >= now - penalty[left]
        weights[left[better]] = new[better]
        left, active, now = left[better], active[better], reached[better]
        many = active.sum(axis=1) > 1
        left, active, now = left[many], active[many], now[many]
        if len(left):
            active[np.arange(len(left)), np.where(active > 0, weights[left], 2).argmin(axis=1)] = 0
    found[worded] = weights
    return found, fit


def identify_languages(docs: DataFrame, labelled: DataFrame, text: str = "text", lang: str = "lang", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``languages`` and ``fit`` to every row.

    ``labelled`` has texts with their ``lang``; only they are learned from, and
    no column but ``text`` is used to predict.  ``lang_pred`` is the language
    with the largest proportion, ``score`` that proportion and ``languages``
    the languages found, largest first.  ``fit`` is 0 or less for text that no
    language explains better than chance.  A text that is NULL or has no letter
    gets ``und``, 0, an empty list and 0, as does every text if nothing was
    labelled.  Equal proportions go to the language first by name.
    """
    names, model = learn_languages(labelled, text, lang)
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest, passed, schema = without(docs, "lang_pred string, score double, languages array<string>, fit double", text, keep_text)

    def predict(batches):
        for batch in text_slices(batches, text, 2 << 20):
            mixed, fit = infer_mixtures([t or "" for t in batch.column(text).to_pylist()], shared.value)
            order = np.argsort(-mixed, axis=1, kind="stable")
            found = [[names[k] for k in ks if row[k] > 0.005] for row, ks in zip(mixed, order)]
            score = mixed.max(axis=1, initial=0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in passed), pa.array([x[0] if x else UNKNOWN for x in found], pa.string()), pa.array(np.minimum(score, 1.0)), pa.array(found, pa.list_(pa.string())), pa.array(fit)],
                names=schema.names,
            )

    return rest.mapInArrow(predict, schema)


def learned_from(doc_id: str = "doc_id") -> Column:
    """Whether a document may be learned from: three in four are, by id; the rest are held out."""
    return id_remainder(doc_id, 4) != 2
