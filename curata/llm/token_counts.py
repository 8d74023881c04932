"""Token counts of whole texts by a sentencepiece BPE model.

No piece of such a model joins a character to a following space, so a text's
count is the sum over its pre-tokens (a run of spaces with the word behind
it).  Lengths come from two tiers: a broadcast table of the corpus's frequent
pre-tokens, then a cache in each Python worker that encodes what the table
lacks.  Pre-tokens never cross a shuffle; only the short lists of locally
frequent ones are summed.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.texts import WordCache, share_file, text_slices, without
from curata.session import ship_package

SPACE = "▁"
_RUNS = re.compile(r" +[^ ]+| +")


def pre_tokens(text: str) -> list[str]:
    """Pre-tokens of a text without their first space; a line break starts a new one.

    Such a pre-token is marked, as it has no space before it, unlike the others.
    """
    if SPACE in text:
        text = text.replace(SPACE, " ")
    if "  " in text or " \n" in text or text[:1] in " \n" or text[-1:] == " ":
        return [run[1:] for run in _RUNS.findall(" " + text)]
    return text.replace("\n", f" {SPACE}\n").split(" ")


@lru_cache(maxsize=2)
def _lengths(model: bytes) -> WordCache:
    """The worker's cache of pre-token lengths."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)

    def length(word: str) -> int:
        if word[:1] == SPACE:  # the encoder puts a space before it, which the text lacks
            return len(processor.encode(word[1:])) - 1
        return len(processor.encode(word)) if word else 1  # a lone space

    if len(processor.encode("a\n\n")) != 3 or any(
        SPACE in piece.lstrip(SPACE) for piece in map(processor.id_to_piece, range(processor.vocab_size()))
    ):
        raise ValueError("pieces of this model reach across spaces or line breaks; its counts are not sums over words")
    return WordCache(length)


class _TwoTiers(dict):
    """The broadcast table; what it lacks is looked up in the worker's cache."""

    def __init__(self, table: dict, cache: WordCache):
        super().__init__(table)
        self.cache = cache

    def __missing__(self, word):
        return self.cache[word]


def frequent_pre_tokens(docs: DataFrame, text: str = "text", share: int = 20_000, tracked: int = 400_000) -> list[str]:
    """Pre-tokens that make up at least one in ``share`` of all, most frequent first.

    A pre-token that frequent overall is that frequent in some partition, so
    each task reports only its own frequent ones.  A task tracks at most about
    ``tracked`` words, dropping rare ones as it goes.
    """

    def count(batches):
        seen, total, floor = Counter(), 0, 0
        for batch in text_slices(batches, text):
            for value in batch.column(text).to_pylist():
                if value:
                    words = pre_tokens(value)
                    total += len(words)
                    seen.update(words)
            while len(seen) > tracked:
                floor += 1
                seen = Counter({word: n for word, n in seen.items() if n > floor})
        kept = [(word, n) for word, n in seen.items() if (n + floor) * share >= total and len(word) <= 64]
        yield pa.RecordBatch.from_pydict(
            {"word": [word for word, _ in kept], "n": [n for _, n in kept]},
            schema=pa.schema([("word", pa.string()), ("n", pa.int64())]),
        )

    rows = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in rows.orderBy(F.desc("n"), "word").limit(share).collect()]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Counts are those of ``encode`` without begin and end tokens.  A NULL or
    empty text has 0 bytes and 0 tokens.  Repeated rows are counted each;
    columns that bear one of the added names are replaced.  No rows give no
    rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = share_file(spark, model_path)
    lengths = _lengths(model.value)
    table = spark.sparkContext.broadcast({word: lengths[word] for word in frequent_pre_tokens(docs, text)})
    rest, passed, schema = without(docs, "n_bytes long, n_tokens long, over_limit boolean", text, keep_text)

    def count(batches):
        tiers = _TwoTiers(table.value, _lengths(model.value))
        of = tiers.__getitem__
        for batch in text_slices(batches, text):
            values = batch.column(text)
            tokens = [sum(map(of, pre_tokens(value))) if value else 0 for value in values.to_pylist()]
            n_bytes = pc.cast(pc.fill_null(pc.binary_length(values), 0), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in passed), n_bytes, pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=schema.names,
            )

    return rest.mapInArrow(count, schema)
