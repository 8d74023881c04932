"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For each prefix of a word exactly one token can end its encoding.  An
automaton over the vocabulary names the tokens that end at each character; the
right one is that which fits the last token of the prefix before it, i.e. no
merge across their border would have come first.  Following the stored tokens
back from the end of the word gives its exact ids, in time linear in its
length.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from curata.llm.texts import WordCache, share_file, text_slices, without
from curata.session import ship_package

#: Stands for the end of a word; byte-level symbols never include it.
WORD_END = "\n"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PrefixEncoder:
    """Encodes words by a merge list whose words end in a suffix.

    ``vocab`` maps tokens to ids; ``merges`` are pairs of tokens in rank order.
    """

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        def written(token: str) -> str:
            return token.removesuffix(suffix) + WORD_END if token.endswith(suffix) and token != suffix else token

        ids = {written(token): i for token, i in vocab.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # id: rank of the merge that makes it, and its two halves
        for rank, pair in enumerate(merges):
            left, right = (written(x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = ids[left + right]
            a, b = ids[left], ids[right]
            if whole in self.parts or any(x not in self.parts and len(t.removesuffix(WORD_END)) > 1 for x, t in ((a, left), (b, right))):
                raise ValueError("merges must build each token once, from tokens that earlier merges made")
            self.ranks[a, b] = rank
            self.parts[whole] = (rank, a, b)
        self.fits = WordCache(lambda pair: pair not in self.ranks and self._undisturbed(*pair))
        self.automaton = ahocorasick.Automaton()
        reachable: set[int] = set()
        for token, i in ids.items():
            if len(token.removesuffix(WORD_END)) == 1:
                reachable.add(i)
        for i, (_, a, b) in self.parts.items():
            if a in reachable and b in reachable and self._undisturbed(a, b):
                reachable.add(i)
        for token, i in ids.items():
            if i in reachable:
                self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()

    def _undisturbed(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` form side by side, without an earlier merge across their border.

        Takes back their merges, latest first.  Of equal merges the left one came first.
        """
        parts, ranks = self.parts, self.ranks
        while True:
            of_a, of_b = parts.get(a), parts.get(b)
            if of_a is None and of_b is None:
                return True
            if of_a is None or (of_b is not None and of_b[0] >= of_a[0]):
                b = of_b[1]
                across = ranks.get((a, b))
                if across is not None and across <= of_b[0]:
                    return False
            else:
                a = of_a[2]
                across = ranks.get((a, b))
                if across is not None and across < of_a[0]:
                    return False

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given in byte-level symbols."""
        word += WORD_END
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)  # of each prefix: its last token's length and id
        fits = self.fits
        for end, (length, token) in self.automaton.iter(word):
            before = end + 1 - length
            if last[end + 1] is None and (not before or (last[before] is not None and fits[last[before][1], token])):
                last[end + 1] = (length, token)
        ids, at = [], len(word)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]


class TextCodec:
    """Encodes and decodes whole texts as the tokenizer described by a ``tokenizers`` JSON file.

    The file's steps must be those of a lower-casing word tokenizer: NFC, white
    space made equal, lower case, a split by pattern, byte-level symbols and BPE
    with a word-end suffix, without a decoder.

    ``encode_word`` gives the ids of one word in byte-level symbols; the default
    is a :class:`PrefixEncoder` of the file's merges.
    """

    def __init__(self, description: str, encode_word: Callable[[str], list[int]] | None = None):
        spec = json.loads(description)
        model, steps = spec["model"], spec["normalizer"]["normalizers"]
        split, bytes_ = spec["pre_tokenizer"]["pretokenizers"]
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or not split["invert"] or bytes_["add_prefix_space"] or spec["decoder"]:
            raise ValueError("not a lower-casing word tokenizer")
        self.names = {i: token for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names.update({i: token for token, i in self.special.items()})
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else re.compile("(?!)")
        self.words = regex.compile(split["pattern"]["Regex"])
        encode_word = encode_word or PrefixEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"]).encode
        symbols = {b: s for b, s in enumerate(byte_symbols())}

        def of_word(word: str) -> bytes:
            # printable ASCII characters are their own symbols
            return array("I", encode_word(word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(symbols))).tobytes()

        self.of_word = WordCache(of_word, 200_000)
        self.of_chunk = WordCache(self.encode_chunk, 200_000)

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of text without blanks."""
        ids = []
        for part in self.at_special.split(chunk):
            if part in self.special:
                ids.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                # Each capital sigma becomes the same letter, wherever it stands.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                ids.extend(map(self.of_word.__getitem__, self.words.findall(lower)))
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.of_chunk.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes) -> str:
        """Tokens of the ids, joined by blanks."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(description: bytes) -> TextCodec:
    return TextCodec(description.decode())


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``ids``, the token ids of each whole text (a NULL text has none)."""
    return _map_codec(docs, tokenizer_path, "ids array<int>", lambda codec, ids: [np.frombuffer(ids, "<i4")], text, keep_text)


def round_trip_digests(docs: DataFrame, tokenizer_path: str, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Encode every whole text, decode its ids, and add digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit integers)
    and ``decoded_sha256`` (decoded text in UTF-8).  A NULL text counts as
    empty and has no tokens; repeated rows are encoded each; columns that bear
    an added name are replaced.
    """

    def digests(codec: TextCodec, ids: bytes) -> list:
        return [len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()]

    return _map_codec(docs, tokenizer_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests, text, keep_text)


def _map_codec(docs: DataFrame, tokenizer_path: str, added: str, values, text: str, keep_text: bool) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    description = share_file(spark, tokenizer_path)
    rest, passed, schema = without(docs, added, text, keep_text)
    kinds = {"array<int>": pa.list_(pa.int32()), "bigint": pa.int64(), "string": pa.string()}
    new = [kinds[f.dataType.simpleString()] for f in schema[len(passed) :]]

    def run(batches):
        codec = _codec(description.value)
        for batch in text_slices(batches, text):
            rows = [values(codec, codec.encode(t) if t else b"") for t in batch.column(text).to_pylist()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), new)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), *columns], names=schema.names)

    return rest.mapInArrow(run, schema)
