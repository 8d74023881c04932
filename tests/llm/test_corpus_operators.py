"""Corpus operators against brute force, the tokenizer libraries and exact round trips.

All texts are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curata.llm import bpe, chat_format, context_model, exact_dedup, language_id, near_dedup, neighbours, packing, token_counts, warc

SYLLABLES = {"en": ["th", "er", "in", "on", "ing"], "fr": ["eau", "ou", "ai", "é", "ment"]}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_text(r, lang, words):
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    rows = [(i, made_up_text(r, r.choice(["en", "fr"]), r.randint(1, 200))) for i in range(60)]
    copy = rows[5][1]
    odd = [None, "", "  ", "\n\n", "a \n b", "▁x  y ", "<|endoftext|> it's 12", "</s>[INST]", "x" * 5000, made_up_text(r, "en", 6000), copy, copy + "\n", copy.replace(" ", "  "), copy]
    return rows + [(60 + k, t) for k, t in enumerate(odd)] + [rows[5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    clashing = [(i, t, -1, "mine") for i, t in texts]
    return spark.createDataFrame(clashing, "doc_id long, text string, n_tokens long, kept string").repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_token_counts_equal_the_library(docs, no_docs, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    wanted = [(i, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 4096) for i, t in texts]
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert token_counts.count_tokens(no_docs, tokenizer("piece_bpe_32k.model")).count() == 0


def test_encoding_equals_the_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = bpe.round_trip_digests(docs, tokenizer("word_bpe_49k.json")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    wanted = []
    for i, t in texts:
        ids = library.encode(t or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        wanted.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_packing_fills_sequences_without_gaps(docs, no_docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), length=512).collect()
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts}
    assert sum(p["length"] for p in pieces) == sum(len(ids[i]) for i, _ in texts)
    sequences = {}
    for p in pieces:
        part = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert len(part) == p["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == p["ids_crc32"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack_documents(no_docs, tokenizer("word_bpe_49k.json")).count() == 0


def test_packing_merges_each_word_once():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    merged = []

    class Counting:
        """The library's tokenizer, noting which words it merges."""

        class model:
            @staticmethod
            def tokenize(word):
                merged.append(word)
                return library.model.tokenize(word)

        to_str = library.to_str

    def whole(text):
        return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    codec = packing._WordCodec(Counting, whole)
    # made up for the test: one word in several spellings, and characters that are not assigned
    for text in ("Wordlet wordlet, (wordlet) WORDLET's", "ΑΣ e\u0301t\u00e9 x\u0558y \U0003fb8f!", "<|endoftext|>wordlet\n'stop"):
        assert codec.encode(text) == whole(text)
    assert merged.count("wordlet") == 1


def test_equal_texts(docs, no_docs, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    wanted = []
    for bare, members in groups.items():
        keep = min(members)[1]
        wanted += [(i, keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for _, i in members]
    assert sorted(map(tuple, exact_dedup.group_equal_texts(docs).collect())) == sorted(wanted)
    assert exact_dedup.group_equal_texts(no_docs).count() == 0


def test_near_copies_are_linked(spark, no_docs):
    r = random.Random(4)
    base = [made_up_text(r, "en", 120).split() for _ in range(12)]
    rows = [(None, None), (900, ""), (901, "one"), (902, "one")]
    for k, words in enumerate(base):
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[r.randrange(len(words))] = "other"
            rows.append((10 * k + copy, " ".join(changed)))
    sets = {i: {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if (w := (t or "").split()) else set() for i, t in rows}
    component = {i: i for i in sets if i is not None}
    for _ in range(6):
        for a in component:
            for b in component:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), component.get(i)) for i, s in sets.items()}
    assert near_dedup.group_near_duplicates(no_docs).count() == 0


def test_look_alikes_of_a_large_group_are_not_compared_pair_by_pair(spark, monkeypatch):
    r = random.Random(6)
    base = made_up_text(r, "en", 120).split()
    rows = []
    for k in range(240):  # made-up copies of one text, about half of them just too different to be linked
        changed = list(base)
        for at in r.sample(range(120), k % 12):
            changed[at] = f"w{r.randrange(10**6)}"
        rows.append((k, " ".join(changed)))
    sets = [set(zip(w, w[1:])) for w in (t.split() for _, t in rows)]
    component = list(range(240))
    for _ in range(6):
        for a in range(240):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    confirm, confirmed = near_dedup.confirm_links, []
    monkeypatch.setattr(near_dedup, "confirm_links", lambda pairs, *more: confirmed.append(pairs.count()) or confirm(pairs, *more))
    found = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(component))
    assert 1 < len(set(component)) and sum(confirmed) < 10 * len(rows)


@pytest.mark.parametrize("rare", [1, 3, 16])
def test_common_shingles_of_sets(rare):
    r = random.Random(7)
    sets = [r.sample(range(40), r.randrange(1, 30)) for _ in range(25)]
    owners, shingles = np.array([(k, x) for k, s in enumerate(sets) for x in s]).T
    found = near_dedup.count_common(owners, shingles, len(sets), rare)
    assert all(found[a, b] == len(set(sets[a]) & set(sets[b])) for a in range(25) for b in range(25) if a != b)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_equal_texts, corpus_pipeline.drop_similar_texts])
def test_one_copy_stays_whatever_the_ids(spark, stage):
    r = random.Random(10)
    one, two, three = (made_up_text(r, "en", 200) for _ in range(3))
    near = stage is corpus_pipeline.drop_similar_texts
    copy = (lambda t: t + " other") if near else (lambda t: t + " ")
    rows = [(None, one), (None, copy(one)), (None, two), (4, copy(two)), (4, two), (5, three), (5, copy(one)), (3, copy(three)), (None, three)]
    found = stage(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    first = lambda t: t.split()[:200]
    assert sorted((x["doc_id"], first(x["text"])) for x in found) == sorted([(5, first(one)), (4, first(two)), (3, first(three))])


def test_languages_on_held_out_texts(spark):
    r = random.Random(5)
    learn = spark.createDataFrame([(made_up_text(r, lang, 80), lang) for lang in ("en", "fr") for _ in range(20)], "text string, lang string")
    asked = [(k, made_up_text(r, lang, 30), lang) for k, lang in enumerate(["en", "fr"] * 10)]
    asked += [(90, None, "und"), (91, "12 34 !", "und")]
    found = language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string, wanted string"), learn).collect()
    assert all(r["lang_pred"] == r["wanted"] and 0 <= r["score"] <= 1 for r in found)
    mixed = spark.createDataFrame([(made_up_text(r, "en", 60) + " " + made_up_text(r, "fr", 30),)], "text string")
    assert language_id.identify_languages(mixed, learn).first()["languages"] == ["en", "fr"]


def test_model_is_a_distribution_and_learns(spark, docs):
    scored = {r["doc_id"]: r for r in context_model.score_documents(docs, F.col("doc_id") % 5 != 1).collect()}
    assert scored[60]["n_tokens"] == 1 and all(r["score"] < 0 for r in scored.values())
    assert np.mean([scored[i]["bits_per_byte"] for i in range(1, 60, 5)]) < 4
    context = (ord("t") << 11) | (5 << 8)
    grams, logs = context_model.byte_logs(context | np.arange(1, 256), np.random.default_rng(7).uniform(0.01, 0.99, 255))
    assert sorted(grams) == [(ord("t") << 8) | c for c in range(256)] and abs((10**logs).sum() - 1) < 1e-9


def context_tree_scores(learned, asked):
    """log10 probabilities by a context tree that is kept whole in memory."""

    def steps(text):
        spelled = b" ".join((text or "").encode().lower().split()) + b"\n"
        for i, byte in enumerate(spelled):
            before = (b"\0" * 5 + spelled[:i])[-5:]
            for k in range(8):
                yield [(before[5 - d :], k, byte >> (8 - k)) for d in range(6)], (byte >> (7 - k)) & 1

    counts, below = {}, {}
    for text in learned:
        for path, bit in steps(text):
            for node in path:
                counts.setdefault(node, [0, 0])[bit] += 1
    own = {x: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for x, (a, b) in counts.items()}
    stop = {}
    for node in sorted(counts, key=lambda x: -len(x[0])):
        whole = own[node]
        stop[node] = 1.0
        if len(node[0]) < 5:
            whole = np.logaddexp(own[node], below[node]) - math.log(2)
            stop[node] = math.exp(own[node] - math.log(2) - whole)
        if node[0]:
            parent = (node[0][1:], *node[1:])
            below[parent] = below.get(parent, 0) + whole
    scores = []
    for text in asked:
        total = 0
        for path, bit in steps(text):
            mixed, left, last = 0, 1, 0.5
            for node in path:
                if node not in counts:
                    break
                last = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                mixed, left = mixed + left * stop[node] * last, left * (1 - stop[node])
            mixed += left * last
            total += math.log10(mixed if bit else 1 - mixed)
        scores.append(total)
    return scores


@pytest.mark.parametrize("shared", [0, 300, 10**6])
def test_scores_use_the_whole_tree_however_little_is_shared(spark, monkeypatch, shared):
    largest = context_model._largest
    monkeypatch.setattr(context_model, "_largest", lambda rows, most: largest(rows, min(most, shared)))
    r = random.Random(8)
    rows = [(i, made_up_text(r, r.choice(["en", "fr"]), r.randint(1, 40))) for i in range(30)] + [(30, None), (31, "zq " * 50)]
    found = context_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1).collect()
    wanted = context_tree_scores([t for i, t in rows if i % 5 != 1], [t for _, t in rows])
    assert np.allclose([x["score"] for x in sorted(found)], wanted, rtol=1e-6)
    spelled = [[*(t or "").lower().split(), "\n"] for _, t in rows]
    seen = Counter(w for (i, _), words in zip(rows, spelled) if i % 5 != 1 for w in words)
    base = [sum(math.log10((seen[w] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1))) for w in words) for words in spelled]
    assert np.allclose([x["base_score"] for x in sorted(found)], base)
    counts = [(len(words), sum(w in seen for w in words), seen.total()) for words in spelled]
    assert [(x["n_tokens"], x["n_known"], x["train_tokens"]) for x in sorted(found)] == counts


def test_neighbours_reach_the_promised_recall(spark):
    r = np.random.default_rng(6)
    points = r.normal(size=(1500, 12))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12)]
    found = neighbours.search_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 10, 500).collect()
    hits = 0
    for q in range(0, 1500, 100):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {x["vec_id"] for x in found if x["query_id"] == q})
    assert len(found) == 150 and hits >= 135


def test_long_vectors_do_not_hide_the_others(spark):
    r = np.random.default_rng(9)
    points = r.normal(size=(1500, 12))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[[7, 100]] *= [[1e6], [1e12]]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = neighbours.search_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 10).collect()
    hits = 0
    for q in range(0, 1500, 100):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {x["vec_id"] for x in found if x["query_id"] == q})
    assert len(found) == 150 and hits >= 135


def test_archives_give_back_every_page(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 100_000, "<p>é</p>"]
    pages = spark.createDataFrame([(k, f"http://a.example/{k}\r\n", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    keep = {h or "": k for k, h in enumerate(html)}
    wanted = []
    for k, h in enumerate(html):
        payload = (h or "").encode()
        other = keep[h or ""] if keep[h or ""] != k else None
        wanted.append((k, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if other is None else "revisit", other))
    assert sorted(map(tuple, warc.archive_pages(pages, F.lit(0)).collect())) == wanted
    assert warc.archive_pages(pages.where("false"), F.lit(0)).count() == 0


def test_runs_are_merged_in_order():
    r = random.Random(10)
    for n in range(8):
        runs = [sorted(r.choices(range(50), k=r.randint(0, 30))) for _ in range(n)]
        assert list(warc.merge_runs([iter(run) for run in runs], lambda x: x)) == sorted(x for run in runs for x in run)


def test_index_follows_url_and_time_over_many_tasks(spark, tmp_path):
    r = random.Random(11)
    rows = [(k, f"http://{r.choice('abc')}.example/{r.randint(0, 20)}", "x" * r.randint(0, 50), None, r.randint(0, 9)) for k in range(3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to long, captured_at long").repartition(7)
    index = warc.merge_index(warc.write_archives(pages, str(tmp_path)))
    found = [(x["url_key"], x["captured_at"], x["page_id"]) for x in index.collect()]
    assert found == sorted((f"example,{url[7]}){url[16:]}", at, k) for k, url, _, _, at in rows)
    read = warc.read_archives(index, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(read) >= 4 and sum(x["count"] for x in read) == 3000


def test_chat_examples_train_each_reply_once(spark):
    turns = [(1, 0, "user", "<|end|>"), (1, 1, "assistant", "a<|"), (1, 2, "user", None), (1, 3, "assistant", "<||b"), (1, 4, "user", "<|text|>")]
    examples = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert examples.count() == 3
    row = chat_format.summarize_examples(examples).first()
    lines = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    assert (row["n_turns"], row["turns_sha256"]) == (5, hashlib.sha256(lines.encode()).hexdigest())
    assert (row["loss_chars"], row["loss_sha256"]) == (7, hashlib.sha256(b"a<|<||b").hexdigest())
