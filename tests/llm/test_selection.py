"""Filter audit, resampling and quality scores against brute force and held-out labels.

All texts and labels are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.llm import filter_audit, quality, resampling

SYLLABLES = ["th", "er", "in", "on", "ing", "é", "ß"]


def made_up_text(r, words):
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(1)
    plain = [made_up_text(r, r.randint(5, 150)) for _ in range(40)]
    junk = [plain[3].upper(), plain[4] + " # | $", "of " * 80, plain[5] + " X" * 40]
    odd = [None, "", " \n\t", "a", "A\x0bB  c-d_e", "x" * 50_000, plain[0], plain[0], plain[7] + " "]
    return [(i, t, ["web", "book", None, ""][i % 4] if i > 20 else "web") for i, t in enumerate(plain + junk + odd)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    clashing = [(*row, "mine", -1) for row in texts]
    return spark.createDataFrame(clashing, "doc_id long, text string, source string, part string, score long").repartition(5)


def failed_filters(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": is_copy,
    }
    return {name for name, failed in checks.items() if failed}


def test_audit_equals_running_the_filters_in_every_order(spark, docs, texts):
    labels = [(i, i % 3 > 0, i % 5 == 0) for i in range(0, 50, 2)]
    table = spark.createDataFrame([(i, int(q), int(t)) for i, q, t in labels] + [(2, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    of = {i: (q, t) for i, q, t in labels}
    first, parts = {}, {}
    for i, text, source in texts:
        first.setdefault(text or "", i)
        parts.setdefault(source or "", []).append((failed_filters(text or "", first[text or ""] != i), *of.get(i, (False, False))))
    wanted = []
    for part, members in parts.items():
        rows, over_all = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                over_all[name] += len(gone)
                all_failing = sum(name in m[0] for m in members)
                only = sum(m[0] == {name} for m in members)
                rows.append((part, "".join(order), step, len(left), len(gone), all_failing - len(gone), only, sum(m[1] for m in gone), sum(m[2] for m in gone)))
        wanted += [(*row, over_all[row[1][row[2] - 1]]) for row in rows]
    assert sorted(map(tuple, filter_audit.audit_filters(docs, table).collect())) == sorted(wanted)
    assert filter_audit.audit_filters(docs.where("false"), table).count() == 0


@pytest.mark.parametrize("n", range(1, 7))
def test_swaps_lead_through_all_orders(n):
    order = list(range(n))
    seen = {tuple(order)}
    for place in filter_audit.adjacent_swaps(n):
        order[place], order[place + 1] = order[place + 1], order[place]
        assert tuple(order) not in seen
        seen.add(tuple(order))
    assert len(seen) == math.factorial(n)


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + ([f"{a} {b}" for a, b in zip(words, words[1:])] if longest == 2 else [])


@pytest.mark.parametrize("longest, most", [(1, 50_000), (2, 50_000), (2, 3)])
def test_draw_equals_brute_force_whatever_is_broadcast(spark, docs, texts, monkeypatch, longest, most):
    """With a vocabulary of three features nearly all are hashed where they occur."""
    frequent = resampling.frequent_features
    monkeypatch.setattr(resampling, "frequent_features", lambda *args: frequent(*args)[:most])
    monkeypatch.setattr(resampling, "_BLOCK", 64)
    target = [texts[3][1], texts[9][1], None]
    buckets = 97
    counts = [np.zeros(buckets, int), np.zeros(buckets, int)]
    for side, many in zip(counts, ([t for _, t, _ in texts], target)):
        for text in many:
            for feature in features(text, longest)[1]:
                side[zlib.crc32(feature.encode()) % buckets] += 1
    (s, t), (all_s, all_t) = counts, (int(side.sum()) + buckets for side in counts)
    gains = [math.floor(1000 * math.log((int(t[b]) + 1) * all_s / ((int(s[b]) + 1) * all_t))) for b in range(buckets)]
    rows = []
    for i, text, _ in texts:
        words, found = features(text, longest)
        weight = sum(gains[zlib.crc32(f.encode()) % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((row for row in rows if row[1] >= 20), key=lambda row: (-row[4], row[0]))
    rank = {row[0]: k for k, row in enumerate(able[: 30 * len(able) // 100], 1)}
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest, buckets=buckets)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == {i: (n, w, score, rank.get(i)) for i, _, n, w, score in rows}


def test_draw_from_nothing_and_towards_nothing(docs):
    assert resampling.resample(docs.where("false"), docs.select("text")).count() == 0
    assert resampling.resample(docs, docs.where("false").select("text")).count() == docs.count()


def test_quality_on_held_out_texts(spark):
    r = random.Random(2)
    spoil = [str.upper, lambda t: " ".join(w + "###" for w in t.split()), lambda t: " ".join(w for w in t.split() for _ in range(9))]
    rows = [(k, made_up_text(r, r.randint(30, 90)), 1) for k in range(120)]
    rows += [(200 + k, spoil[k % 3](made_up_text(r, r.randint(30, 90))), 0) for k in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    learned = table.where(F.col("doc_id") % 4 != 0)
    found = quality.score_quality(table.where(F.col("doc_id") % 4 == 0), learned, neighbours=8).collect()
    assert len(found) == 45 and all(x["predicted"] == x["label"] == (x["score"] >= 0.3) for x in found)
    odd = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (3, "é " * 40_000, 5.0)], "doc_id long, text string, score double")
    scores = {x["doc_id"]: x["score"] for x in quality.score_quality(odd, learned).collect()}
    assert scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    assert [x["score"] for x in quality.score_quality(odd, learned.where("false")).collect()] == [0.5] * 3
    assert quality.score_quality(odd.where("false"), learned).count() == 0


def test_vote_equals_comparing_one_by_one():
    r = np.random.default_rng(3)
    known, asked = (quality._unit(r.normal(size=(n, 5))) for n in (70, 30))
    labels = r.integers(0, 2, 70)
    wanted = []
    for row in asked:
        nearest = sorted(range(70), key=lambda k: -float(row @ known[k]))[:7]
        weights = [max(float(row @ known[k]), 0) ** 8 for k in nearest]
        wanted.append(sum(w * labels[k] for w, k in zip(weights, nearest)) / sum(weights))
    assert np.allclose(quality.vote(asked, known, labels, 7, block=8), wanted)
