"""Importance resampling against a plain count of every feature."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from cardpulse.llm import resampling

DOCS = "doc_id long, text string, weight string"


def made_up_texts(n, seed, words="ab cd ef é1 2 中 Gh"):
    rng = random.Random(seed)
    ends = [" ", ", ", "\n", "-", "\0"]
    return ["".join(rng.choice(words.split()) + rng.choice(ends) for _ in range(rng.randrange(60))) for _ in range(n)]


def buckets_of(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [crc32(f.encode()) % size for f in words + [" ".join(p) for p in zip(words, words[1:])]], len(words)


def expected_rows(docs, target, percent, min_words, seed, size):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(buckets_of(text, size)[0])
    for text in target:
        t.update(buckets_of(text, size)[0])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in s}
    rows = []
    for doc_id, text in docs:
        found, words = buckets_of(text, size)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words])
    fit = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(fit[:percent * len(fit) // 100], 1)}
    return {(*r[:4], rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("size, percent, min_words", [(10_000, 25, 20), (7, 60, 1)])
def test_draw_equals_brute_force(spark, size, percent, min_words):
    docs = list(enumerate([None, "", " \0 ", "One", *made_up_texts(300, 1)]))
    target = made_up_texts(20, 2, "ab é1 new") + [None, ""]
    given = spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS).repartition(5)
    found = resampling.resample(given, spark.createDataFrame([(t,) for t in target], "text string"), percent, min_words, buckets=size)
    assert {tuple(r) for r in found.collect()} == expected_rows(docs, target, percent, min_words, 7, size)


def test_odd_tables(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b"), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    nothing = docs.limit(0)
    assert resampling.resample(nothing, docs).count() == 0
    found = resampling.resample(docs, nothing, percent=100, min_words=0).collect()
    assert sorted(r.rank for r in found if r.n_features) == [1, 2, 3]
    assert [r.weight for r in found if not r.n_features] == [0]


def test_texts_like_the_target_are_drawn_more_often(spark):
    docs = [(i, t) for i, t in enumerate(made_up_texts(400, 3, "sun rain wind") + made_up_texts(400, 4, "tax law court"))]
    target = spark.createDataFrame([(t,) for t in made_up_texts(50, 5, "tax law court")], "text string")
    drawn = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank IS NOT NULL")
    assert drawn.where("doc_id >= 400").count() > 0.8 * drawn.count()
