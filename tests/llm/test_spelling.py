"""Spelling groups against a comparison of all words with all words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product
from zlib import crc32

import pytest

from cardpulse.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def expected_groups(counts, ratio=10):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("crowded", [100_000, 3])
def test_groups_equal_brute_force(spark, crowded, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 50)
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(350)}
    counts = {w: 10 ** rng.randrange(5) for w in words | {"x" * 5000, "x" * 4999 + "y"}}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, half string")
    assert {tuple(r) for r in spelling.spelling_groups(table, crowded=crowded).collect()} == expected_groups(counts)


def test_every_pair_of_short_words(spark):
    counts = {"".join(w): 1 for n in range(1, 5) for w in product("ab", repeat=n)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_groups(table).collect()} == expected_groups(counts)


def test_word_counts_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["Straße", "ÉCOLEX", "aaaaaaab", "garden", "gardens", "naïveté", "x1yyyyyyyyy", "Ωmega", "rainfall", "Rainfall"]
    texts = [None, ""] + [rng.choice(" .\n").join(rng.choice(words) for _ in range(40)) for _ in range(200)]
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            expected[run] += 1
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    found = {r.word: r.n for r in spelling.word_counts(docs, thin_every=31).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "gardens gardens"), (1, None), (1, "gardens"), (1, "gardens")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.word_counts(docs).collect()] == [("gardens", 4)]
    assert spelling.spelling_groups(spelling.word_counts(docs.limit(0))).count() == 0
