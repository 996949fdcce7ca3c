"""Byte-pair coding against the tiktoken library, and there and back."""

from __future__ import annotations

import base64
import random

import pyarrow as pa
import pytest
import tiktoken

from cardpulse.llm import bpe
from cardpulse.llm.tokens import SPLIT_PATTERN, vocabulary_path


@pytest.fixture(scope="module")
def coder():
    return bpe.byte_pairs(vocabulary_path())


@pytest.fixture(scope="module")
def library():
    with open(vocabulary_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(n=2500, seed=4):
    """Random strings of letters, signs and spaces that words and contractions are made of."""
    rng = random.Random(seed)
    pieces = [*"abEé²  \n\t'sSt.,!_ 中😀\0", "'re", " the", "ing", "<|endoftext|>", "12", " ", " "]
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_ids_equal_the_library(coder, library):
    texts = made_up_texts() + ["", "ab" * 3000, "x" * 999, "antidisestablishmentarianism " * 50]
    assert coder.encode([None, *texts]).to_pylist() == [[], *map(library.encode_ordinary, texts)]


def test_long_texts_split_like_short_ones(coder, library, monkeypatch):
    monkeypatch.setattr(bpe, "CHARS_AT_ONCE", 7)
    monkeypatch.setattr(bpe, "WORDS_AT_ONCE", 5)
    texts = made_up_texts(800, seed=9) + ["we're" * 9, "a   b" * 9, "'" * 40]
    assert coder.encode(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_every_token_has_its_own_place(coder):
    assert sorted(coder.table.places(coder.by_id).tolist()) == list(range(len(coder.by_id)))
    assert coder.word_ids(coder.by_id).to_pylist() == [[i] for i in range(len(coder.by_id))]


def test_few_words_and_equal_words():
    for n in range(9):
        words = pa.array([b"w%d" % i for i in range(n)], pa.binary())
        assert sorted(bpe.PerfectHash(words).places(words).tolist()) == list(range(n))
    with pytest.raises(ValueError):
        bpe.PerfectHash(pa.array([b"a", b"a"], pa.binary()))


def test_round_trip_of_odd_rows(spark):
    rows = [(1, "é中\0 x"), (1, "é中\0 x"), (None, "a"), (2, None), (3, ""), (4, " word" * 300_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    encoded = bpe.encode_texts(docs, vocabulary_path())
    back = bpe.decode_texts(encoded, vocabulary_path()).collect()
    assert sorted((r.doc_id or 0, bytes(r.data).decode()) for r in back) == sorted((i or 0, t or "") for i, t in rows)
    assert {len(r.ids) for r in back if r.doc_id == 4} == {300_000}
    assert bpe.decode_texts(bpe.encode_texts(docs.limit(0), vocabulary_path()), vocabulary_path()).count() == 0


def test_null_ids_decode_to_nothing(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64])], "doc_id long, ids array<int>")
    assert {r.doc_id: bytes(r.data) for r in bpe.decode_texts(rows, vocabulary_path()).collect()} == {1: b"", 2: b"", 3: b"a"}
