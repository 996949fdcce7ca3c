"""Corpus operators against brute force, with nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import (archive, common, decontamination, lines, packing, quality, repeats, simhash, tokens, urls, vectors)

DOCS = "doc_id long, text string, Bits string, n_chars int"


def documents(spark, texts):
    """Documents with an extra column that has the name of an internal one."""
    return spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in enumerate(texts)], DOCS)


def odd_texts(seed=3, n=120):
    """Made-up texts that share passages, repeat themselves, or are null or empty."""
    rng = random.Random(seed)
    base = [" ".join(rng.choice(["ab", "cd", "é", "Fg,"]) for _ in range(150)) for _ in range(4)]
    texts = [None, "", " ", "one", "x" * 500, "x" * 500]
    while len(texts) < n:
        texts.append("\n".join(rng.choice([rng.choice(base)[rng.randrange(200):], "y" * rng.randrange(200), base[0][:130],
                                            str(rng.random())]) for _ in range(rng.randrange(4))))
    return texts


def test_simhash_groups_equal_brute_force(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    bits = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{b:016x}" for b in bits]
    kept = simhash.one_of_each_group(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "Bits", "n_chars"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_overfull_shards_lose_no_link(spark):
    rng = random.Random(1)
    center = rng.getrandbits(64)
    prints = sorted({simhash.signed(center ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))) for _ in range(60)})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, bits long")
    links = [tuple(r) for r in simhash.near_links(nodes, 4, limit=5).collect()]
    group = list(range(len(prints)))
    for a, b in links:
        group = [group[b] if g == group[a] else g for g in group]
    assert len(set(group)) == 1


@pytest.mark.parametrize("crowded, block, broadcast_bytes", [(10_000, 1 << 20, 1 << 20), (2, 1 << 20, 0), (10_000, 130, 0)])
def test_repeated_text_equals_brute_force(spark, crowded, block, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_BYTES", broadcast_bytes)
    texts, seen, expected = odd_texts(), set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = True
            seen.add(data[s:s + 100])
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = repeats.remove_repeats(documents(spark, texts).repartition(4), crowded=crowded, block=block)
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == expected


def one_word_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    return any(a[:i] + a[i + 1:] == b or b[:i] + b[i + 1:] == a or (len(a) == len(b) and a[:i] + a[i + 1:] == b[:i] + b[i + 1:])
               for i in range(max(len(a), len(b)))) or a == b


@pytest.mark.parametrize("long_line", [256, 7])
def test_line_dedup_equals_brute_force(spark, monkeypatch, long_line):
    monkeypatch.setattr(lines, "LONG_LINE", long_line)
    rng = random.Random(5)
    texts = [None, ""] + ["\n".join(" ".join(rng.choice("ab") for _ in range(rng.randrange(11)))
                                    for _ in range(rng.randrange(4))) for _ in range(150)]
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            near = [e for e in earlier if e == words or (min(len(e), len(words)) >= 6 and one_word_apart(words, e))]
            if not line.strip() or not near:
                kept.append(line)
            earlier.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in lines.dedup_lines(documents(spark, texts)).collect()} == expected


def test_near_lines_of_very_many_words(spark):
    words = [f"w{i}" for i in range(30_000)]
    texts = [" ".join(words), " ".join(words[:20_000] + ["new"] + words[20_000:]), " ".join(words[2:])]
    assert {r.doc_id: r.n_removed for r in lines.dedup_lines(documents(spark, texts)).collect()} == {0: 0, 1: 1, 2: 0}


def test_short_lines_go_only_if_equal(spark):
    # Made-up lines: short ones, a script without spaces, and blank ones.
    texts = ["All rights reserved.\n\n \t\n没有空格的一行文字", "All rights reserved.\n\n \t\nNo rights reserved.", "没有空格的一行文字\nnew\nnew"]
    assert {r.doc_id: (r.text, r.n_removed) for r in lines.dedup_lines(documents(spark, texts)).collect()} == {
        0: (texts[0], 0), 1: ("\n \t\nNo rights reserved.", 1), 2: ("new", 2)}


def test_documents_with_lines_of_their_own_stay(spark):
    shared = "this made up line has more than six words"
    texts = [shared, f"{shared}\nonly here", f"{shared}\n \nonly here", f"没有空格的一行文字\n{shared}", "", None]
    kept = lines.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in kept} == {
        0: (shared, len(shared)), 1: ("only here", 9), 3: ("没有空格的一行文字", 9), 4: ("", 0), 5: (None, 0)}


def test_url_verdicts(spark):
    pages = [(1, "http://A.org/x"), (2, "http://m.example.org/es/1?q"), (3, "http://x.com/de/1"), (4, "http://x.net/de/2"),
             (5, None), (6, "nothing"), (7, "http://a.org")] + [(10 + i, "http://y.com/de/3") for i in range(20)]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.org", "/x", "org/", "allow")
    assert (got[2].rule, got[2].verdict) == ("example.org/es/", "block")
    assert got[4].rule is None and got[4].verdict == "block"  # learned from the pages under com/de/
    assert (got[5].host, got[6].path, got[7].rule, got[7].path) == ("", "", None, "")


def test_tokens_equal_the_tokenizer_library(spark):
    import os

    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, rng = tokens.Encoder(tokens.vocabulary_path()), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice([*"ab1é²  \n\t'sSt.,!_ 中", "<|endoftext|>"]) for _ in range(rng.randrange(30)))
        ids = np.array(reference.encode(text, add_special_tokens=False).ids, "<u4")
        assert encoder.encode(text) == ids.tobytes(), text
    table = tokens.length_table(tokens.token_lengths(documents(spark, [None, "", "a b", "a b", "a b c d"]), tokens.vocabulary_path()))
    rows = {r.n_tokens: (r.documents, r.documents_up_to, r.tokens_truncated, r.tokens_total) for r in table.collect()}
    assert rows == {0: (2, 2, 0, 8), 2: (2, 4, 6, 8), 4: (1, 5, 8, 8)}


def test_packing_places_every_token_once(spark):
    texts = odd_texts() + ["a b " * 700]
    rows = packing.pack_documents(documents(spark, texts), tokens.vocabulary_path(), sequence_tokens=256).toPandas()
    encoder = tokens.Encoder(tokens.vocabulary_path())
    assert rows.groupby("doc_id")["length"].sum().to_dict() == {i: len(encoder.encode(t)) // 4 + 1 for i, t in enumerate(texts)}
    for _, packed in rows.sort_values("offset").groupby("sequence_id"):
        assert packed["offset"].tolist() == [0, *packed["length"].cumsum().tolist()[:-1]]
        assert packed["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 256 + 1


def test_contamination_equals_brute_force(spark):
    texts = ["a b c d", "X, yy! zz", None, "", " ".join(map(str, range(30))), "0 1 2 3 É 5 6"]
    items = [(1, "b c"), (2, "yy"), (3, None), (4, " ".join(map(str, range(3, 20)))), (None, "zz"), (7, "é"), (8, "0 1 2")]
    found = decontamination.contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == {
        0: (4, 2, ["1"]), 1: (3, 2, ["2"]), 2: (0, 0, []), 3: (0, 0, []), 4: (30, 20, ["4", "8"]), 5: (7, 3, ["8"])}


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "x\r\n\r\nWARC/1.1"), (2, None, None), (3, "http://b/", ""), (4, "http://c/", "é"), (5, "http://d/", "é")]
    archive.write_archive(archive.to_records(spark.createDataFrame(pages, "page_id long, url string, html string")), str(tmp_path))
    stored = archive.read_archive(spark, str(tmp_path))
    assert {r.page_id: bytes(r.payload).decode() for r in stored.collect()} == {p: h or "" for p, _, h in pages}
    for r in stored.collect():
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(block) - 4
    assert {r.page_id: (r.record_type, r.refers_to) for r in archive.archive_index(stored).collect()} == {
        1: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None)}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.integers(-3, 3, 4) / 8]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4)]
    got = vectors.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, query_block=2)
    expected = set()
    whole = np.floor(1024 * np.array([v for _, v in rows[:300]])).astype(int)
    for q in (0, 100, 200):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("held_bytes", [1 << 20, 0])
def test_quality_on_held_out_documents(spark, monkeypatch, held_bytes):
    monkeypatch.setattr(quality, "HELD_BYTES", held_bytes)
    rng = random.Random(2)
    words = ["the", "of", "thing", "and", "winter", "rain"]
    good = [" ".join(rng.choice(words) for _ in range(60)) + "." for _ in range(200)]
    texts = [t if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = quality.score_documents(documents(spark, texts), labels).collect()
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.held_out and r.doc_id < 200]
    assert held_out and all(r.predicted == r.doc_id % 2 for r in held_out)


def test_quality_is_learned_from_the_middle_of_long_texts(spark):
    """Made-up texts of some twelve chunks that differ only in their middle."""
    rng = random.Random(4)
    filler = ["the", "of", "thing", "and", "winter", "rain"]
    texts = [" ".join([rng.choice(filler) for _ in range(450)] + ["zq" if i % 2 else "xk"] * 300 + [rng.choice(filler) for _ in range(450)])
             for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = [r for r in quality.score_documents(documents(spark, texts), labels).collect() if r.held_out]
    assert scored and all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scored)


def test_plan_of_vector_search_does_not_grow_with_the_queries(spark):
    rows = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(60)], "vec_id long, embedding array<float>")

    def plan(block):
        return vectors.top_k(rows, F.lit(True), k=2, query_block=block)._jdf.queryExecution().optimizedPlan().toString().count("\n")

    assert plan(10) == plan(60)


def test_empty_tables(spark, tmp_path):
    docs = documents(spark, ["a"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert lines.dedup_lines(docs).count() == 0
    assert packing.pack_documents(docs, tokens.vocabulary_path()).count() == 0
    assert tokens.length_table(tokens.token_lengths(docs, tokens.vocabulary_path())).count() == 0
    assert decontamination.contamination(docs, items).count() == 0
    assert decontamination.contamination(documents(spark, ["a"]), items).count() == 1
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert vectors.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).count() == 0
    assert quality.score_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
