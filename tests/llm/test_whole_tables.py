"""Corpus jobs over whole tables against plain-Python versions, in every column."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from cardpulse.llm import archive, decontamination, packing, repeats, simhash, tokens, urls


@pytest.fixture(params=["small_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def lower(text):
    """Lower-case A to Z only."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def found(df, columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_fingerprints(spark, folder):
    expected = {}
    for doc in rows_of(folder, "documents"):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(doc["text"]))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        expected[doc["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids, prints = np.array(sorted(expected)), np.array([expected[i] for i in sorted(expected)], np.uint64)
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 4) for p in prints]
    component, changed = np.arange(len(ids)), True
    while changed:
        least = np.array([component[n].min() for n in near])
        changed, component = (least != component).any(), least
    assert found(simhash.corpus_near_duplicates(spark, folder), ["doc_id", "fingerprint", "component_id"]) == {
        (int(i), f"{int(p):016x}", int(ids[c])) for i, p, c in zip(ids, prints, component)}


def test_repeated_text(spark, folder):
    seen, expected = set(), set()
    for doc in sorted(rows_of(folder, "documents"), key=lambda d: d["doc_id"]):
        data = (doc["text"] or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            digest = hash(data[start:start + 100])
            if digest in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(digest)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.add((doc["doc_id"], len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    assert found(repeats.corpus_repeats(spark, folder), ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]) == expected


def test_contamination(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item in rows_of(folder, "benchmark"):
        of_item = words(item["text"])
        for i in range(max(1, len(of_item) - 9) if of_item else 0):
            windows[tuple(of_item[i:i + 10])].add(str(item["item_id"]))
    sizes, expected = {len(w) for w in windows}, set()
    for doc in rows_of(folder, "documents"):
        of_doc, hit, items = words(doc["text"]), set(), set()
        for size in sizes:
            for i in range(len(of_doc) - size + 1):
                if (window := tuple(of_doc[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[window]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.add((doc["doc_id"], len(of_doc), len(hit), len(items), digest, bool(hit)))
    assert found(decontamination.corpus_contamination(spark, folder),
                 ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]) == expected


def test_archived_pages(spark, folder):
    pages = {p["page_id"]: (p["html"] or "").encode() for p in rows_of(folder, "pages")}
    newest = {payload: page for page, payload in sorted(pages.items())}
    assert found(archive.archived_pages(spark, folder), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]) == {
        (page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
         *(("response", None) if newest[payload] == page else ("revisit", newest[payload]))) for page, payload in pages.items()}


def test_curated_url_rules(spark, folder):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
             ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    got = {r.page_id: r for r in urls.page_verdicts(spark, folder).collect()}
    pages = rows_of(folder, "pages")
    assert len(got) == len(pages)
    for page in pages:
        host, path = re.match(r"([^/?#]*)([^?#]*)", (page["url"] or "").partition("://")[2], re.S).groups()
        host = lower(host)
        fitting = [h + p for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        row, best = got[page["page_id"]], max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, best)
        assert row.verdict in ("allow", "block") and (best is None or row.verdict == {h + p: v for (h, p), v in rules.items()}[best])


def test_packed_tokens(spark, folder):
    encoder, expected = tokens.Encoder(tokens.vocabulary_path()), {}
    for doc in rows_of(folder, "documents"):
        expected[doc["doc_id"]] = encoder.encode(doc["text"] or "") + b"\0\0\0\0"
    rows = packing.corpus_packing(spark, folder).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = expected.pop(doc_id)
        assert pieces["piece"].tolist() == list(range(len(pieces))) and pieces["length"].sum() == len(ids) // 4
        assert len(pieces) == -(-len(ids) // 4 // 2048) and pieces["length"].iloc[1:].eq(2048).all()
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(ids[4 * s:4 * (s + n)]) for s, n in zip(pieces["start"], pieces["length"])]
    assert not expected
    for _, packed in rows.sort_values("offset").groupby("sequence_id"):
        assert packed["offset"].tolist() == [0, *packed["length"].cumsum().tolist()[:-1]] and packed["length"].sum() <= 2048


def test_length_histogram_beyond_one_block(spark):
    """Made-up lengths on both sides of the blocks in which the running sums are taken."""
    lengths = [0, 5, 1023, 1024, 1024, 1500, 2047, 2048, 5000, 5000, 70_000]
    rows = tokens.length_table(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert {r.n_tokens: (r.documents, r.documents_up_to, r.tokens_truncated, r.tokens_total) for r in rows} == {
        n: (lengths.count(n), sum(m <= n for m in lengths), sum(min(m, n) for m in lengths), sum(lengths)) for n in lengths}
