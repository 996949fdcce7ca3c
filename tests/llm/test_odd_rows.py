"""Every document operator on repeated rows, missing ids, odd texts and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardpulse.llm import archive, decontamination, lines, packing, quality, repeats, simhash, tokens, urls, vectors

# Made-up texts; the extra columns have the names of columns that operators make on their way.
LONG = " ".join(f"word{i}" for i in range(60_000))
SHARED = "the quick fox of this made up line jumps over " * 4
ROWS = [(1, SHARED), (1, SHARED), (2, SHARED), (None, SHARED), (None, None), (3, None), (4, ""), (5, " \n\n "), (6, LONG), (7, "\0é\r\n中")]
EXTRA = ["data", "bits", "node", "words", "hash", "component", "gone", "owner", "contaminated", "quality_score", "place", "length"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, len(t or ""), *["x"] * len(EXTRA)) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars int, " + ", ".join(f"{c} string" for c in EXTRA))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 1), (6, 0), (None, 1), (7, None)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "word5 word6 word7"), (None, "nowhere"), (2, None), (3, "")], "item_id long, text string")


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


ALL = [1, 1, 2, 3, 4, 5, 6, 7, None, None]


def test_near_duplicates(docs):
    found = simhash.near_duplicates(docs)
    assert ids(found) == ALL
    groups = {r.doc_id: r.component_id for r in found.collect() if r.doc_id}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7}
    assert ids(simhash.one_of_each_group(docs)) == [1, 1, 3, 6, 7, None, None]


def test_repeated_text(docs):
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    size = {i or 0: len((t or "").encode()) for i, t in ROWS}
    first = kept[2][1]  # the line repeats itself, so its later part goes in every copy
    assert kept == [(0, 0), (0, len(SHARED)), (1, first), (1, first), (2, 0), *[(i, size[i]) for i in range(3, 8)]]
    assert 0 < first < len(SHARED)


def test_lines(docs):
    found = lines.dedup_lines(docs)
    assert ids(found) == ALL
    assert sorted((r.doc_id or 0, r.n_removed) for r in found.collect() if r.n_removed) == [(2, 1)]
    assert lines.drop_repeated_lines(docs).columns == docs.columns


def test_contamination(docs, items):
    found = decontamination.contamination(docs, items).where("n_hit > 0").collect()
    assert [(r.doc_id, r.n_hit, r.item_ids) for r in found] == [(6, 3, ["1"])]
    kept = decontamination.without_contaminated(docs, items)
    assert ids(kept) == [i for i in ALL if i != 6] and kept.columns == docs.columns


def test_tokens_and_packing(docs):
    vocabulary = tokens.vocabulary_path()
    table = tokens.length_table(tokens.token_lengths(docs, vocabulary))
    assert table.agg(F.sum("documents")).first()[0] == len(ROWS)
    pieces = packing.pack_documents(docs, vocabulary).toPandas()
    assert ids(packing.pack_documents(docs, vocabulary).where("piece = 0")) == ALL
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    assert not pieces.duplicated(["sequence_id", "offset"]).any()


def test_quality(docs, labels):
    found = quality.score_documents(docs, labels).collect()
    assert len(found) == len(ROWS) and all(0 <= r.score <= 1 for r in found)
    assert quality.keep_good_documents(docs, labels).columns == docs.columns


def test_pages(spark):
    rows = [(1, "http://a.org/", "é", "x"), (1, "http://a.org/", "é", "x"), (2, None, None, "x"), (None, "no url", "é", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    assert sorted(r.page_id or 0 for r in urls.judge_urls(pages).collect()) == [0, 1, 1, 2]
    kinds = archive.to_records(pages).select("page_id", archive.header_value("WARC-Type").alias("kind")).collect()
    assert sorted((r.page_id or 0, r.kind) for r in kinds) == [(0, "revisit"), (1, "response"), (1, "response"), (2, "response")]


def test_vectors(spark):
    rows = [(0, [1.0, 0.0], "x"), (0, [1.0, 0.0], "x"), (1, [1.0], "x"), (1, [1.0], "x"), (2, [], "x"), (None, [1.0, 1.0], "x")]
    found = vectors.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"), F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 1 << 20), (0, 2, 1, 1 << 20), (0, 3, 2, 0)]


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages(spark, docs, labels, items, tmp_path, empty):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    given = docs.limit(0) if empty else docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, given, str(tmp_path)).columns == docs.columns
    given.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces.columns and (pieces.count() == 0 if empty else True)
