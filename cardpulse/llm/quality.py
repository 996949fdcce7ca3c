"""Text quality scores from a small convolutional network over raw bytes.

A document's bytes are covered by overlapping chunks. Learned filters slide over every
chunk and keep their largest response; the average of these over all chunks gives one
probability. Training runs in numpy on a bounded sample of labelled documents, scoring in
numpy inside Spark tasks over all documents and their whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import free_name, stored

CHUNK, OVERLAP = 512, 64
FILTERS, WIDTH = 16, 4
SAMPLE_PER_LABEL = 2500
KEEP_SCORE = 0.3
HELD_BYTES = 32 << 20


def chunks(data: bytes) -> np.ndarray:
    """Rows of ``CHUNK`` bytes that cover ``data`` and overlap; the last one is filled with zeros."""
    step = CHUNK - OVERLAP
    n = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros(n * step + OVERLAP, np.uint8)
    padded[:len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteConvNet:
    """``table[j, byte, filter]`` is what a byte adds to a filter that starts ``j`` bytes before it."""
    table: np.ndarray
    filter_bias: np.ndarray
    weight: np.ndarray
    bias: float

    def __post_init__(self):
        t = self.table.astype(np.float32)
        # Two neighbouring bytes are looked up at once.
        self.pairs = [(t[j][:, None] + t[j + 1][None]).reshape(65536, -1) for j in range(0, WIDTH, 2)]

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """What each filter makes of each place in each chunk, without its bias."""
        codes = (rows[:, :-1].astype(np.intp) << 8) | rows[:, 1:]
        positions = CHUNK - WIDTH + 1
        found = self.pairs[0].take(codes[:, :positions], axis=0)
        for k, pair in enumerate(self.pairs[1:], 1):
            found += pair.take(codes[:, 2 * k:2 * k + positions], axis=0)
        return found

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each chunk."""
        return np.maximum(self.responses(rows).max(axis=1) + self.filter_bias, 0)

    def picked(self, rows: np.ndarray, block: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each chunk, and the ``WIDTH`` bytes that gave it."""
        tops, seen = [], []
        for a in range(0, len(rows), block):
            part = rows[a:a + block]
            found = self.responses(part)
            at = found.argmax(axis=1)
            tops.append(np.take_along_axis(found, at[:, None], 1)[:, 0] + self.filter_bias)
            seen.append(np.stack([np.take_along_axis(part, at + j, 1) for j in range(WIDTH)], axis=1))
        return np.concatenate(tops), np.concatenate(seen)

    def scores(self, texts: list[str | None], block: int = 64) -> np.ndarray:
        """Probability of label 1 for each whole text; null counts as empty."""
        totals, counts = np.zeros((len(texts), FILTERS)), np.ones(len(texts))
        waiting: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        size = 0
        for i, text in enumerate(texts):
            rows = chunks((text or "").encode("utf-8", "replace"))
            counts[i] = len(rows)
            waiting.append(rows)
            owners.append(np.full(len(rows), i))
            size += len(rows)
            if size >= block or i == len(texts) - 1:
                every, owner = np.concatenate(waiting), np.concatenate(owners)
                for a in range(0, size, block):
                    np.add.at(totals, owner[a:a + block], self.pooled(every[a:a + block]))
                waiting, owners, size = [], [], 0
        return 1 / (1 + np.exp(-(totals / counts[:, None] @ self.weight + self.bias)))


def train(read: Callable[[], Iterable[Row]], steps: int = 300, batch: int = 50, rate: float = 0.02, seed: int = 7) -> ByteConvNet:
    """Fit the network with Adam on whole texts.

    Each call of ``read`` goes once through the samples: ``data`` (bytes), ``label`` and ``weight``, in
    mixed order. Of a text only what the filters picked in each chunk is kept until its gradient.
    """
    rng = np.random.default_rng(seed)
    values = [rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    while step < steps:
        samples, before = iter(read()), step
        while step < steps and (rows := list(islice(samples, batch))):
            net = ByteConvNet(*values[:3], float(values[3][0]))
            tops, picked = zip(*(net.picked(chunks(row["data"])) for row in rows))
            owner = np.repeat(np.arange(len(rows)), [len(top) for top in tops])
            top, seen, share = np.concatenate(tops), np.concatenate(picked), 1 / np.bincount(owner)[owner]
            means = np.zeros((len(rows), FILTERS))
            np.add.at(means, owner, np.maximum(top, 0) * share[:, None])
            weights = np.array([row["weight"] for row in rows])
            error = 1 / (1 + np.exp(-(means @ net.weight + net.bias))) - np.array([row["label"] for row in rows])
            error *= weights / weights.sum()
            back = (error[owner] * share)[:, None] * net.weight * (top > 0)
            slopes = [np.zeros_like(net.table), back.sum(axis=0), means.T @ error, np.array([error.sum()])]
            for j in range(WIDTH):
                np.add.at(slopes[0][j], (seen[:, j], np.arange(FILTERS)), back)
            step += 1
            for v, g, (m, s) in zip(values, slopes, moments):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
        if step == before:  # nothing to learn from: all texts score alike
            return ByteConvNet(values[0], values[1], np.zeros(FILTERS), 0.0)
    return ByteConvNet(*values[:3], float(values[3][0]))


def held_out(id_col: str) -> F.Column:
    """True for the fifth of all ids that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                    id_col: str = "doc_id", text_col: str = "text",
                    per_label: int = SAMPLE_PER_LABEL) -> ByteConvNet:
    """Train on up to ``per_label`` documents of each label that are not held out.

    Their whole texts are stored. The driver holds them if they have at most ``HELD_BYTES``, and else
    reads them again for each round, a batch at a time. Documents are picked by a hash of their id, and each label weighs what it weighs
    among all labelled documents. Rows with a null id or label are left out. Without any label all
    scores are alike.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & ~held_out("id")))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not shares:
        return train(list)
    picked = reduce(DataFrame.union, [
        known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_label)
        .withColumn("weight", F.lit(count / min(count, per_label))) for label, count in sorted(shares.items())])
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("data"))
    mixed = texts.join(picked, "id").orderBy(F.xxhash64(F.lit("mixed"), "id"), "label", "data")
    samples = stored(mixed.select("data", "label", "weight"), "labelled-texts")
    if (samples.agg(F.sum(F.octet_length("data"))).first()[0] or 0) <= HELD_BYTES:
        rows = samples.collect()
        return train(lambda: rows)
    return train(samples.toLocalIterator)


def with_scores(docs: DataFrame, model: ByteConvNet, score_col: str, text_col: str = "text") -> DataFrame:
    """Add ``score_col``, the probability of label 1 from the whole text."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(model.scores(texts.tolist()), dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))


def score_documents(docs: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """Train on ``labels`` and score every row of ``docs``, whatever its id or label.

    Returns ``doc_id``, ``held_out`` (never used for training), ``score`` and ``predicted`` (1
    from ``keep_score``). A null text scores as an empty one; an empty table gives no rows.
    """
    model = train_on_labels(docs, labels)
    texts = docs.select("doc_id", F.col("text").alias("text"))
    return with_scores(texts, model, "score").select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= keep_score).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs`` that score at least ``keep_score``, with the columns they came with."""
    name = free_name(docs, "quality_score")
    scored = with_scores(docs, train_on_labels(docs, labels), name)
    return scored.where(F.col(name) >= keep_score).drop(name)


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
