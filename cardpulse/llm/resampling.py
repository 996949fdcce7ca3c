"""Draw documents that look like a target text, by importance weights of hashed words and word pairs.

Arrow kernels take texts apart: they lower-case and split whole columns, and number the distinct
words. Two neighbouring numbers are a word pair, so only distinct words and pairs are hashed.
Each of the buckets gains by how much more often the target uses it than the documents do; a
document's weight is the mean over its features, and noise turns the ranking into a draw.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import slices, stored

BUCKETS = 10_000
# Everything in lower-cased ASCII that is neither a letter nor a digit ends a word.
WORD_ENDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features_of(texts: pa.StringArray, buckets: int) -> pa.ListArray:
    """The buckets of each text's words, then of its pairs of consecutive words."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), WORD_ENDS)
    parts, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    given = pc.greater(pc.binary_length(parts), 0)
    words, rows = parts.filter(given).dictionary_encode(), rows.filter(given).to_numpy()
    if not len(rows):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    names = words.dictionary.cast(pa.binary()).to_pylist()
    at = words.indices.to_numpy().astype(np.int64)
    single = np.fromiter(map(crc32, names), np.int64, len(names)) % buckets

    together = rows[1:] == rows[:-1]
    pairs = pa.array((at[:-1] * len(names) + at[1:])[together]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), len(names))
    begun, rest = [crc32(name + b" ") for name in names], second.tolist()
    double = np.fromiter((crc32(names[b], begun[a]) for a, b in zip(first.tolist(), rest)), np.int64, len(rest)) % buckets

    owner = np.concatenate([rows, rows[1:][together]])
    found = np.concatenate([single[at], double[pairs.indices.to_numpy()]])[np.argsort(owner, kind="stable")]
    offsets = np.concatenate([[0], np.bincount(owner, minlength=len(texts)).cumsum()])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))


def hashed_features(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``texts`` (an id and a text) as ``doc_id`` and ``features``, one bucket number per feature."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), features_of(part.column(1), buckets)], ["doc_id", "features"])

    given = texts.toDF("doc_id", "text").withColumn("text", F.col("text").cast("string"))
    return given.mapInArrow(hashed, f"doc_id {given.schema['doc_id'].dataType.simpleString()}, features array<int>")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket: every task adds up its own, the driver sees one row per bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            totals += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of each bucket's share grows from source to target, one added to each count."""
    n, s, t = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def with_weights(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight``, the mean gain of the features rounded down (0 without any)."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            taken = pa.array(gain).take(batch.column(1).flatten()).to_numpy()
            total = np.zeros(len(counts), np.int64)
            if counts.any():
                total[counts > 0] = np.add.reduceat(taken, (counts.cumsum() - counts)[counts > 0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(total // np.maximum(counts, 1))],
                                             ["doc_id", "n_features", "weight"])

    id_type = features.schema["doc_id"].dataType.simpleString()
    return features.select("doc_id", "features").mapInArrow(weighed, f"doc_id {id_type}, n_features long, weight long")


def noise(id_col: str, seed: int) -> Column:
    """Standard Gumbel noise in thousandths, fixed by the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``position``, their place from 1 in the given order.

    Rows are dealt by ranges of the order and stored; a row's position is its place in its range
    after the sizes of the ranges before, so no task sorts more than a share.
    """
    name = F.monotonically_increasing_id()  # range number and place in the range
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", name)
    dealt = stored(dealt, "ranked").withColumn("range", F.shiftright("position", 33))
    sizes = sorted((r["range"], r["count"]) for r in dealt.groupBy("range").count().collect())
    before, starts = 0, []
    for number, size in sizes:
        starts.append((number, before))
        before += size
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "range long, before long"))  # one row per range
    place = F.col("position").bitwiseAND((1 << 33) - 1)
    return dealt.join(offsets, "range").withColumn("position", F.col("before") + place + 1).drop("range", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, likelier the more they read like ``target``.

    ``target`` has a column of the same name with its texts. Returns one row per row of ``docs``:
    ``doc_id``, ``n_features`` (words and pairs of consecutive words), ``weight``, ``score`` (weight
    plus noise) and ``rank`` (from 1 by score, ties to smaller ids; null if not drawn). Null texts have
    no words, a missing id counts as empty and comes first, repeated rows take part one by one,
    and an empty table gives no rows. Other columns are not read.
    """
    features = stored(hashed_features(docs.select(id_col, text_col), buckets), "hashed-features")
    wanted = hashed_features(target.select(F.lit(0), text_col), buckets)
    gain = gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    scored = with_weights(features, gain).withColumn("score", F.col("weight") + noise("doc_id", seed))
    # n words have 2n - 1 features.
    fit = F.col("n_features") >= max(1, 2 * min_words - 1)
    order = ranked(scored.withColumn("fit", fit), F.desc("fit"), F.desc("score"), F.asc("doc_id"))
    drawn = order.where("fit").count() * percent // 100
    return order.select("doc_id", "n_features", "weight", "score",
                        F.when(F.col("fit") & (F.col("position") <= drawn), F.col("position")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn for their likeness to the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
