"""Exact top-k vector search by distributed histogram selection.

All candidates are scored against a block of queries. Histograms of the scores, summed over
the cluster and refined round by round, find each query's k-th best value; a last pass returns
only the candidates that reach it, ties to smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..tables import read_table

SCALE = 1024
BINS = 1024
QUERY_BLOCK = 2048
ROWS_AT_ONCE = 1024


def scaled(vectors: pd.Series, width: int) -> np.ndarray:
    """Components as floor(SCALE * x) in doubles, cut or filled with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:min(width, len(vector))] = vector[:width]
    return np.floor(SCALE * out)


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in doubles while they hold every sum, else in 64-bit integers."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector without null, NaN or infinite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)


def scores(frames: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """Candidate ids, scores of shape (queries, candidates) and which of them count."""
    for frame in frames:
        for a in range(0, len(frame), ROWS_AT_ONCE):
            part = frame.iloc[a:a + ROWS_AT_ONCE]
            own = part["vec_id"].to_numpy()
            yield own, inner_products(queries, scaled(part["embedding"], queries.shape[1])), ids[:, None] != own[None]


def kth_scores(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th highest score, or the lowest possible number if it has fewer candidates."""
    n = len(ids)

    def extremes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
        for _, found, counts in scores(frames, ids, queries):
            low = np.minimum(low, np.where(counts, found, low[:, None]).min(axis=1))
            high = np.maximum(high, np.where(counts, found, high[:, None]).max(axis=1))
        seen = high >= low
        yield pd.DataFrame({"query": np.flatnonzero(seen), "low": low[seen], "high": high[seen]})

    low, width = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for row in (candidates.mapInPandas(extremes, "query long, low long, high long")
                .groupBy("query").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()):
        low[row["query"]], width[row["query"]] = row["low"], -(-(row["high"] - row["low"] + 1) // BINS)
    missing, few, span = np.full(n, k), width == 0, width * BINS
    active = ~few
    while active.any():
        at, start, step, end = np.flatnonzero(active), low[active], width[active], (low + span)[active]
        want = missing[active]

        def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            histogram = np.zeros((len(at), BINS), np.int64)
            for _, found, counts in scores(frames, ids[at], queries[at]):
                bins = (found - start[:, None]) // step[:, None]
                inside = counts & (found >= start[:, None]) & (found < end[:, None])
                flat = (np.arange(len(at))[:, None] * BINS + bins)[inside]
                histogram += np.bincount(flat, minlength=histogram.size).reshape(histogram.shape)
            # Bins below a task's own k best can't hold the overall k-th value.
            above = histogram[:, ::-1].cumsum(axis=1)[:, ::-1] - histogram
            query, bin_ = np.nonzero((histogram > 0) & (above < want[:, None]))
            yield pd.DataFrame({"query": query, "bin": bin_, "n": histogram[query, bin_], "want": want[query]})

        summed = (candidates.mapInPandas(counted, "query long, bin long, n long, want long")
                  .groupBy("query", "bin", "want").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        reached = (summed.withColumn("total", F.sum("n").over(down)).where(F.col("total") >= F.col("want"))
                   .groupBy("query").agg(F.max(F.struct("bin", "total", "n")).alias("hit")).collect())
        few[at] = True
        for row in reached:
            q = at[row["query"]]
            few[q] = False
            low[q] += row["hit"]["bin"] * width[q]
            missing[q] -= row["hit"]["total"] - row["hit"]["n"]
        active &= ~few & (width > 1)
        span, width = width, -(-width // BINS)
    return np.where(few, np.iinfo(np.int64).min, low)


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 10, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with every other row, ties to smaller ids.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, all candidates if there are fewer
    than ``k``. Vectors that are null or hold null or non-finite components take no part.
    Components that only one of two vectors has count as 0. Each repeated row is a candidate of
    its own; of a repeated query id the smallest vector asks. Queries go to the executors in blocks
    of about ``query_block``, and each block's result is stored before the next one starts, so neither
    memory nor the plan grows with their number.
    """
    candidates = usable(vectors)
    queries = candidates.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = -(-queries.count() // query_block)
    path = work_dir(vectors.sparkSession, "nearest")
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toPandas()
        if mine.empty:
            continue
        block_top_k(candidates, mine["vec_id"].to_numpy(np.int64), scaled(mine["embedding"], max(map(len, mine["embedding"]))),
                    k).write.mode("append").parquet(path)
    if not blocks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = vectors.sparkSession.read.schema("query_id long, vec_id long, score long").parquet(path)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def block_top_k(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Candidates that reach their query's k-th score; of many ties, each task returns its first ``k``."""
    least = kth_scores(candidates, ids, queries, k)

    def reaching(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        for own, found, counts in scores(frames, ids, queries):
            query, row = np.nonzero(counts & (found >= least[:, None]))
            if len(query):
                more = pd.DataFrame({"query_id": ids[query], "vec_id": own[row], "score": found[query, row]})
                kept = (pd.concat([kept, more]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                        .groupby("query_id").head(k))
        yield kept

    return candidates.mapInPandas(reaching, "query_id long, vec_id long, score long")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hundredth embedding's ten nearest others."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
