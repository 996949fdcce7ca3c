"""Pack tokenized documents into fixed-length training sequences by length patterns.

Only the histogram of piece lengths reaches the planner. It enumerates patterns of up to
three lengths that fill a sequence exactly, fits how often to repeat each one to the
histogram by non-negative least squares, rounds down, and places what is left by best fit,
also on counts. Spark then numbers the pieces of each length and every piece looks up the
sequence and the offset that the plan gives its number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .common import stored
from .tokens import encoder, vocabulary_path

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long, task int, nth long"


def token_pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces that fit a sequence.

    Only documents longer than a sequence are cut; then all pieces but the first are full.
    ``task`` and ``nth`` number the pieces of each length within the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(sequence_tokens + 1, np.int64)
        for batch in batches:
            rows, piece, start, length, crc, nth = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encode(text) + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % sequence_tokens + 1, n + 1, sequence_tokens)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row), piece.append(k), start.append(a), length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b])), nth.append(seen[b - a])
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                 pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    return texts.mapInArrow(cut, PIECES.format(id=texts.schema["doc_id"].dataType.simpleString()))


def exact_patterns(size: int, spacing: int) -> np.ndarray:
    """Patterns of two and three lengths that add up to ``size``; a pair has 0 as its third.

    Of the triples, those whose shortest length is a multiple of ``spacing`` or below it.
    """
    rows = [(size - b, b, 0) for b in range(1, size // 2 + 1)]
    for c in [*range(1, spacing), *range(spacing, size // 3 + 1, spacing)]:
        b = np.arange(c, (size - c) // 2 + 1, spacing)
        rows += zip(size - b - c, b, [c] * len(b))
    return np.array(rows, np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: repeats of each pattern."""
    weight = (patterns > 0).astype(float)
    target = histogram.astype(float)

    def made(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (weight * x[:, None]).ravel(), len(histogram))

    # The largest row sum times the largest column sum bounds the squared norm of the pattern matrix.
    step = 1 / (3 * max(1.0, made(np.ones(len(patterns))).max()))
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(rounds):
        error = made(y) - target
        after = np.maximum(0, y - step * (weight * error[patterns]).sum(axis=1))
        t_after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = after, after + (t - 1) / t_after * (after - x), t_after
    return x


def best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, on counts: each length goes where it leaves least room."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {size: []}
    filled = 1 << size  # bit r is set while some sequence, or a new one, has r tokens of room
    for length in range(size, 0, -1):
        count = int(left[length])
        while count:
            fits = filled >> length
            room = length + ((fits & -fits).bit_length() - 1)
            pattern, repeats = rooms[room].pop() if rooms[room] else ((), count)
            # A new sequence takes as many of this length as it holds before the next one starts.
            each = 1 if pattern else min(count, size // length)
            used = min(repeats, count // each)
            if pattern and repeats > used:
                rooms[room].append((pattern, repeats - used))
            if room != size and not rooms[room]:
                filled &= ~(1 << room)
            count -= used * each
            rest = room - each * length
            rooms.setdefault(rest, []).append((pattern + (length,) * each, used))
            filled |= 1 << rest if rest else 0
    return [packed for group in rooms.values() for packed in group]


def pattern_plan(histogram: np.ndarray, spacing: int = 64) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and repeats that use every piece of the histogram once (index: length)."""
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    if size > 1 and left.any():
        patterns = exact_patterns(size, spacing)
        repeats = np.floor(fit_repeats(patterns, np.where(np.arange(size + 1) > 0, left, 0))).astype(np.int64)
        for k in np.flatnonzero(repeats):
            lengths = [int(n) for n in patterns[k] if n]
            used = min(int(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if used > 0:
                plan.append((tuple(lengths), used))
                for n in lengths:
                    left[n] -= used
    return plan + best_fit(left, size)


@dataclass
class Slots:
    """For each run of pieces of one length: the first one's number, sequence and offset."""
    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[tuple[int, ...], int]], size: int) -> Slots:
        taken, rows, sequence = [0] * (size + 1), [], 0
        for lengths, repeats in plan:
            offset = 0
            for n in lengths:
                rows.append(((n << 48) + taken[n], sequence, offset))
                taken[n] += repeats
                offset += n
            sequence += repeats
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 3).T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length.astype(np.int64) << 48) + rank
        at = np.searchsorted(self.key, key, "right") - 1
        return self.sequence[at] + key - self.key[at], self.offset[at]


def packed_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece of ``token_pieces`` a ``sequence_id`` and an ``offset`` in it.

    The pieces must be stored, as their numbers have to stay the same between steps. The
    driver sees one count per length; the numbers of a length run over the tasks' counts.
    """
    counts = pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("n"))
    counts = stored(counts, "piece-counts")
    histogram = np.zeros(sequence_tokens + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    slots = Slots.of(pattern_plan(histogram), sequence_tokens)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["sequence_id"], frame["offset"] = slots.find(frame["length"].to_numpy(), frame["sequence_id"].to_numpy())
            yield frame

    return numbered.mapInPandas(place, numbered.schema)


def pack_documents(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``sequence_tokens`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``. A null or empty text is the end id alone, repeated rows are
    packed as often as they come, and an empty table gives no rows. Other columns are not read.
    """
    pieces = stored(token_pieces(docs, vocabulary, sequence_tokens, end_id, id_col, text_col), "token-pieces")
    return packed_pieces(pieces, sequence_tokens)


def corpus_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path())
