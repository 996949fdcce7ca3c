"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs a re-read and never a recomputation of what led here.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have in any letter case."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``column`` has about ``size`` bytes on average, so that memory follows the longest row only."""
    rows = max(1, batch.num_rows * size // max(1, batch.column(column).nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 256 << 20


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast join if it is proven to have at most ``BROADCAST_ROWS`` rows
    and, written out as text, ``BROADCAST_BYTES`` bytes.

    Call it on a stored table, which is cheap to measure. A larger one is returned as it is, and
    Spark joins it by a shuffle.
    """
    if df.limit(BROADCAST_ROWS + 1).count() > BROADCAST_ROWS:
        return df
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
