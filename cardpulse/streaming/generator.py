"""An endless stream of generated transactions at a set rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.draws import paced
from ..operators import synth


def transaction_stream(spark: SparkSession, cards: DataFrame, ranges: DataFrame, rate: float = 10.0,
                       seed: int = 7, start: str = "2026-03-02 00:00:00",
                       rows_per_batch: int | None = None) -> DataFrame:
    """Generated transactions without end: row id i has event time start + i / rate seconds.

    Each trigger emits a fixed number of ids: ``rows_per_batch``, or as many as fall due
    between the triggers of ``trigger_interval(rate)``, which then keeps ``rate`` rows per second
    of clock time, fractions included. The source checkpoints the last emitted id, so a
    restart resumes after it.
    """
    rows, _ = paced(rate)
    ids = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch or rows)).load()
           .select(F.col("value").alias("id")))
    return synth.synth_transactions(spark, 0, cards, ranges, seed, start, 1.0 / rate, ids=ids)


def trigger_interval(rate: float) -> str:
    """The processing-time trigger that holds a ``transaction_stream`` to its rate."""
    return f"{round(paced(rate)[1] * 1000)} milliseconds"
