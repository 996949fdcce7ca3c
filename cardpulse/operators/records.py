"""Record identity for topic tables.

A topic record is identified by (partition, offset). A record stored twice
(same partition and offset) is one record; equal values at other offsets are
separate records (a producer retry looks exactly like a real repeat, so it is
never removed here).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

RECORD_KEY = ["partition", "offset"]


def distinct_records(df: DataFrame, keep_if: Column | None = None) -> DataFrame:
    """One row per (partition, offset).

    Stored copies of a record are identical rows, so after any projection that
    keeps partition and offset they are still identical, and a plain ``distinct``
    leaves exactly one row per record. Unlike ``dropDuplicates`` on the key
    (``first()`` of every other column, which forces a sort-based aggregate), this
    is a hash aggregate with no aggregate buffer. Project to the columns a job
    needs first: only they are shuffled, and the map-side partial aggregate drops
    most copies before the shuffle.

    ``keep_if`` keeps only records for which it holds. It is evaluated as an
    aggregate of the dedupe, over columns already computed, so Catalyst cannot
    push it below the dedupe into the scan, where it would repeat the JSON parse.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"records need their {missing} column(s) to be told apart")
    if keep_if is None:
        return df.distinct()
    kept = df.groupBy(*df.columns).agg(F.max(F.coalesce(keep_if, F.lit(False)).cast("int")).alias("_keep"))
    return kept.where(F.col("_keep") == 1).drop("_keep")


def spread_thin_scan(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hash-distribute a table as read by (partition, offset) when its scan is under-split.

    Call it on a table as read (a plain scan, optionally projected or filtered):
    counting its splits is then split planning only. On a plan with a shuffle,
    adaptive execution would have to run that shuffle to answer.

    A topic table stored as a few large files (or one large row group) is read by
    fewer tasks than the cluster has cores, and the JSON decode fused into the
    scan would run on those few tasks. Then the raw records are first spread by
    record key: the decode runs on every core, and the later per-record
    ``distinct`` finds its input already clustered, so it adds no shuffle. A scan
    with enough splits is left alone: it decodes in parallel where it reads and
    shuffles only the decoded fields. ``keys`` defaults to the record key; rows
    without one are spread by a hash of all their columns.
    """
    if records.isStreaming:
        return records
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= parallelism:
        return records
    if keys is None:
        keys = RECORD_KEY if all(c in records.columns for c in RECORD_KEY) else []
    spread_by = [F.col(k) for k in keys] or [F.xxhash64(*[F.col(c) for c in records.columns])]
    return records.repartition(parallelism, *spread_by)
