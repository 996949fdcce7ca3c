"""Stored updates of a running table: one folder per trigger, and merged versions for readers.

Updates are running totals, not deltas: of a key's updates the last one counts. Merged versions hold
the last update per key up to some trigger, so readers open one of them and the few updates since.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..storage import numbered_folders, write_once

# Readers of all updates skip folders whose names begin with an underscore.
MERGED = "_merged"


def latest_updates(updates: DataFrame, key: list[str]) -> DataFrame:
    """The last stored update per key, with the ``batch_id`` that it came with."""
    rest = [c for c in updates.columns if c not in key]
    newest = F.max_by(F.struct(*rest), F.col("batch_id"))
    return updates.groupBy(*key).agg(newest.alias("v")).select(*key, "v.*")


def store_update(batch: DataFrame, batch_id: int, path: str, key: list[str], merge_every: int | None = None) -> None:
    """Store the rows that a trigger changed; after every ``merge_every`` triggers, merge what is stored."""
    write_once(batch, f"{path}/batch_id={batch_id}")
    if merge_every and (batch_id + 1) % merge_every == 0:
        merge_updates(batch.sparkSession, path, key)


def _parts(spark: SparkSession, path: str, before: int | None = None) -> tuple[str | None, dict[int, str]]:
    """The newest merged version, and the updates that it doesn't hold yet by trigger."""
    merged = numbered_folders(spark, f"{path}/{MERGED}", "through=")
    through = max((n for n in merged if before is None or n < before), default=-1)
    updates = numbered_folders(spark, path, "batch_id=")
    return merged.get(through), {n: folder for n, folder in updates.items() if n > through and (before is None or n < before)}


def current_rows(spark: SparkSession, path: str, key: list[str], before: int | None = None,
                 where: Column | None = None) -> DataFrame | None:
    """The table as of the last stored update, or None before the first one.

    ``before`` leaves out the updates from that trigger on, for a trigger that may be running again.
    ``where`` limits what is read. It must be a condition that stays true in a key's later updates
    once it is true.
    """
    base, updates = _parts(spark, path, before)
    parts = [spark.read.parquet(base)] if base else []
    if updates:
        parts.append(spark.read.option("basePath", path).parquet(*updates.values())
                     .withColumn("batch_id", F.col("batch_id").cast("long")))
    if where is not None:
        parts = [part.where(where) for part in parts]
    if not updates:
        return parts[0] if parts else None
    return latest_updates(reduce(DataFrame.unionByName, parts), key)


def merge_updates(spark: SparkSession, path: str, key: list[str]) -> bool:
    """Publish the table as of the last stored update as one merged version; False if there is nothing new.

    A version shows only once it is complete, and it changes no result. Older versions and updates
    stay until their owner removes them.
    """
    _, updates = _parts(spark, path)
    if not updates:
        return False
    return write_once(current_rows(spark, path, key), f"{path}/{MERGED}/through={max(updates)}")
