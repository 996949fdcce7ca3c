"""Deliver each topic record once, remembering offset ranges instead of records.

Archived topics can hold a record twice, and the copies can lie far apart. What was delivered is
kept as closed ranges of offsets per topic partition, one small table per micro-batch. A topic
without gaps needs one range per partition however long it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..operators.records import RECORD_KEY, distinct_records
from ..storage import numbered_folders, write_once

# Offsets are compared within blocks, so no window and no join key holds a whole topic partition.
BLOCK = 10_000


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """``partition``, ``first``, ``last`` with ranges that overlap or follow each other joined to one."""
    by_start = Window.partitionBy("partition").orderBy("first", "last")
    reach = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("first") > reach + 1), 1).otherwise(0)
    number = F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranges.withColumn("opens", opens).withColumn("number", number)
            .groupBy("partition", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number"))


def offset_ranges(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """The ranges of consecutive offsets that ``records`` cover, found block by block. Copies share a place."""
    keys = records.select(*RECORD_KEY, F.floor(F.col("offset") / block).alias("block"))
    place = F.dense_rank().over(Window.partitionBy("partition", "block").orderBy("offset"))
    runs = (keys.withColumn("run", F.col("offset") - place).groupBy("partition", "block", "run")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
    return joined_ranges(runs.select("partition", "first", "last"))


def outside_ranges(records: DataFrame, ranges: DataFrame, block: int = BLOCK) -> DataFrame:
    """The records whose offset lies in none of the ranges."""
    blocked = records.withColumn("_block", F.floor(F.col("offset") / block))
    touched = blocked.select(F.col("partition").alias("_partition"), "_block").distinct()
    near = ranges.join(touched, (F.col("partition") == F.col("_partition"))
                       & F.col("_block").between(F.floor(F.col("first") / block), F.floor(F.col("last") / block)))
    near = near.select("_partition", F.col("_block").alias("_in"), "first", "last")
    seen = ((F.col("partition") == F.col("_partition")) & (F.col("_block") == F.col("_in"))
            & F.col("offset").between(F.col("first"), F.col("last")))
    return blocked.join(near, seen, "left_anti").drop("_block")


def new_records(batch: DataFrame, batch_id: int, ledger: str, path: str | None = None) -> DataFrame:
    """The records of a micro-batch that neither it nor an earlier one has delivered before.

    ``ledger`` is the folder of delivered ranges, one version per batch. A batch that runs again
    is compared with the version before its own, so it gives the same records again. With ``path``
    the records are stored there first and their ranges read from that, not from the topic again.
    """
    spark = batch.sparkSession
    versions = numbered_folders(spark, ledger, "through=")
    earlier = max((v for v in versions if v < batch_id), default=None)
    delivered = None if earlier is None else spark.read.parquet(versions[earlier])
    fresh = distinct_records(batch)
    if delivered is not None:
        fresh = outside_ranges(fresh, delivered)
    if path:
        write_once(fresh, path)
        fresh = spark.read.schema(fresh.schema).parquet(path)
    ranges = offset_ranges(fresh)
    write_once(ranges if delivered is None else joined_ranges(delivered.unionByName(ranges)), f"{ledger}/through={batch_id}")
    return fresh
