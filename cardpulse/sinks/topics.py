"""Topic writers: Kafka, or an archived topic folder in the record layout."""

from __future__ import annotations

import time
import zlib

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.draws import paced
from ..session import start_stream, work_dir
from ..storage import child_dirs, write_once


def publish(df: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
            partitions: int = 8, batch: str | None = None) -> None:
    """Append (key, value) messages to a topic. Delivery is at least once.

    With Kafka the broker assigns partitions and offsets. An archived folder gets
    one ``write=<sequence>`` folder per call (a single writer is assumed, as for a
    stream), keyed messages hashed to a partition, unkeyed ones spread by their
    value, and offsets that go on without a gap where the partition ended. ``batch``
    names the messages: a batch that the folder already holds is not stored again.
    """
    msgs = df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if servers:
        (msgs.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if not path:
        raise ValueError("give Kafka servers or an archived topic path")
    spark = msgs.sparkSession
    root = path.rstrip("/")
    writes = [d for d in child_dirs(spark, root) if d.startswith("write=")]
    if batch and any(d.endswith(f"-{batch}") for d in writes):
        return
    sequence = int(writes[-1].removeprefix("write=").split("-")[0]) + 1 if writes else 0
    name = f"write={sequence:012d}" + (f"-{batch}" if batch else "")
    starts = next_offsets(spark, [f"{root}/{d}" for d in writes], partitions)
    write_once(archived_layout(msgs, topic, starts, partitions), f"{root}/{name}")


def publish_paced(df: DataFrame, topic: str, rate: float, every_s: float = 5.0, **target) -> None:
    """Publish (id, key, value) messages in id order, ``rate`` a second; ids run from 0 without a gap.

    The messages are stored once, then sent in slices of about ``every_s`` seconds each.
    """
    rows, seconds = paced(rate, every_s)
    stored = work_dir(df.sparkSession, "paced-messages")
    df.write.parquet(stored)
    messages = df.sparkSession.read.parquet(stored)
    started = time.monotonic()
    for i, first in enumerate(range(0, messages.count(), rows)):
        time.sleep(max(0.0, started + i * seconds - time.monotonic()))
        publish(messages.where(F.col("id").between(first, first + rows - 1)), topic, **target)


def next_offsets(spark: SparkSession, writes: list[str], partitions: int) -> dict[int, int]:
    """The offset that follows each topic partition's last one, looked up from the newest write back."""
    ends: dict[int, int] = {}
    for write in reversed(writes):
        if len(ends) >= partitions:
            break
        for row in spark.read.parquet(write).groupBy("partition").agg(F.max("offset").alias("last")).collect():
            ends.setdefault(row["partition"], row["last"] + 1)
    return ends


def archived_layout(msgs: DataFrame, topic: str, starts: dict[int, int], partitions: int = 8) -> DataFrame:
    """Record layout of an archived topic for (key, value) messages, offsets dense from ``starts``.

    Keyed messages hash to a partition by key (unkeyed ones by value). The messages are stored
    with the task that wrote them; each task's share of a partition is numbered by itself and
    moved behind the shares before it, so no task numbers a whole partition.
    """
    spark = msgs.sparkSession
    part = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int")
    path = work_dir(spark, "topic-write")
    msgs.select("key", "value", part.alias("partition"), F.spark_partition_id().alias("_task"),
                F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    stored = spark.read.parquet(path)
    share = ["partition", "_task"]
    before = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(*[F.when(F.col("partition") == p, F.lit(start)) for p, start in starts.items()], F.lit(0))
    shares = stored.groupBy(*share).agg(F.count("*").alias("n")).select(
        *share, (first + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("_start"))
    row = F.row_number().over(Window.partitionBy(*share).orderBy("_row"))
    return stored.withColumn("_n", row).join(shares, share).select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.col("_start") + F.col("_n") - 1).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publish_stream(stream: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                   path: str | None = None, trigger: str | None = "5 seconds",
                   available_now: bool = False, partitions: int = 8, state_partitions: int | None = None):
    """Start a stream that appends its (key, value) rows to a topic, at least once.

    Offsets and progress live in ``checkpoint``; a restart resumes from it. An archived
    folder knows the batches of each checkpoint, so a batch run again adds no record.
    """
    msgs = stream.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    writer = msgs.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    if servers:
        return start_stream(writer.format("kafka").option("kafka.bootstrap.servers", servers)
                            .option("topic", topic), stream.sparkSession, state_partitions)
    if not path:
        raise ValueError("give Kafka servers or an archived topic path")

    stream_id = f"{zlib.crc32(checkpoint.encode()):08x}"

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch, topic, path=path, partitions=partitions, batch=f"{stream_id}-{batch_id}")

    return start_stream(writer.foreachBatch(append_batch), stream.sparkSession, state_partitions)
