"""Topic readers.

A topic is read either from a Kafka cluster (the ``kafka`` source, which needs
the Spark Kafka connector on the classpath) or from a folder of Parquet files in
the same record layout (key, value, topic, partition, offset, timestamp,
timestampType), which is how topics are archived, replayed and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.schemas import TOPIC_RECORD_SCHEMA

# Record columns delivered to jobs.
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_topic(spark: SparkSession, topic: str, servers: str | None = None, path: str | None = None,
               starting: str = "earliest", ending: str = "latest", options: dict | None = None) -> DataFrame:
    """Bounded read of a whole topic (a backfill), from Kafka or from an archived folder."""
    if servers:
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", starting)
                  .option("endingOffsets", ending))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if not path:
        raise ValueError("give Kafka servers or an archived topic path")
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, topic: str, servers: str | None = None,
                      path: str | None = None, starting: str = "earliest",
                      max_per_trigger: int | None = None, file_pattern: str | None = None,
                      options: dict | None = None) -> DataFrame:
    """Subscribe to a topic as a stream; lost offsets are tolerated, not fatal.

    ``max_per_trigger`` caps records (Kafka) or files (archived folder) per
    micro-batch. ``file_pattern`` picks the topic's files inside a shared folder.
    """
    if servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", starting)
                  .option("failOnDataLoss", "false"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    else:
        if not path:
            raise ValueError("give Kafka servers or an archived topic path")
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet").option("path", path)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        if file_pattern:
            reader = reader.option("pathGlobFilter", file_pattern)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
