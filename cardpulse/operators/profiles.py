"""Profiles of topic records: offset coverage and producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .records import distinct_records


def offset_gaps(topic: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, missing offsets and stored copies.

    Counted per (partition, offset) first, then per partition, so a partition's
    offsets are spread over many tasks instead of one distinct-set per partition.
    """
    per_offset = topic.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    agg = per_offset.groupBy("partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("n") - 1).cast("bigint").alias("copies"),
    )
    return agg.select("partition", "min_offset", "max_offset", "records",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                      "copies")


def retry_suspects(topic: DataFrame) -> DataFrame:
    """Values held by two or more distinct records, with first and last broker time.

    Two passes keep the large shuffles narrow: records are first grouped by a
    64-bit hash and length of their value (16 bytes per record), and only records
    whose hash group holds two or more records are re-read and grouped by their
    exact bytes, so hash collisions never merge different values.
    """
    rows = topic.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "partition", "offset", "value", "timestamp",
        F.xxhash64("value").alias("h"), F.length("value").alias("len"))
    fingerprints = distinct_records(rows.select("partition", "offset", "h", "len"))
    candidates = (fingerprints.groupBy("h", "len").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= 2).select("h", "len"))
    suspects = distinct_records(rows.join(candidates, ["h", "len"], "left_semi")
                                .select("partition", "offset", "value", "timestamp"))
    return (suspects.groupBy("value").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
        .where(F.col("records") >= 2))
