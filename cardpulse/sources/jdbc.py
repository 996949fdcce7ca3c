"""Parallel scans of SQL tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_in_ranges(spark: SparkSession, url: str, table: str, column: str, lower: str, upper: str,
                         partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a whole table as ``partitions`` parallel range queries on ``column``.

    The bounds only shape the ranges; rows outside them still land in the first
    or last range, so nothing is lost. A date or timestamp column works when the
    table has no numeric id.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
