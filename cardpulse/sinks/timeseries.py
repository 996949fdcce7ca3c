"""Time-series point store: a table partitioned by measurement and UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_points(points: DataFrame, path: str) -> None:
    """Append points (measurement, time, tags, fields) to the store, creating it if absent.

    Partitioned by measurement and UTC date, so dashboards over a measurement and
    a date range read only those folders. Appending the same points twice stores
    them twice.
    """
    (points.select("measurement", "time", "tags", "fields", F.to_date("time").alias("date"))
     .write.mode("append").partitionBy("measurement", "date").parquet(path))


def read_points(spark, path: str) -> DataFrame:
    """The stored points with their partition columns."""
    return spark.read.parquet(path).select("measurement", "time", "tags", "fields", "date")
