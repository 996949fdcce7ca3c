"""Loading the job's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters reach the scan.

    ``spread`` hash-distributes the rows when the files give fewer splits than the
    cluster has cores (see ``operators.records.spread_thin_scan``), for jobs whose
    per-row work (JSON parsing) outweighs one shuffle of the raw rows.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if spread:
        from .operators.records import spread_thin_scan
        df = spread_thin_scan(df)
    return df
