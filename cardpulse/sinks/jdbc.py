"""Appending rows to SQL tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, url: str, table: str = "TRANSACTION_DETAIL", batch_size: int = 10_000,
                properties: dict | None = None) -> None:
    """Append rows in batches, creating the table when absent. Rows have no id, so a
    re-run appends them again (at-least-once)."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
