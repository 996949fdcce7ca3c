"""Broadcasting lookup tables behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a lookup for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is left to the
    planner (shuffle join, or AQE's runtime broadcast when it proves small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
