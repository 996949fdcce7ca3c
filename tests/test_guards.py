"""Scale guards: size-checked broadcasts and spreading of under-split scans."""

from __future__ import annotations

import contextlib
import io

from cardpulse.operators.lookups import bounded_broadcast
from cardpulse.operators.records import spread_thin_scan


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_within_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "broadcast" in str(bounded_broadcast(small, 100)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(bounded_broadcast(big, 100)._jdf.queryExecution().logical()).lower()


def test_spread_only_when_the_scan_is_under_split(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    rows = spark.range(4000).selectExpr("CAST(id % 3 AS INT) AS partition", "id AS offset", "CAST(CAST(id AS STRING) AS BINARY) AS value")
    thin, wide = str(tmp_path / "thin"), str(tmp_path / "wide")
    rows.coalesce(1).write.parquet(thin)
    rows.repartition(parallelism * 2).write.parquet(wide)
    thin_df = spark.read.parquet(thin)
    wide_df = spark.read.parquet(wide)
    assert "Exchange hashpartitioning(partition" in plan_of(spread_thin_scan(thin_df))
    assert spread_thin_scan(wide_df) is wide_df
    assert spread_thin_scan(thin_df).count() == 4000
