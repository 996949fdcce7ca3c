"""Writers: archived topics, transaction logs, time-series points, CSV by header."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from cardpulse.operators.profiles import offset_gaps
from cardpulse.plans.quality import unique_key_gate
from cardpulse.sinks.timeseries import read_points, write_points
from cardpulse.sinks.topics import publish
from cardpulse.sources.topics import read_topic
from cardpulse.storage import write_once


def test_archived_topic_offsets_rise_across_writes(spark, tmp_path):
    path = str(tmp_path / "topic")
    msgs = spark.createDataFrame([(None, b"v1"), (b"k", b"v2"), (None, b"v1")], "key binary, value binary")
    publish(msgs, "t", path=path)
    publish(msgs, "t", path=path)
    rows = read_topic(spark, "t", path=path).collect()
    assert len(rows) == 6 and len({(r["partition"], r["offset"]) for r in rows}) == 6
    ends = {r["partition"]: r[1] for r in spark.read.parquet(f"{path}/write=000000000000").groupBy("partition").agg(F.max("offset")).collect()}
    second = spark.read.parquet(f"{path}/write=000000000001").groupBy("partition").agg(F.min("offset")).collect()
    assert {r["partition"]: r[1] - 1 for r in second} == ends
    assert sorted((r["key"] or b"", r["value"]) for r in rows) == sorted([(b"", b"v1"), (b"k", b"v2"), (b"", b"v1")] * 2)


def test_points_store_partitions_by_measurement_and_date(spark, tmp_path):
    feed = spark.createDataFrame([('{"Datetime":"2024-01-01T10:04:59.000Z","Revenue":"200"}',), ('{"Male":1}',)],
                                 "value string")
    from cardpulse.operators.enrich import to_points
    path = str(tmp_path / "points")
    write_points(to_points(feed), path)
    write_points(to_points(feed), path)
    stored = read_points(spark, path).collect()
    assert len(stored) == 4
    assert {str(r["date"]) for r in stored} == {"2024-01-01", "None"}
    assert (tmp_path / "points" / "measurement=transaction_details" / "date=2024-01-01").is_dir()


def test_archived_offsets_are_dense_and_a_repeated_batch_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "topic")
    msgs = spark.range(0, 200, 1, 5).select(F.lit(None).cast("binary").alias("key"),
                                            F.col("id").cast("string").cast("binary").alias("value"))
    publish(msgs, "t", path=path)
    publish(msgs, "t", path=path, batch="s-0")
    publish(msgs, "t", path=path, batch="s-0")
    publish(msgs.limit(1), "t", path=path, batch="s-1")
    publish(msgs, "t", path=path, batch="s-10")
    gaps = offset_gaps(read_topic(spark, "t", path=path)).collect()
    assert sum(r["records"] for r in gaps) == 601
    assert all(r["min_offset"] == r["missing"] == r["copies"] == 0 for r in gaps)


def test_a_write_that_broke_off_is_not_doubled(spark, tmp_path):
    path = str(tmp_path / "out" / "batch_id=0")
    rows = spark.range(10)
    rows.write.parquet(str(tmp_path / "out" / "_attempt-broken"))
    assert write_once(rows, path) and not write_once(rows, path)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
