"""Streaming jobs: restarts, late rows, copies, and equality with the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardpulse.operators import reports
from cardpulse.operators.decode import decode_transactions
from cardpulse.operators.enrich import feed_messages
from cardpulse.sources.topics import read_topic_stream
from cardpulse.streaming import jobs, once
from cardpulse.streaming.updates import current_rows, merge_updates

from helpers import message, topic_rows
from test_reports import CASE, EXPECTED


def test_window_report_resumes_across_restarts(spark, tmp_path):
    topic, updates, checkpoint = str(tmp_path / "topic"), str(tmp_path / "updates"), str(tmp_path / "ck")
    batches = [CASE[:4], CASE[4:5], CASE[5:]]
    offset = 0
    for values in batches:
        topic_rows(spark, values, start_offset=offset).write.mode("append").parquet(topic)
        offset += len(values)
        records = read_topic_stream(spark, "txn-raw", path=topic)
        jobs.run_until_done(jobs.start_window_report(records, updates, checkpoint, available_now=True))
    # A restart with nothing new adds no update.
    stored_before = spark.read.parquet(updates).count()
    jobs.run_until_done(jobs.start_window_report(read_topic_stream(spark, "txn-raw", path=topic), updates,
                                                 checkpoint, available_now=True))
    stored = spark.read.parquet(updates)
    assert stored.count() == stored_before
    final = current_rows(spark, updates, jobs.REPORT_KEY).select(*reports.REPORT_COLUMNS)
    assert {tuple(r) for r in final.collect()} == EXPECTED
    late = stored.where((F.col("start") == "2024-01-01 10:00:00") & (F.col("State") == "Kerala"))
    assert sorted((r["batch_id"], r["Amount"]) for r in late.collect())[-1][1] == 357


def test_stream_drops_stored_copies_but_keeps_retries(spark, tmp_path):
    topic = str(tmp_path / "topic")
    first = topic_rows(spark, CASE[:2])
    first.unionByName(first).unionByName(topic_rows(spark, CASE[:1], start_offset=2)).write.parquet(topic)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_until_done(jobs.start_record_copy(read_topic_stream(spark, "txn-raw", path=topic), out, checkpoint,
                                               available_now=True))
    assert spark.read.parquet(out).count() == 3


def test_enriched_feed_stream_equals_batch(spark, tmp_path):
    topic = str(tmp_path / "topic")
    values = CASE + [b"not json", None]
    topic_rows(spark, values).write.parquet(topic)
    feed_path, checkpoint = str(tmp_path / "feed"), str(tmp_path / "ck")
    jobs.run_until_done(jobs.start_enriched_feed(read_topic_stream(spark, "txn-raw", path=topic), "txn-enriched",
                                                 checkpoint, path=feed_path, available_now=True))
    streamed = spark.read.parquet(feed_path)
    assert streamed.select("partition", "offset").distinct().count() == len(values)
    batch = feed_messages(decode_transactions(topic_rows(spark, values)))
    as_text = streamed.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    assert sorted(map(tuple, as_text.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_points_stream_skips_non_objects(spark, tmp_path):
    topic = str(tmp_path / "feed")
    values = ['{"Datetime":"2024-01-01T10:04:59.000Z","Male":1,"Revenue":"200"}', '{"Male":0}', "beat", "[1]"]
    topic_rows(spark, values, topic="txn-enriched").write.parquet(topic)
    store, checkpoint = str(tmp_path / "points"), str(tmp_path / "ck")
    jobs.run_until_done(jobs.start_points_writer(read_topic_stream(spark, "txn-enriched", path=topic), store,
                                                 checkpoint, available_now=True))
    points = spark.read.parquet(store).select("measurement", "time", "date",
                                              F.to_json("fields").alias("f")).collect()
    assert len(points) == 2 and {p["measurement"] for p in points} == {"transaction_details"}
    dated = [p for p in points if p["time"] is not None][0]
    assert str(dated["date"]) == "2024-01-01" and '"Revenue":"200"' in dated["f"]
    assert [p["date"] for p in points if p["time"] is None] == [None]


def test_watermarked_report_drops_very_late_rows(spark, tmp_path):
    topic, out, checkpoint = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ck")
    early = [message(card_type="Gold", state="K", gender="M", amount=1, txn_datetime="2024-01-01 10:00:00")]
    later = [message(card_type="Gold", state="K", gender="M", amount=1, txn_datetime="2024-01-01 12:00:00")]
    too_late = [message(card_type="Gold", state="K", gender="M", amount=5, txn_datetime="2024-01-01 10:01:00")]
    closing = [message(card_type="Gold", state="K", gender="M", amount=1, txn_datetime="2024-01-01 14:00:00")]
    offset = 0
    for values in (early, later, too_late, closing):
        topic_rows(spark, values, start_offset=offset).write.mode("append").parquet(topic)
        offset += 1
        jobs.run_until_done(jobs.start_watermarked_report(read_topic_stream(spark, "txn-raw", path=topic), out,
                                                          checkpoint, watermark="10 minutes", available_now=True))
    rows = {r["start"]: r["Amount"] for r in spark.read.parquet(out).collect()}
    assert rows["2024-01-01 10:00:00"] == 1


def test_replayed_batch_is_written_once(spark, tmp_path):
    from cardpulse.storage import write_once
    path = str(tmp_path / "batch_id=3")
    rows = spark.range(5)
    assert write_once(rows, path) is True
    assert write_once(rows, path) is False
    assert spark.read.parquet(path).count() == 5


def test_records_per_trigger_can_be_capped(spark, tmp_path):
    topic, out, checkpoint = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(3):
        topic_rows(spark, CASE[i * 2:i * 2 + 2], start_offset=i * 2).coalesce(1).write.mode("append").parquet(topic)
    records = read_topic_stream(spark, "txn-raw", path=topic, max_per_trigger=1)
    query = jobs.start_record_copy(records, out, checkpoint, available_now=True)
    jobs.run_until_done(query)
    batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 3 and spark.read.parquet(out).count() == 6


def test_copy_dedupe_can_be_turned_off(spark, tmp_path):
    topic = str(tmp_path / "topic")
    first = topic_rows(spark, CASE[:2])
    first.unionByName(first).write.parquet(topic)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_until_done(jobs.start_record_copy(read_topic_stream(spark, "txn-raw", path=topic), out, checkpoint,
                                               available_now=True, drop_copies=False))
    assert spark.read.parquet(out).count() == 4


def test_feed_stream_chains_into_points_stream(spark, tmp_path):
    raw, feed, points = str(tmp_path / "raw"), str(tmp_path / "feed"), str(tmp_path / "points")
    topic_rows(spark, CASE[:4]).write.parquet(raw)
    jobs.run_until_done(jobs.start_enriched_feed(read_topic_stream(spark, "txn-raw", path=raw), "txn-enriched",
                                                 str(tmp_path / "ck1"), path=feed, available_now=True))
    topic_rows(spark, CASE[4:6], start_offset=4).write.mode("append").parquet(raw)
    jobs.run_until_done(jobs.start_enriched_feed(read_topic_stream(spark, "txn-raw", path=raw), "txn-enriched",
                                                 str(tmp_path / "ck1"), path=feed, available_now=True))
    jobs.run_until_done(jobs.start_points_writer(read_topic_stream(spark, "txn-enriched", path=feed), points,
                                                 str(tmp_path / "ck2"), available_now=True))
    stored = spark.read.parquet(points)
    assert stored.count() == 6
    assert stored.where(F.col("time").isNull()).count() == 0


def test_no_record_is_lost_over_many_triggers(spark, tmp_path):
    """Partitions whose broker times lie days apart, one file per trigger, some records stored twice."""
    import datetime as dt

    from cardpulse.plans import streams, transactions

    table = str(tmp_path / "txn_topic.parquet")
    for partition, days in enumerate((3, 0, 2)):
        rows = topic_rows(spark, CASE, partition=partition, broker_time=dt.datetime(2024, 1, 1) + dt.timedelta(days=days))
        rows.unionByName(rows.limit(1)).coalesce(1).write.mode("append").parquet(table)
    scanned = streams.topic_stream_scan(spark, str(tmp_path), max_per_trigger=1)
    assert scanned.count() == 3 * len(CASE)
    report = streams.stream_window_report(spark, str(tmp_path), max_per_trigger=1)
    batch = transactions.window_report(spark, str(tmp_path))
    assert sorted(map(tuple, report.collect()), key=str) == sorted(map(tuple, batch.select(report.columns).collect()), key=str)


def test_ranges_of_a_gapless_topic_stay_flat(spark, tmp_path):
    """Three partitions over many triggers; every trigger also brings copies of the oldest records."""
    ledger, delivered = str(tmp_path / "ledger"), []
    schema = "partition int, offset bigint, value string"
    for trigger in range(6):
        offsets = [*range(trigger * 50, trigger * 50 + 50), *range(5)]
        batch = spark.createDataFrame([(p, o, "x") for p in range(3) for o in offsets], schema)
        for _ in range(2):  # a batch that runs again gives the same records
            fresh = sorted((r.partition, r.offset) for r in once.new_records(batch, trigger, ledger).collect())
        delivered += fresh
        assert spark.read.parquet(f"{ledger}/through={trigger}").count() == 3
    assert sorted(delivered) == [(p, o) for p in range(3) for o in range(300)]


def test_ranges_come_from_the_stored_copy_not_from_the_topic(spark, tmp_path):
    """Two triggers of five rows with copies inside and across them; a counter tells how often topic rows are read."""
    ledger, read = str(tmp_path / "ledger"), spark.sparkContext.accumulator(0)
    schema = "partition int, offset bigint, value string"

    def counted(row):
        read.add(1)
        return row

    for trigger, offsets in enumerate(([0, 1, 1, 2, 7], [2, 3, 7, 8, 8])):
        rows = spark.sparkContext.parallelize([(0, o, None if o == 1 else "x") for o in offsets], 2).map(counted)
        once.new_records(spark.createDataFrame(rows, schema), trigger, ledger, str(tmp_path / f"records/batch_id={trigger}"))
        # A later trigger also looks up which earlier ranges lie near its rows.
        assert read.value == (5, 15)[trigger]
    assert sorted(r.offset for r in spark.read.parquet(str(tmp_path / "records")).collect()) == [0, 1, 2, 3, 7, 8]
    assert sorted((r["first"], r["last"]) for r in spark.read.parquet(f"{ledger}/through=1").collect()) == [(0, 3), (7, 8)]


def test_ranges_equal_brute_force(spark):
    import random
    rng, schema = random.Random(4), "partition int, offset bigint"
    old, new = ({(rng.randrange(2), rng.randrange(90)) for _ in range(n)} for n in (70, 60))
    ranges = once.offset_ranges(spark.createDataFrame(sorted(old) * 2, schema), block=7)
    covered = [(r.partition, o) for r in ranges.collect() for o in range(r["first"], r["last"] + 1)]
    assert sorted(covered) == sorted(old)
    assert not {(r.partition, r["last"] + 1) for r in ranges.collect()} & old
    fresh = once.outside_ranges(spark.createDataFrame(sorted(new), schema), ranges, block=7)
    assert {tuple(r) for r in fresh.collect()} == new - old


def test_merged_updates_change_no_result(spark, tmp_path):
    topic, updates, checkpoint = str(tmp_path / "topic"), str(tmp_path / "updates"), str(tmp_path / "ck")
    for i, value in enumerate(CASE):
        topic_rows(spark, [value], start_offset=i).coalesce(1).write.mode("append").parquet(topic)

    def result():
        return {tuple(r) for r in current_rows(spark, updates, jobs.REPORT_KEY).select(*reports.REPORT_COLUMNS).collect()}

    records = read_topic_stream(spark, "txn-raw", path=topic, max_per_trigger=1)
    jobs.run_until_done(jobs.start_window_report(records, updates, checkpoint, available_now=True, merge_every=4))
    assert result() == EXPECTED
    files = current_rows(spark, updates, jobs.REPORT_KEY).inputFiles()
    assert any("_merged" in f for f in files) and not any("batch_id=0/" in f for f in files)
    (tmp_path / "updates" / "_merged" / "_attempt-unfinished").mkdir()  # a merge that is under way
    assert result() == EXPECTED
    merge_updates(spark, updates, jobs.REPORT_KEY)
    assert result() == EXPECTED and not merge_updates(spark, updates, jobs.REPORT_KEY)
