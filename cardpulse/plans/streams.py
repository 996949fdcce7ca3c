"""Streaming jobs over the topic tables, run to completion on what is there.

Each job reads its topic as a stream, runs with an ``availableNow`` trigger (the
production jobs use the fixed triggers of ``cardpulse.streaming.jobs``), and
returns what its sink holds afterwards. Checkpoints and outputs live in a new
folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.json_codec import one_json_value
from ..operators.enrich import to_points as make_points
from ..operators.bursts import SESSION_KEY
from ..operators.records import RECORD_KEY, distinct_records
from ..operators.reports import REPORT_COLUMNS
from ..session import use_job_settings, work_dir
from ..sinks.timeseries import read_points, write_points
from ..sinks.topics import publish
from ..sources.topics import RECORD_COLUMNS, read_topic_stream
from ..storage import is_folder, write_once
from ..streaming import cards as card_streams, generator, jobs
from ..streaming.updates import current_rows
from ..tables import read_table
from .transactions import DECODED_MESSAGES_SQL


# DuckDB reference SQL: one window over each card.
CARD_SESSIONS_SQL = "WITH " + DECODED_MESSAGES_SQL + """, marked AS (
  SELECT *, CASE WHEN txn_datetime - lag(txn_datetime) OVER c <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
  FROM decoded WHERE card_no IS NOT NULL AND txn_datetime IS NOT NULL
  WINDOW c AS (PARTITION BY card_no ORDER BY txn_datetime, "partition", "offset")
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY card_no ORDER BY txn_datetime, "partition", "offset") AS number FROM marked
)
SELECT card_no, min(txn_datetime) AS session_start, max(txn_datetime) AS session_end, count(*) AS transactions,
       CAST(sum(amount) AS BIGINT) AS "Amount"
FROM numbered GROUP BY card_no, number"""

TEST_CHARGES_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT l."partition", l."offset", l.card_no, l.txn_datetime, l.amount, count(*) AS test_charges, max(t.txn_datetime) AS last_test
FROM decoded l JOIN decoded t ON t.card_no = l.card_no AND t.amount BETWEEN 1 AND 500
 AND t.txn_datetime BETWEEN l.txn_datetime - INTERVAL 600 SECOND AND l.txn_datetime - INTERVAL 1 SECOND
WHERE l.amount >= 10000 GROUP BY ALL"""


def topic_records(spark: SparkSession, tables_dir: str, table: str = "txn_topic",
             max_per_trigger: int | None = None) -> DataFrame:
    """A topic table as a stream, stored as one file or as a folder of part files."""
    use_job_settings(spark)
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return read_topic_stream(spark, table, path=path, max_per_trigger=max_per_trigger)
    # A stream reads folders only, so a single file is picked out of the one it lies in.
    return read_topic_stream(spark, table, path=tables_dir, file_pattern=f"{table}.parquet", max_per_trigger=max_per_trigger)


def clean_records(spark: SparkSession, tables_dir: str, root: str, table: str = "txn_topic",
                  max_per_trigger: int | None = None) -> DataFrame:
    """A topic table as a stream of its records, each once: the copy under ``<root>/records``, brought up to date first."""
    records = topic_records(spark, tables_dir, table, max_per_trigger)
    jobs.run_until_done(jobs.start_record_copy(records, f"{root}/records", f"{root}/records-checkpoint", available_now=True))
    return read_topic_stream(spark, table, path=f"{root}/records", max_per_trigger=max_per_trigger)


def _state_partitions(spark: SparkSession) -> int:
    """State partitions of a new stateful stream: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def topic_stream_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      max_per_trigger: int | None = None) -> DataFrame:
    """Each raw transaction record once, delivered by a stream into a table."""
    root = out_dir or work_dir(spark, "topic-scan")
    clean_records(spark, tables_dir, root, max_per_trigger=max_per_trigger)
    return spark.read.parquet(f"{root}/records").select(*RECORD_COLUMNS)


def _run_report(spark: SparkSession, tables_dir: str, root: str, max_per_trigger: int | None = None) -> str:
    """Bring the running report up to date; the folder of its updates."""
    records = clean_records(spark, tables_dir, root, max_per_trigger=max_per_trigger)
    jobs.run_until_done(jobs.start_window_report(records, f"{root}/updates", f"{root}/checkpoint", available_now=True,
                                                 state_partitions=_state_partitions(spark)))
    return f"{root}/updates"


def update_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_per_trigger: int | None = None) -> DataFrame:
    """Window-report rows each trigger changed, tagged with the trigger's batch id."""
    return spark.read.parquet(_run_report(spark, tables_dir, out_dir or work_dir(spark, "report-updates"), max_per_trigger))


def stream_window_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_per_trigger: int | None = None) -> DataFrame:
    """Running five-minute spend report; the final result is the last update per key."""
    updates = _run_report(spark, tables_dir, out_dir or work_dir(spark, "stream-report"), max_per_trigger)
    return current_rows(spark, updates, jobs.REPORT_KEY).select(*REPORT_COLUMNS)


def stream_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  max_per_trigger: int | None = None) -> DataFrame:
    """Run the report stream, stop, and restart it on the same checkpoint.

    The restart resumes from the stored offsets and state, so it adds nothing
    already counted; the result is the last update per key after both runs.
    """
    root = out_dir or work_dir(spark, "stream-resume")
    _run_report(spark, tables_dir, root, max_per_trigger)
    return stream_window_report(spark, tables_dir, root, max_per_trigger)


def watermarked_window_report(spark: SparkSession, tables_dir: str, watermark: str = "10 minutes",
                              out_dir: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Five-minute report that drops rows later than the watermark and emits closed windows."""
    root = out_dir or work_dir(spark, "watermarked-report")
    jobs.run_until_done(jobs.start_watermarked_report(topic_records(spark, tables_dir, max_per_trigger=max_per_trigger), f"{root}/report",
                                                      f"{root}/checkpoint", watermark=watermark,
                                                      available_now=True,
                                                      state_partitions=_state_partitions(spark)))
    return spark.read.parquet(f"{root}/report")


def stream_enriched_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_per_trigger: int | None = None) -> DataFrame:
    """Feed messages published by the enrichment stream, read back from the feed topic."""
    root = out_dir or work_dir(spark, "enriched-feed")
    records = clean_records(spark, tables_dir, root, max_per_trigger=max_per_trigger)
    jobs.run_until_done(jobs.start_enriched_feed(records, "txn-enriched", f"{root}/checkpoint", path=f"{root}/topic",
                                                 available_now=True))
    return spark.read.parquet(f"{root}/topic").select(F.col("key").cast("string").alias("key"),
                                                      F.col("value").cast("string").alias("value"))


def feed_to_timeseries(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_per_trigger: int | None = None) -> DataFrame:
    """Points stored by the feed-to-time-series stream, one per JSON-object feed message."""
    root = out_dir or work_dir(spark, "feed-points")
    records = clean_records(spark, tables_dir, root, "feed_topic", max_per_trigger)
    jobs.run_until_done(jobs.start_points_writer(records, f"{root}/points", f"{root}/checkpoint", available_now=True))
    return read_points(spark, f"{root}/points").select("measurement", "time", "tags", "fields")


def timeseries_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the feed's points to a store partitioned by measurement and date; read it back."""
    use_job_settings(spark)
    path = f"{out_dir or work_dir(spark, 'points')}/points"
    raw = read_table(spark, tables_dir, "feed_topic", spread=True).select("partition", "offset", "value")
    valid_json = F.try_parse_json(one_json_value(F.col("value").cast("string"))).isNotNull()
    points = make_points(distinct_records(raw, keep_if=valid_json))
    write_points(points, path)
    return read_points(spark, path)


def topic_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each feed record's (key, value) to a topic and read the topic back."""
    use_job_settings(spark)
    path = f"{out_dir or work_dir(spark, 'publish')}/topic"
    msgs = distinct_records(read_table(spark, tables_dir, "feed_topic", spread=True)
                            .select("partition", "offset", "key", "value"))
    publish(msgs, "txn-enriched", path=path)
    return spark.read.parquet(path).select("key", "value")


def generated_history(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """As many generated transactions as the raw topic has records, from the generator stream at full speed."""
    return synth_transaction_stream(spark, tables_dir, read_table(spark, tables_dir, "txn_topic").count(), seed=seed, throttle=False)


def stream_card_sessions(spark: SparkSession, tables_dir: str, pause_seconds: int = 600, out_dir: str | None = None,
                         max_per_trigger: int | None = None) -> DataFrame:
    """Each card's bursts of use, as the session stream leaves them."""
    root = out_dir or work_dir(spark, "card-sessions")
    records = clean_records(spark, tables_dir, root, max_per_trigger=max_per_trigger)
    jobs.run_until_done(card_streams.start_card_sessions(records, f"{root}/sessions", f"{root}/checkpoint", pause_seconds, available_now=True))
    sessions = current_rows(spark, f"{root}/sessions", SESSION_KEY)
    return sessions.where("NOT withdrawn").select("card_no", "session_start", "session_end", "transactions", "Amount")


def stream_test_charges(spark: SparkSession, tables_dir: str, small: int = 500, large: int = 10_000, span_seconds: int = 600,
                        out_dir: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Large charges that follow a small one on the same card within the span, as the alert stream leaves them."""
    root = out_dir or work_dir(spark, "test-charges")
    records = clean_records(spark, tables_dir, root, max_per_trigger=max_per_trigger)
    jobs.run_until_done(card_streams.start_test_charge_alerts(records, f"{root}/alerts", f"{root}/checkpoint", small, large,
                                                              span_seconds, available_now=True))
    return current_rows(spark, f"{root}/alerts", RECORD_KEY).drop("batch_id")


def synth_transaction_stream(spark: SparkSession, tables_dir: str, n: int, rate: float = 10.0, throttle: bool = True,
                             seed: int = 7, start: str = "2026-03-02 00:00:00", out_dir: str | None = None,
                             rows_per_batch: int | None = None) -> DataFrame:
    """Generated transactions from an endless stream, stopped once ids reach n.

    Event times lie 1/rate apart from ``start``. Rows come at ``rate`` per second of clock time or,
    without ``throttle``, as fast as they compute.
    """
    use_job_settings(spark)
    root = out_dir or work_dir(spark, "txn-stream")
    stream = generator.transaction_stream(spark, read_table(spark, tables_dir, "cards"),
                                          read_table(spark, tables_dir, "expense_ranges"), rate=rate,
                                          seed=seed, start=start,
                                          rows_per_batch=None if throttle else rows_per_batch or max(1, min(n, 1_000_000)))
    highest = {"id": -1}

    def store(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/rows/batch_id={batch_id}"
        write_once(batch, path)
        # The highest id comes from the stored batch, not from generating it again.
        top = spark.read.parquet(path).agg(F.max("id")).first()[0]
        if top is not None:
            highest["id"] = max(highest["id"], top)

    query = (stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(processingTime=generator.trigger_interval(rate) if throttle else "0 seconds").start())
    try:
        while highest["id"] < n - 1 and query.isActive:
            query.awaitTermination(0.5)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()
    return spark.read.parquet(f"{root}/rows").where(F.col("id") < n).drop("batch_id")
