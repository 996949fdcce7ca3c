"""Structured Streaming jobs built from the batch operators.

Every job takes a streaming DataFrame of topic records (see
``cardpulse.sources.topics.read_topic_stream``), its own checkpoint folder and
a trigger. ``available_now=True`` processes what is there and stops, which is
how backfills and tests run the same code; restarting on the same checkpoint
resumes offsets and state without counting anything twice.

Records must come once each, as Kafka delivers them. An archived topic that can hold stored
copies goes through ``start_record_copy`` first; all other jobs then follow its clean copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.schemas import TOPIC_RECORD_SCHEMA
from ..operators import reports
from ..operators.decode import decode_transactions
from ..operators.enrich import feed_messages, to_points
from ..operators.records import RECORD_KEY
from ..session import start_stream
from ..sinks.topics import publish_stream
from ..storage import write_once
from .once import new_records
from .updates import store_update

REPORT_KEY = ["start", "Card_type", "State"]

# State store for stateful streams: RocksDB keeps state off the JVM heap and
# checkpoints it incrementally, so a report that keeps every window can grow
# past executor memory. Spark stores the choice in the checkpoint, so a
# restarted query keeps the store it started with.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_state_store(spark: SparkSession, provider: str | None = ROCKSDB_PROVIDER) -> None:
    """Choose the state store for queries started from now on (None keeps the session's)."""
    if provider:
        spark.conf.set(STATE_STORE_KEY, provider)
        if provider == ROCKSDB_PROVIDER:
            # Commit only the changes of each batch; snapshots are made in the background.
            spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _trigger(writer, trigger: str | None, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)


def start_window_report(records: DataFrame, updates_path: str, checkpoint: str,
                        trigger: str = "60 seconds", available_now: bool = False,
                        watermark: str | None = None, state_store: str | None = ROCKSDB_PROVIDER,
                        state_partitions: int | None = None, merge_every: int | None = 100) -> StreamingQuery:
    """Running five-minute spend report per tier and state, stored as updates per trigger.

    Update mode: each trigger stores only the groups it changed, as running
    totals, under ``<updates_path>/batch_id=<id>``. A batch replayed after a failure
    finds its folder committed and writes nothing again, so stored updates stay exact. After every
    ``merge_every`` triggers they are merged, so that ``updates.current_rows`` opens few of them.
    Without ``watermark`` every window stays in state and a row of any lateness still revises its window.
    """
    rows = decode_transactions(records, ["card_type", "state", "gender", "amount", "txn_datetime"], dedupe=False)
    use_state_store(records.sparkSession, state_store)
    report = reports.spend_report(rows, watermark=watermark)

    def store(batch: DataFrame, batch_id: int) -> None:
        store_update(batch, batch_id, updates_path.rstrip("/"), REPORT_KEY, merge_every)

    writer = (report.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    return start_stream(_trigger(writer, trigger, available_now), records.sparkSession, state_partitions)


def start_watermarked_report(records: DataFrame, out_path: str, checkpoint: str, watermark: str = "10 minutes",
                             trigger: str = "60 seconds", available_now: bool = False,
                             state_store: str | None = ROCKSDB_PROVIDER,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Five-minute report that drops rows later than ``watermark`` and emits each window once,
    when it closes; closed windows leave the state store.

    One event-time watermark serves both stateful steps: stored copies of a record
    share their event time, so they are dropped within the same watermark.
    """
    use_state_store(records.sparkSession, state_store)
    rows = decode_transactions(records, ["card_type", "state", "gender", "amount", "txn_datetime"], dedupe=False)
    timed = (rows.where(F.col("txn_datetime").isNotNull()).withWatermark("txn_datetime", watermark)
             .dropDuplicatesWithinWatermark(RECORD_KEY))
    report = reports.window_report(reports.windowed_spend(timed))
    writer = (report.writeStream.outputMode("append").format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    return start_stream(_trigger(writer, trigger, available_now), records.sparkSession, state_partitions)


def start_enriched_feed(records: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                        path: str | None = None, trigger: str = "5 seconds",
                        available_now: bool = False) -> StreamingQuery:
    """Publish one keyed feed message per raw transaction record, none filtered (at least once)."""
    rows = decode_transactions(records, ["card_no", "gender", "card_type", "state", "txn_datetime", "amount",
                                         "expense_type"], keep=[], dedupe=False)
    return publish_stream(feed_messages(rows), topic, checkpoint, servers=servers, path=path,
                          trigger=trigger, available_now=available_now)


def start_points_writer(feed_records: DataFrame, store_path: str, checkpoint: str, trigger: str = "5 seconds",
                        available_now: bool = False) -> StreamingQuery:
    """Store every feed message that is a JSON object as a point, partitioned by measurement and date.

    The file sink commits each batch once through its own log, so a restart
    neither loses nor repeats points.
    """
    objects = feed_records.select("value").where(F.ltrim(F.col("value").cast("string"), F.lit(" \t\r\n")).startswith("{"))
    points = to_points(objects).where(F.col("fields").isNotNull())
    out = points.select("measurement", "time", "tags", "fields", F.to_date("time").alias("date"))
    writer = (out.writeStream.outputMode("append").format("parquet").option("path", store_path)
              .option("checkpointLocation", checkpoint).partitionBy("measurement", "date"))
    return run_trigger(writer, trigger, available_now)


def start_record_copy(records: DataFrame, out_path: str, checkpoint: str, trigger: str = "5 seconds",
                      available_now: bool = False, drop_copies: bool = True) -> StreamingQuery:
    """Deliver each topic record once into a folder in the topic record layout, which other streams can follow.

    Stored copies of a record are dropped however far apart they come. What was delivered is
    remembered as offset ranges beside the checkpoint; no record has state of its own.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_path.rstrip('/')}/batch_id={batch_id}"
        if drop_copies:
            new_records(batch, batch_id, f"{checkpoint.rstrip('/')}-offsets", path)
        else:
            write_once(batch, path)

    writer = (records.select(*[f.name for f in TOPIC_RECORD_SCHEMA]).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(store))
    return run_trigger(writer, trigger, available_now)


def run_trigger(writer, trigger: str | None, available_now: bool) -> StreamingQuery:
    """Start a stream without state on a fixed trigger, or as a run over what is there."""
    return _trigger(writer, trigger, available_now).start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
