"""Alerts to messages that the enriched feed lacks, found while both topics are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import parse_iso_time
from ..operators.decode import decode_transactions
from ..operators.enrich import feed_messages
from ..storage import numbered_folders, write_once
from .jobs import run_trigger
from .updates import current_rows, store_update

WINDOW_SECONDS = 300
FEED_FIELDS = ["card_no", "gender", "card_type", "state", "txn_datetime", "amount", "expense_type"]


def window_start(time: Column) -> Column:
    """Start of the epoch-aligned window that holds ``time``. It names ``time`` once, so a time read from text is parsed once."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / WINDOW_SECONDS) * WINDOW_SECONDS)


def message_sides(records: DataFrame, feed: DataFrame) -> DataFrame:
    """The feed messages that transaction records call for, and those that the feed has, in one stream."""
    def side(messages: DataFrame, time: Column, wanted: int) -> DataFrame:
        return messages.select("timestamp", window_start(time).alias("window_start"),
                               F.unhex(F.sha2(F.to_json(F.struct("key", "value")), 256)).alias("message"),
                               F.lit(wanted).alias("wanted"), F.lit(1 - wanted).alias("fed"))

    rows = decode_transactions(records, FEED_FIELDS, keep=["timestamp"], dedupe=False)
    # The value's Datetime is this time. As text, only years of four digits can be read back from the feed.
    sent_at = F.when(F.year("txn_datetime").between(0, 9999), F.col("txn_datetime"))
    called_for = side(feed_messages(rows, keep=["timestamp", "txn_datetime"]), sent_at, 1)
    found = feed.select("timestamp", F.col("key").cast("string"), F.col("value").cast("string"))
    found = found.withColumn("datetime", F.get_json_object("value", "$.Datetime"))
    return called_for.unionByName(side(found, parse_iso_time(F.col("datetime")), 0))


def message_counts(sides: DataFrame) -> DataFrame:
    """How often each message was called for and found, with the last broker time.

    Only messages with a difference keep a row of their own, with their digest as text. All others of a
    window share one without ``message``: they change no difference, whatever comes later.
    """
    def summed(rows: DataFrame, message: Column) -> DataFrame:
        return rows.groupBy("window_start", message.alias("message")).agg(
            F.sum("wanted").alias("wanted"), F.sum("fed").alias("fed"), F.max("timestamp").alias("timestamp"))

    each = summed(sides, F.col("message"))
    return summed(each, F.when(F.col("wanted") != F.col("fed"), F.lower(F.hex("message")))).withColumnRenamed("timestamp", "read_to")


def window_losses(counts: DataFrame) -> DataFrame:
    """``window_start``, the ``messages`` called for and how many are ``missing``; a surplus makes up for nothing.

    ``batch_id`` is the last trigger that brought messages of the window.
    """
    per_message = counts.groupBy("window_start", "message").agg(
        F.sum("wanted").alias("wanted"), F.sum("fed").alias("fed"), F.max("batch_id").alias("batch_id"))
    return per_message.groupBy("window_start").agg(F.sum("wanted").alias("messages"),
                                                   F.sum(F.greatest(F.col("wanted") - F.col("fed"), F.lit(0))).alias("missing"),
                                                   F.max("batch_id").alias("batch_id"))


def start_feed_loss_alerts(records: DataFrame, feed: DataFrame, alerts_path: str, checkpoint: str, delay_seconds: int = 600,
                           trigger: str = "60 seconds", available_now: bool = False, merge_every: int | None = 100) -> StreamingQuery:
    """Report every five-minute window in which the feed lacks messages that the transaction records call for.

    A window closes once broker times have passed its end by ``delay_seconds``. It is reported then,
    not before; later records on either side correct its row. Both topics must give each record once.
    """
    checkpoint = checkpoint.rstrip("/")

    def closed_by(time) -> Column:
        return F.col("window_start") + F.expr(f"INTERVAL '{WINDOW_SECONDS + int(delay_seconds)}' SECOND") < F.lit(time).cast("timestamp")

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_once(message_counts(batch), f"{checkpoint}-counts/batch_id={batch_id}")
        new = spark.read.parquet(f"{checkpoint}-counts/batch_id={batch_id}")
        clocks = numbered_folders(spark, f"{checkpoint}-clock", "batch_id=")
        earlier = max((n for n in clocks if n < batch_id), default=None)
        before = None if earlier is None else spark.read.parquet(clocks[earlier]).first()["read_to"]
        last, first_window = new.agg(F.max("read_to"), F.min("window_start")).first()
        now = max((t for t in (before, last) if t is not None), default=None)
        write_once(spark.createDataFrame([(now,)], "read_to timestamp"), f"{checkpoint}-clock/batch_id={batch_id}")

        # Windows that closed since the last trigger, and closed ones that this trigger's messages change.
        still_open = F.lit(True) if before is None else ~closed_by(before)
        oldest = still_open if first_window is None else still_open | (F.col("window_start") >= F.lit(first_window))
        everything = spark.read.parquet(f"{checkpoint}-counts").where(closed_by(now) & oldest)
        due = window_losses(everything).where((F.col("batch_id") == batch_id) | still_open).drop("batch_id")
        store_update(due, batch_id, alerts_path, ["window_start"], merge_every)

    writer = message_sides(records, feed).writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return run_trigger(writer, trigger, available_now)


def reported_losses(spark: SparkSession, alerts_path: str, checkpoint: str, close_all: bool = False) -> DataFrame:
    """The last row of every reported window that lacks messages; with ``close_all`` of the open windows, too."""
    rows = current_rows(spark, alerts_path, ["window_start"]).select("window_start", "messages", "missing")
    if close_all:
        counts = spark.read.parquet(f"{checkpoint.rstrip('/')}-counts").where(F.col("window_start").isNotNull())
        rows = rows.unionByName(window_losses(counts.join(rows, "window_start", "left_anti")).drop("batch_id"))
    return rows.where("missing > 0")
