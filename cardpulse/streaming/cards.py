"""Streams that watch single cards. A record counts however late it comes, so what it changes is corrected.

What earlier triggers found lies in tables beside the checkpoint, not in state that has to be kept for
ever or cut by a watermark. Each trigger reads of them only the time range that its records touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.bursts import (SESSION_KEY, card_sessions, changed_sessions, notable_charges, test_charge_alerts, time_slot)
from ..operators.decode import decode_transactions
from ..operators.records import RECORD_KEY
from ..storage import write_once
from .jobs import run_trigger
from .updates import current_rows, store_update


def start_card_sessions(records: DataFrame, sessions_path: str, checkpoint: str, pause_seconds: int = 600,
                        trigger: str = "60 seconds", available_now: bool = False, merge_every: int | None = 100) -> StreamingQuery:
    """Keep the table of card sessions under ``sessions_path`` up to date; ``updates.current_rows`` reads it.

    A late record can prolong a session or join two. The sessions that it replaces are then
    stored again with ``withdrawn`` set.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written down first, as several steps below read them.
        new = f"{checkpoint.rstrip('/')}-new/batch_id={batch_id}"
        write_once(card_sessions(decode_transactions(batch, ["card_no", "txn_datetime", "amount"], dedupe=False), pause_seconds), new)
        found = spark.read.parquet(new)
        earliest = found.agg(F.min("session_start")).first()[0]
        # A session only ever ends later, so those that ended long before needn't be read.
        recent = F.col("session_end") >= F.lit(earliest).cast("timestamp") - F.expr(f"INTERVAL '{int(pause_seconds)}' SECOND")
        sessions = current_rows(spark, sessions_path, SESSION_KEY, before=batch_id, where=recent)
        changes = (found.withColumn("withdrawn", F.lit(False)) if sessions is None
                   else changed_sessions(sessions.where("NOT withdrawn"), found, pause_seconds))
        store_update(changes, batch_id, sessions_path, SESSION_KEY, merge_every)

    return run_trigger(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store), trigger, available_now)


def earlier_charges(new: DataFrame, stored: DataFrame, span_seconds: int) -> DataFrame:
    """The stored charges that new ones change the alerts of, and those that such alerts count as tests.

    ``changed`` tells them apart: it is set where a charge's own alert may change.
    """
    slot = time_slot(span_seconds)
    span = new.agg(F.min("txn_datetime"), F.max("txn_datetime")).first()
    reach = F.expr(f"INTERVAL '{2 * max(3600, span_seconds)}' SECOND")
    near = stored.where(
        F.col("txn_datetime").between(F.lit(span[0]).cast("timestamp") - reach, F.lit(span[1]).cast("timestamp") + reach))
    # New charges change the alerts of their own slot and the next; those count the tests of one slot more.
    cells = new.select("card_no", slot.alias("new_slot")).distinct()
    around = F.explode(F.sequence(F.col("new_slot") - 1, F.col("new_slot") + 1))
    read = (cells.withColumn("slot", around).groupBy("card_no", "slot")
            .agg(F.max(F.col("slot") >= F.col("new_slot")).alias("changed")))
    return near.withColumn("slot", slot).join(read, ["card_no", "slot"]).select(*new.columns)


def start_test_charge_alerts(records: DataFrame, alerts_path: str, checkpoint: str, small: int = 500, large: int = 10_000,
                             span_seconds: int = 600, trigger: str = "5 seconds", available_now: bool = False,
                             merge_every: int | None = 100) -> StreamingQuery:
    """Alert to large charges that follow a small one on the same card; ``updates.current_rows`` reads the alerts.

    A late record, small or large, adds or corrects the alerts of its card within the span after it.
    """
    charges_path = f"{checkpoint.rstrip('/')}-charges"

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = decode_transactions(batch, ["card_no", "txn_datetime", "amount"], dedupe=False)
        write_once(notable_charges(rows, small, large), f"{charges_path}/batch_id={batch_id}")
        charges = spark.read.parquet(f"{charges_path}/batch_id={batch_id}").withColumn("changed", F.lit(True))
        if batch_id > 0:
            earlier = spark.read.parquet(charges_path).where(F.col("batch_id") < batch_id)
            charges = charges.unionByName(earlier_charges(charges, earlier, span_seconds))
        alerts = test_charge_alerts(charges, small, large, span_seconds, due=F.col("changed"))
        store_update(alerts, batch_id, alerts_path, RECORD_KEY, merge_every)

    return run_trigger(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store), trigger, available_now)
