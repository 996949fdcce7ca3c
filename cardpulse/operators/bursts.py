"""Bursts in a card's use: sessions of close transactions, and test charges before large ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SESSION_KEY = ["card_no", "session_start"]


def joined_sessions(parts: DataFrame, pause_seconds: int, within: list[str]) -> DataFrame:
    """Join the sessions of a card that lie at most the pause apart; ``within`` names the columns that keep them apart."""
    in_order = Window.partitionBy(*within).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(reach) > pause_seconds * 1_000_000
    number = F.sum(F.when(F.col("apart"), 1).otherwise(0)).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (parts.withColumn("apart", apart).withColumn("number", number).groupBy(*within, "number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("transactions").alias("transactions"), F.sum("Amount").alias("Amount")).drop("number"))


def card_sessions(transactions: DataFrame, pause_seconds: int = 600) -> DataFrame:
    """Runs of a card's transactions that each follow the one before within the pause.

    ``transactions`` has ``card_no``, ``txn_datetime`` and ``amount``; rows without card or time are
    left out. A card's transactions of one second are added up first, then joined hour by hour and
    at last over the hours, so no window holds all transactions of a busy card.
    """
    seconds = (transactions.groupBy("card_no", F.col("txn_datetime").alias("session_start"))
               .agg(F.count(F.when(F.col("txn_datetime").isNotNull(), F.col("card_no"))).alias("transactions"),
                    F.sum("amount").alias("Amount")).where(F.col("transactions") > 0)
               .withColumn("session_end", F.col("session_start")).withColumn("hour", F.date_trunc("hour", "session_start")))
    hours = joined_sessions(seconds, pause_seconds, ["card_no", "hour"])
    return joined_sessions(hours, pause_seconds, ["card_no"])


def changed_sessions(stored: DataFrame, found: DataFrame, pause_seconds: int) -> DataFrame:
    """What new sessions change in the stored ones, which they may prolong or join.

    Returns every new or changed session, and with ``withdrawn`` set every stored one that is now part
    of a session with another start.
    """
    new = found.select(*[F.col(c).alias(f"new_{c}") for c in ("card_no", "session_start", "session_end")])
    pause = F.expr(f"INTERVAL '{int(pause_seconds)}' SECOND")
    near = ((F.col("card_no") == F.col("new_card_no")) & (F.col("session_start") <= F.col("new_session_end") + pause)
            & (F.col("session_end") >= F.col("new_session_start") - pause))
    touched = stored.select(*found.columns).join(new, near, "left_semi")
    joined = joined_sessions(found.unionByName(touched), pause_seconds, ["card_no"])
    gone = touched.join(joined, SESSION_KEY, "left_anti")
    return (joined.withColumn("withdrawn", F.lit(False))
            .unionByName(gone.withColumn("withdrawn", F.lit(True))))


def notable_charges(transactions: DataFrame, small: int, large: int) -> DataFrame:
    """The charges that can test a card (above 0, at most ``small``) or follow such a test (at least ``large``)."""
    amount = F.col("amount")
    return transactions.select("partition", "offset", "card_no", "txn_datetime", "amount").where(
        F.col("card_no").isNotNull() & F.col("txn_datetime").isNotNull() & (((amount > 0) & (amount <= small)) | (amount >= large)))


def time_slot(span_seconds: int) -> Column:
    """The number of a charge's time slot; a test and the charge after it lie in the same or in neighbouring slots."""
    return F.floor(F.unix_seconds("txn_datetime") / max(3600, span_seconds))


def test_charge_alerts(charges: DataFrame, small: int = 500, large: int = 10_000, span_seconds: int = 600,
                       due: Column | None = None) -> DataFrame:
    """Large charges with a small one on the same card 1 to ``span_seconds`` seconds earlier.

    Adds ``test_charges``, how many such small ones there are, and ``last_test``, the time of the latest.
    Tests are counted per second, and windows hold the seconds of one card in two time slots.
    ``due`` limits which large charges are looked at; the others only count as tests, if they are small, too.
    """
    second = F.unix_seconds("txn_datetime")
    amount = F.col("amount")
    asks = amount >= large if due is None else (amount >= large) & due
    per_second = charges.groupBy("card_no", second.alias("second"), time_slot(span_seconds).alias("own_slot")).agg(
        F.count_if((amount > 0) & (amount <= small)).alias("tests"), F.max(asks).alias("asked"))
    # Tests also count for large charges of the next slot, where they ask nothing themselves.
    own = F.col("own_slot")
    slots = F.when(F.col("tests") > 0, F.array(own, own + 1)).otherwise(F.array(own))
    before = Window.partitionBy("card_no", "slot").orderBy("second").rangeBetween(-span_seconds, -1)
    counted = (per_second.withColumn("slot", F.explode(slots))
               .withColumn("test_charges", F.sum("tests").over(before))
               .withColumn("last_test", F.max(F.when(F.col("tests") > 0, F.col("second"))).over(before))
               .where("asked AND slot = own_slot AND test_charges > 0"))
    found = counted.select(F.col("card_no").alias("c"), F.col("second").alias("s"), "test_charges", "last_test")
    alerts = charges.where(asks).join(found, (F.col("card_no") == F.col("c")) & (second == F.col("s")))
    return alerts.select("partition", "offset", "card_no", "txn_datetime", "amount", "test_charges",
                         F.timestamp_seconds("last_test").alias("last_test"))
