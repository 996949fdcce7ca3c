"""Card details that change over time: which ones held when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.schemas import CARD_FIELDS
from .reports import duration_micros

DETAILS = [c for c in CARD_FIELDS if c != "card_no"]


def effective_changes(changes: DataFrame) -> DataFrame:
    """``card_no``, ``changed_at`` and ``details``, one row per card and time: of several changes the last entered."""
    details = F.struct(*DETAILS)
    return changes.groupBy("card_no", "changed_at").agg(F.max_by(details, F.col("change_id")).alias("details"))


def issued_details(cards: DataFrame) -> DataFrame:
    """``card_no`` and ``issued``, the details of every card whose rows agree in them (null equals null)."""
    details = F.struct(*DETAILS)
    per_card = cards.groupBy("card_no").agg(F.min(details).alias("issued"), F.max(details).alias("other"))
    return per_card.where(F.col("issued").eqNullSafe(F.col("other"))).drop("other")


def details_at_transaction(transactions: DataFrame, cards: DataFrame, changes: DataFrame,
                           bucket: str = "10 minutes") -> DataFrame:
    """Every transaction with the card details in force at its time.

    Each transaction of a card looks only at the changes in its own time bucket and at the version
    carried over from earlier buckets. Transactions are thus joined by card and bucket, never sorted
    or collected by card, and one card's busy history spreads over many tasks.

    ``transactions`` has ``card_no`` and ``txn_datetime``; rows without either are left out. Adds the
    five details and ``changed_at``, the time of the change that set them. Without an earlier change
    the details are those of ``cards`` if all the card's rows there agree, else null.
    """
    size = duration_micros(bucket)

    def at(time: str) -> Column:
        return F.floor(F.unix_micros(F.col(time)) / size)

    timed = transactions.withColumn("bucket", at("txn_datetime"))
    versions = effective_changes(changes).withColumn("bucket", at("changed_at"))
    within = versions.groupBy("card_no", "bucket").agg(F.collect_list(F.struct("changed_at", "details")).alias("changes"))
    used = timed.groupBy("card_no", "bucket").agg(F.lit(True).alias("used"))
    # One row per card and bucket, so this window grows with a card's time span and not with its use.
    earlier = Window.partitionBy("card_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    timeline = (used.join(within, ["card_no", "bucket"], "full")
                .withColumn("carried", F.last(F.array_max("changes"), ignorenulls=True).over(earlier)).where("used")
                .join(issued_details(cards), "card_no", "left")
                .select("card_no", "bucket", "changes", F.coalesce("carried", F.when(F.col("issued").isNotNull(), F.struct(
                    F.lit(None).cast("timestamp").alias("changed_at"), F.col("issued").alias("details")))).alias("carried")))
    joined = timed.join(timeline, ["card_no", "bucket"])
    latest = F.array_max(F.filter("changes", lambda c: c["changed_at"] <= F.col("txn_datetime")))
    in_force = joined.withColumn("version", F.coalesce(latest, F.col("carried")))
    return in_force.select(*transactions.columns, *[F.col(f"version.details.{c}").alias(c) for c in DETAILS], "version.changed_at")


def card_history(cards: DataFrame, changes: DataFrame) -> DataFrame:
    """The details of every card with the period in which they held, ``valid_from`` to ``valid_to``.

    A card begins with its issued details (``valid_from`` null) if its rows in ``cards`` agree. A
    change that leaves all details equal starts no new period; the last period is open. Windows hold
    the changes of one card.
    """
    issued = issued_details(cards).select("card_no", F.lit(None).cast("timestamp").alias("changed_at"),
                                          F.col("issued").alias("details"))
    in_order = Window.partitionBy("card_no").orderBy(F.asc_nulls_first("changed_at"))
    versions = issued.unionByName(effective_changes(changes))
    first = F.row_number().over(in_order) == 1
    periods = (versions.withColumn("new", first | ~F.col("details").eqNullSafe(F.lag("details").over(in_order))).where("new")
               .withColumn("valid_to", F.lead("changed_at").over(in_order)))
    return periods.select("card_no", F.col("changed_at").alias("valid_from"), "valid_to", "details.*")
