"""Small summaries that answer many questions: a totals cube, mergeable card sketches and frequent cards."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

CUBE_FLAGS = {"State": "all_states", "Card_type": "all_tiers", "Expense_type": "all_categories", "day": "all_days"}
SKETCH_BITS = 14  # about 0.8 % standard error


def spend_cube(transactions: DataFrame) -> DataFrame:
    """Transactions and spend for every combination of state, tier, category and UTC day, with all subtotals.

    A totalled dimension is null and has its flag set, which tells it from a real null. Transactions
    are counted once, at the finest level; the subtotals come from those counts.
    """
    finest = (transactions.groupBy(F.col("state").alias("State"), F.col("card_type").alias("Card_type"),
                                   F.col("expense_type").alias("Expense_type"), F.to_date("txn_datetime").alias("day"))
              .agg(F.count("*").alias("n"), F.sum("amount").alias("spend")))
    flags = [F.grouping(c).cast("boolean").alias(flag) for c, flag in CUBE_FLAGS.items()]
    cube = finest.cube(*CUBE_FLAGS).agg(*flags, F.sum("n").alias("transactions"), F.sum("spend").alias("Amount"))
    return cube.select(*CUBE_FLAGS, *CUBE_FLAGS.values(), "transactions", "Amount")


def card_day_summaries(transactions: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per UTC day and state: exact transactions and a sketch of the cards used, which merges with others."""
    days = transactions.groupBy(F.to_date("txn_datetime").alias("day"), F.col("state").alias("State")).agg(
        F.count("*").alias("transactions"), F.hll_sketch_agg("card_no", bits).alias("cards"))
    return days.where(F.col("day").isNotNull())


def distinct_cards_in_spans(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Transactions and about how many cards each state had in each span, from day summaries alone.

    ``spans`` has ``first_day`` and ``last_day``, both included. A card used on several days counts once.
    """
    within = F.col("day").between(F.col("first_day"), F.col("last_day"))
    return (summaries.join(spans.select("first_day", "last_day").distinct(), within)
            .groupBy("first_day", "last_day", "State")
            .agg(F.sum("transactions").alias("transactions"), F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards")))


def frequent_cards(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """The cards that make at least ``share`` of a merchant's transactions, however many cards there are.

    Each merchant's cards go through a frequent-items sketch of fixed size that tasks merge. Its
    counts are at most a twentieth of the least listed count too high, so every card above the
    share is listed and none below 0.95 of it. Transactions without a card number don't count.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie above 0 and at most at 1")
    most = math.ceil(1 / (0.95 * share)) + 1  # null card numbers take a place, too
    tracked = max(most, math.ceil(70 / share))  # the sketch errs by less than 3.5 / tracked of all rows
    if tracked > 1_000_000:
        raise ValueError("share is too small for a sketch of bounded size")
    merchants = transactions.groupBy("merchant").agg(
        F.count("card_no").alias("merchant_transactions"), F.expr(f"approx_top_k(card_no, {most}, {tracked})").alias("top"))
    found = merchants.select("merchant", "merchant_transactions", F.inline("top").alias("card_no", "transactions"))
    return found.where(F.col("card_no").isNotNull() & (F.col("transactions") >= share * F.col("merchant_transactions"))).select(
        "merchant", "card_no", "merchant_transactions", "transactions")
