"""Card transactions derived from generic order-style tables.

Used to check the spend report against other engines on tables every engine
can load: events become transactions of cards derived from customers, with the
region name as the state and the nation name as the city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .lookups import bounded_broadcast

# Expense categories, indexed by event_id % 7.
EXPENSE_BY_EVENT = ["Bills", "Grocery", "Food", "Entertainment", "Fuel", "Travel", "Shopping"]


def derived_cards(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """One card per customer: number, age, gender, tier, city (nation) and state (region)."""
    key = F.col("c_custkey")
    tier = (F.when(key % 8 < 2, "Silver").when(key % 8 < 4, "Gold")
            .when(key % 8 < 6, "Platinum").otherwise("Signature"))
    geo = nation.join(region, nation.n_regionkey == region.r_regionkey).select(
        "n_nationkey", "n_name", "r_name")
    # nation and region are small lookups; broadcast them once their size is checked.
    return customer.select("c_custkey", "c_nationkey").join(
        bounded_broadcast(geo, max_rows=100_000), F.col("c_nationkey") == F.col("n_nationkey")).select(
        key.alias("card_id"),
        F.concat(F.lit("5"), (F.lit(1) + key % 5).cast("string"),
                 F.lpad(key.cast("string"), 14, "0")).alias("card_no"),
        (F.lit(18) + key % 43).cast("string").alias("age"),
        F.when(key % 2 == 0, "M").otherwise("F").alias("gender"),
        tier.alias("card_type"),
        F.col("n_name").alias("city"),
        F.col("r_name").alias("state"),
    )


def derived_transactions(events: DataFrame, customer: DataFrame, nation: DataFrame,
                         region: DataFrame, dense_time: bool = False) -> DataFrame:
    """Twelve-field transactions, one per event whose user is a customer.

    amount = round(value * 100) (halves away from zero); txn_datetime = event time
    truncated to the second, or with ``dense_time`` 2024-01-01 00:00:00 UTC plus
    two seconds per event id.
    """
    eid = F.col("event_id")
    cards = derived_cards(customer, nation, region)
    if dense_time:
        when = F.timestamp_seconds(F.lit(1704067200) + eid * 2)
    else:
        when = F.date_trunc("second", F.col("ts").cast("timestamp"))
    expense = F.element_at(F.array(*[F.lit(x) for x in EXPENSE_BY_EVENT]), (eid % 7 + 1).cast("int"))
    return events.join(cards, events.user_id == cards.card_id).select(
        eid.alias("event_id"), "card_no", "age", "gender", "card_type", "city", "state",
        when.alias("txn_datetime"),
        F.round(F.col("value") * 100).cast("int").alias("amount"),
        expense.alias("expense_type"),
        F.when(F.col("event_type").isin("click", "view"), "Online").otherwise("Swipe").alias("txn_type"),
        F.concat(F.lit("M"), (F.lit(1) + eid % 4).cast("string")).alias("merchant"),
        F.when(eid % 8 < 4, "P1").otherwise("P2").alias("payment_type"),
    )
