"""What cardholders and account managers look up: monthly statements and the ranking of cards by spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .reports import duration_micros

STATEMENT_ORDER = ["txn_datetime", "partition", "offset"]


def statement_lines(transactions: DataFrame, bucket: str = "10 minutes") -> DataFrame:
    """Each card's transactions of a UTC calendar month in order, with the month's spend so far.

    ``transactions`` has ``partition``, ``offset``, ``card_no``, ``txn_datetime`` and ``amount``, none of
    them null; other columns are kept. Adds ``month``, ``line`` (from 1) and ``month_to_date``.

    Rows are only sorted within one card's time bucket; each bucket starts from the lines and the
    spend of the month's earlier buckets. A busy card's month thus spreads over many tasks.
    """
    # As one struct, which is never null, the keys of the join add no null checks. Spark would push
    # those down to the scan and parse every message once more for them.
    span = F.struct("card_no", F.trunc("txn_datetime", "month").alias("month"),
                    F.floor(F.unix_micros("txn_datetime") / duration_micros(bucket)).alias("bucket"))
    timed = transactions.withColumn("span", span)
    totals = timed.groupBy("span").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("spend"))
    earlier = (Window.partitionBy("span.card_no", "span.month").orderBy("span.bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = totals.select("span", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("lines", "spend")])
    so_far = Window.partitionBy("span").orderBy(*STATEMENT_ORDER)
    placed = timed.withColumns({
        "place": F.row_number().over(so_far),
        "spent": F.sum("amount").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    return placed.join(carried, "span").select(
        *transactions.columns, "span.month", (F.col("lines_before") + F.col("place")).alias("line"),
        (F.col("spend_before") + F.col("spent")).alias("month_to_date"))


def card_totals(transactions: DataFrame) -> DataFrame:
    """``transactions`` and ``Amount`` per card, over rows that have both a card number and an amount."""
    counted = F.when(F.col("card_no").isNotNull(), F.col("amount"))
    totals = transactions.groupBy("card_no").agg(F.count(counted).alias("transactions"), F.sum(counted).alias("Amount"))
    return totals.where(F.col("transactions") > 0)


def revenue_ranking(totals: DataFrame, digit_bits: int = 16) -> DataFrame:
    """Add ``rank`` by ``Amount`` and ``leading_share``, the share of all spend of the cards down to this one.

    Cards with equal amounts share both, and the ranks after them are skipped. The share is null if
    all amounts add up to 0. Read ``totals`` from a stored table: it is used several times.

    A ranking needs running sums over all cards, yet no task sorts them all. Amounts are split into
    ranges of 2^``digit_bits`` values, and these into ranges of as many ranges: the sums run among the
    amounts of one range, among the ranges of one wide range, and among the few wide ranges.
    """
    def summed(groups: DataFrame, *keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("cards").alias("cards"), F.sum("spend").alias("spend"))

    def above(name: str, order: str, *within: str) -> dict[str, Column]:
        """Cards and spend of all groups that lie higher in the same range."""
        higher = Window.partitionBy(*within).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return {f"{c}_{name}": F.coalesce(F.sum(c).over(higher), F.lit(0)) for c in ("cards", "spend")}

    amounts = totals.groupBy("Amount").agg(F.count(F.lit(1)).alias("cards"), F.sum("Amount").alias("spend")).withColumns({
        "span": F.shiftright("Amount", digit_bits), "wide": F.shiftright("Amount", 2 * digit_bits)})
    spans = summed(amounts, "wide", "span")
    wides = summed(spans, "wide").withColumns(above("by_wide", "wide") | {"all_spend": F.sum("spend").over(Window.partitionBy())})
    spans = spans.withColumns(above("by_span", "span", "wide")).drop("cards", "spend").join(wides.drop("cards", "spend"), "wide")
    ranks = amounts.withColumns(above("by_amount", "Amount", "span")).join(spans.drop("wide"), "span").select(
        "Amount", (F.col("cards_by_wide") + F.col("cards_by_span") + F.col("cards_by_amount") + 1).alias("rank"),
        F.try_divide((F.col("spend_by_wide") + F.col("spend_by_span") + F.col("spend_by_amount") + F.col("spend")).cast("double"),
                     F.col("all_spend").cast("double")).alias("leading_share"))
    return totals.join(ranks, "Amount").select(*totals.columns, "rank", "leading_share")
