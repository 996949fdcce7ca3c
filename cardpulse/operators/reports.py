"""Spend reports: totals per event-time window and per business key.

All reports are plain grouped aggregates. Sums and counts are algebraic, so
Spark combines them map-side before the shuffle; a hot card, state or window
therefore costs one partial row per task, not one row per transaction.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.flags import gender_indicators
from ..functions.times import utc_text

REPORT_COLUMNS = ["start", "end", "Card_type", "State", "totalMale", "totalFemale", "Amount"]


def _keys(keys: dict[str, str]) -> list[Column]:
    return [F.col(src).alias(dst) for dst, src in keys.items()]


def spend_measures(gender: str = "gender", amount: str = "amount", count: bool = False) -> list[Column]:
    """totalMale / totalFemale count transactions with gender exactly 'M' / 'F';
    Amount sums non-null amounts (null when none). Optionally a transaction count."""
    flags = gender_indicators(F.col(gender))
    measures = [
        F.sum(flags["Male"]).cast("bigint").alias("totalMale"),
        F.sum(flags["Female"]).cast("bigint").alias("totalFemale"),
        F.sum(F.col(amount)).cast("bigint").alias("Amount"),
    ]
    if count:
        measures.insert(0, F.count(F.lit(1)).alias("transactions"))
    return measures


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_micros(duration: str) -> int:
    """Length of a fixed duration such as '5 minutes' or '1 hour', in microseconds."""
    match = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", duration)
    if not match:
        raise ValueError(f"unsupported window duration: {duration!r}")
    return int(match.group(1)) * _UNIT_SECONDS[match.group(2)] * 1_000_000


def tumbling_window(time: Column, duration: str) -> Column:
    """The epoch-aligned window [start, end) holding ``time``, as a struct; null for a null time.

    Plain arithmetic, unlike ``window()``, which adds a not-null filter that Catalyst
    pushes down to the scan, where it would parse each message a second time.
    """
    size = duration_micros(duration)
    micros = F.unix_micros(time)
    start = micros - F.pmod(micros, F.lit(size))
    return F.when(time.isNotNull(), F.struct(F.timestamp_micros(start).alias("start"),
                                             F.timestamp_micros(start + size).alias("end")))


def windowed_spend(df: DataFrame, keys: dict[str, str] | None = None, time: str = "txn_datetime",
                   duration: str = "5 minutes", watermark: str | None = None,
                   count: bool = False) -> DataFrame:
    """Spend and gender counts per key and epoch-aligned tumbling window [start, end).

    Rows without an event time are dropped; null keys form their own group; text
    keys are grouped verbatim. With ``watermark`` (streams only) rows later than
    the watermark are dropped and finished windows are evicted from state.

    Rows without time are dropped after the aggregate, by a condition on an
    aggregate output that cannot be pushed below the record dedupe: pushing it
    down would parse each message twice to save about one row in a hundred.
    """
    keys = keys or {"Card_type": "card_type", "State": "state"}
    measures = [*spend_measures(count=count), F.count(F.col(time)).alias("_timed")]
    if watermark or df.isStreaming:
        rows = df.where(F.col(time).isNotNull())
        if watermark:
            rows = rows.withWatermark(time, watermark)
        return rows.groupBy(*_keys(keys), F.window(F.col(time), duration).alias("window")) \
            .agg(*measures).drop("_timed")
    agg = df.groupBy(*_keys(keys), tumbling_window(F.col(time), duration).alias("window")).agg(*measures)
    return agg.where(F.col("_timed") > 0).drop("_timed")


def window_bounds_as_timestamps(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Flatten the window struct into window_start / window_end timestamps."""
    return agg.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      *[c for c in agg.columns if c not in keys and c != "window"])


def window_report(agg: DataFrame) -> DataFrame:
    """The report layout: window bounds as UTC text, then tier, state and totals."""
    return agg.select(utc_text(F.col("window.start")).alias("start"),
                      utc_text(F.col("window.end")).alias("end"),
                      "Card_type", "State", "totalMale", "totalFemale", "Amount")


def spend_report(df: DataFrame, duration: str = "5 minutes", watermark: str | None = None) -> DataFrame:
    """Five-minute spend report per card tier and state, in the report layout."""
    return window_report(windowed_spend(df, duration=duration, watermark=watermark))


def key_totals(df: DataFrame, keys: dict[str, str], amount: str = "amount") -> DataFrame:
    """Transaction count and summed amount per key; every row counts, null keys group together."""
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col(amount)).cast("bigint").alias("Amount"),
    )


def hourly_state_spend(df: DataFrame) -> DataFrame:
    """Spend report with one-hour windows keyed by state only."""
    agg = windowed_spend(df, keys={"State": "state"}, duration="1 hour", count=True)
    return agg.select(F.col("window.start").alias("window_start"), "State", "transactions",
                      "totalMale", "totalFemale", "Amount")


def card_daily_spend(df: DataFrame) -> DataFrame:
    """Spend, count and largest amount per card and UTC day.

    One card may dominate the table; the partial aggregate folds its rows per task
    before the shuffle, so the hot key never gathers raw rows in one task. Rows
    without card or time fall into null groups that are dropped after the aggregate.
    """
    agg = df.groupBy("card_no", F.to_date("txn_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("bigint").alias("Amount"),
        F.max("amount").alias("max_amount"),
        F.count("card_no").alias("_carded"),
        F.count("txn_datetime").alias("_timed"),
    )
    return agg.where((F.col("_carded") > 0) & (F.col("_timed") > 0)).drop("_carded", "_timed")


def distinct_cards_per_state_day(df: DataFrame) -> DataFrame:
    """Exact distinct cardholders (all, male, female) and transactions per state and UTC day.

    Two grouped aggregates instead of several DISTINCT aggregates: first per
    (state, day, card), then per (state, day). No Expand doubling the rows, and the
    first level combines a hot card's rows map-side. Rows without time form a null
    day, dropped at the end.
    """
    per_card = df.groupBy(F.col("state").alias("State"), F.to_date("txn_datetime").alias("day"),
                          "card_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("txn_datetime").alias("timed"),
        F.max(F.when(F.col("gender") == "M", 1)).alias("m"),
        F.max(F.when(F.col("gender") == "F", 1)).alias("f"),
    )
    agg = per_card.groupBy("State", "day").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.count("card_no").alias("cards"),
        F.count(F.when(F.col("m") == 1, F.col("card_no"))).alias("male_cards"),
        F.count(F.when(F.col("f") == 1, F.col("card_no"))).alias("female_cards"),
        F.sum("timed").alias("_timed"),
    )
    return agg.where(F.col("_timed") > 0).drop("_timed")


def distinct_cards_per_window(df: DataFrame, duration: str = "5 minutes", sketch_bits: int = 12) -> DataFrame:
    """Approximate distinct cards next to exact transaction counts per window, tier and state.

    Only rows with time and card count. HyperLogLog sketches merge map-side, so the
    shuffle carries one sketch per group and task; a sketch of few cards lists them, so
    small groups are exact and cheap. The estimate is capped by the exact transaction count.
    """
    carded = F.when(F.col("txn_datetime").isNotNull(), F.col("card_no"))
    agg = df.groupBy(tumbling_window(F.col("txn_datetime"), duration).alias("window"),
                     F.col("card_type").alias("Card_type"), F.col("state").alias("State")).agg(
        F.count(carded).alias("transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg(carded, sketch_bits)).alias("cards"),
    )
    return agg.where(F.col("transactions") > 0).select(
        F.col("window.start").alias("window_start"), "Card_type", "State",
        "transactions", F.least("cards", "transactions").alias("cards"))


def lateness_profile(df: DataFrame, late_after_s: int = 300) -> DataFrame:
    """Per broker hour: records, records with event time, late and early counts, worst lateness.

    Lateness is broker timestamp minus event time, in seconds with fractions.
    """
    lateness = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("txn_datetime"))) / F.lit(1e6)
    return df.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("txn_datetime").alias("with_time"),
        F.count(F.when(lateness > late_after_s, 1)).alias("late_5min"),
        F.count(F.when(F.col("txn_datetime") > F.col("timestamp"), 1)).alias("early"),
        F.max(lateness).alias("max_lateness_s"),
    )


def tier_mix(df: DataFrame) -> DataFrame:
    """Spend and transactions per state, UTC day and card tier, with the tier's share of the
    state's daily spend and transactions.

    The share is a window over the (state, day) totals, which are already
    aggregated: the window sorts a few rows per state and day, never raw transactions.
    """
    per_tier = df.groupBy(F.col("state").alias("State"), F.to_date("txn_datetime").alias("day"),
                          F.col("card_type").alias("Card_type")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("bigint").alias("Amount"),
        F.count("txn_datetime").alias("_timed"))
    timed = per_tier.where(F.col("_timed") > 0).drop("_timed")
    day = Window.partitionBy("State", "day")
    return timed.select(
        "State", "day", "Card_type", "transactions", "Amount",
        F.try_divide("transactions", F.sum("transactions").over(day)).alias("transaction_share"),
        F.try_divide("Amount", F.sum("Amount").over(day)).alias("amount_share"))


def feed_reconciliation(report_side: DataFrame, feed_side: DataFrame) -> DataFrame:
    """Compare per-window totals computed from raw messages with those from the feed.

    Both inputs hold window_start, State, Expense_type, transactions and Revenue;
    a full outer join on the key shows groups missing on either side, and the
    differences show lost or repeated feed messages.
    """
    key = ["window_start", "State", "Expense_type"]
    raw = report_side.select(*key, F.col("transactions").alias("raw_transactions"),
                             F.col("Revenue").alias("raw_revenue"))
    fed = feed_side.select(*key, F.col("transactions").alias("feed_transactions"),
                           F.col("Revenue").alias("feed_revenue"))
    cond = [raw[k].eqNullSafe(fed[k]) for k in key]
    joined = raw.join(fed, cond[0] & cond[1] & cond[2], "full_outer")
    return joined.select(
        *[F.coalesce(raw[k], fed[k]).alias(k) for k in key],
        F.coalesce("raw_transactions", F.lit(0)).alias("raw_transactions"),
        F.coalesce("feed_transactions", F.lit(0)).alias("feed_transactions"),
        "raw_revenue", "feed_revenue",
        (F.coalesce("feed_transactions", F.lit(0)) - F.coalesce("raw_transactions", F.lit(0)))
        .alias("transaction_gap"),
        (F.coalesce("feed_revenue", F.lit(0)) - F.coalesce("raw_revenue", F.lit(0))).alias("revenue_gap"))


def late_revisions(df: DataFrame, trigger_seconds: int = 60, duration: str = "5 minutes") -> DataFrame:
    """How late rows revise report windows that were already published.

    A running report publishes a group (window, tier, state) in the trigger that
    first sees one of its rows; rows reaching the topic in later triggers (by broker
    time, ``trigger_seconds`` long) revise it. Per group: first and last trigger,
    number of triggers that touched it, revising rows and the amount they added.
    Aggregated per (group, trigger) first, then per group with ``min_by``, so no
    raw rows are sorted.
    """
    micros = F.unix_micros(F.col("timestamp"))
    size = trigger_seconds * 1_000_000
    trigger = F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))
    per_trigger = df.groupBy(tumbling_window(F.col("txn_datetime"), duration).alias("window"),
                             F.col("card_type").alias("Card_type"), F.col("state").alias("State"),
                             trigger.alias("trigger")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("bigint").alias("amt"),
        F.count("txn_datetime").alias("_timed"))
    timed = per_trigger.where(F.col("_timed") > 0)
    per_group = timed.groupBy("window", "Card_type", "State").agg(
        F.min("trigger").alias("first_report"),
        F.max("trigger").alias("last_update"),
        F.count(F.lit(1)).alias("updates"),
        (F.sum("n") - F.min_by("n", "trigger")).cast("bigint").alias("revising_rows"),
        F.sum("amt").alias("_total_amt"),
        F.min_by("amt", "trigger").alias("_first_amt"),
    )
    revised = F.when(F.col("revising_rows") > 0,
                     F.coalesce("_total_amt", F.lit(0)) - F.coalesce("_first_amt", F.lit(0)))
    return per_group.select(
        utc_text(F.col("window.start")).alias("start"), utc_text(F.col("window.end")).alias("end"),
        "Card_type", "State", "first_report", "last_update", "updates", "revising_rows",
        revised.cast("bigint").alias("revised_amount"))


def card_activity(df: DataFrame) -> DataFrame:
    """Per card: transactions, active UTC days, first and last time, longest gap between
    consecutive transaction times (seconds; null with a single distinct time).

    Built so that no window partition grows with the data: rows first collapse to
    distinct (card, second) pairs, gaps are taken inside each (card, day) — at most
    86,400 rows — and then between consecutive active days of a card.
    """
    timed = df.groupBy("card_no", "txn_datetime").agg(
        F.count(F.lit(1)).alias("n"), F.count("txn_datetime").alias("_timed"), F.count("card_no").alias("_carded"))
    seconds = (timed.where((F.col("_timed") > 0) & (F.col("_carded") > 0))
               .select("card_no", F.col("txn_datetime").alias("t"), "n", F.to_date("txn_datetime").alias("day")))
    in_day = Window.partitionBy("card_no", "day").orderBy("t")
    gap = F.unix_seconds("t") - F.unix_seconds(F.lag("t").over(in_day))
    per_day = (seconds.withColumn("gap", gap).groupBy("card_no", "day").agg(
        F.sum("n").alias("n"), F.min("t").alias("day_first"), F.max("t").alias("day_last"),
        F.max("gap").alias("day_gap")))
    across = Window.partitionBy("card_no").orderBy("day")
    cross = F.unix_seconds("day_first") - F.unix_seconds(F.lag("day_last").over(across))
    return (per_day.withColumn("cross_gap", cross).groupBy("card_no").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("day_first").alias("first_seen"),
        F.max("day_last").alias("last_seen"),
        F.greatest(F.max("day_gap"), F.max("cross_gap")).cast("bigint").alias("longest_gap_s")))


def velocity_alerts(df: DataFrame, span_seconds: int = 600, max_transactions: int = 5,
                    max_amount: int = 100_000) -> DataFrame:
    """Card activity over any ``span_seconds`` span ending at one of its transactions,
    kept where the count exceeds ``max_transactions`` or the amount exceeds ``max_amount``.

    A range window per card would send a dominant card to one task. Instead rows
    collapse to (card, second), window partitions are (card, UTC day), and each day's
    last ``span_seconds`` are copied into the next day's partition as context only,
    so a partition never holds more than a day of seconds plus one span.
    """
    secs = df.groupBy("card_no", "txn_datetime").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("bigint").alias("amt"),
        F.count("txn_datetime").alias("_timed"), F.count("card_no").alias("_carded"))
    # Conditions on aggregate outputs only: a test of a grouping key would be pushed
    # into the scan and parse every message again.
    secs = secs.where((F.col("_timed") > 0) & (F.col("_carded") > 0)).select(
        "card_no", F.col("txn_datetime").alias("t"), "n", "amt",
        F.unix_seconds("txn_datetime").alias("s"), F.to_date("txn_datetime").alias("day"))
    seconds_of_day = F.pmod(F.col("s"), F.lit(86_400))
    carried = F.when(seconds_of_day >= 86_400 - span_seconds,
                     F.array(F.struct(F.col("day").alias("part"), F.lit(False).alias("context")),
                             F.struct(F.date_add("day", 1).alias("part"), F.lit(True).alias("context")))) \
        .otherwise(F.array(F.struct(F.col("day").alias("part"), F.lit(False).alias("context"))))
    placed = secs.select("*", F.explode(carried).alias("p")).select("card_no", "t", "s", "n", "amt", "p.*")
    span = Window.partitionBy("card_no", "part").orderBy("s").rangeBetween(-(span_seconds - 1), 0)
    totals = placed.select("card_no", "t", "context", F.sum("n").over(span).alias("transactions"),
                           F.sum("amt").over(span).alias("Amount"))
    alerts = totals.where(~F.col("context") & ((F.col("transactions") > max_transactions)
                                               | (F.coalesce("Amount", F.lit(0)) > max_amount)))
    return alerts.select("card_no", F.col("t").alias("span_end"),
                         F.col("transactions").cast("bigint").alias("transactions"),
                         F.col("Amount").cast("bigint").alias("Amount"))


def state_day_summary(df: DataFrame) -> DataFrame:
    """Per state and UTC day: transactions, spend, exact distinct cards and the share of
    online transactions among those with a known transaction type.

    Two grouped aggregates (per state, day and card, then per state and day), so the
    distinct count needs no DISTINCT expand and a hot card folds map-side.
    """
    per_card = df.groupBy(F.col("state").alias("State"), F.to_date("txn_datetime").alias("day"), "card_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").cast("bigint").alias("amt"),
        F.count(F.when(F.col("txn_type") == "Online", 1)).alias("online"),
        F.count("txn_type").alias("typed"),
        F.count("txn_datetime").alias("timed"))
    agg = per_card.groupBy("State", "day").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("amt").cast("bigint").alias("Amount"),
        F.count("card_no").alias("cards"),
        F.sum("online").alias("_online"),
        F.sum("typed").alias("_typed"),
        F.sum("timed").alias("_timed"))
    return agg.where(F.col("_timed") > 0).select(
        "State", "day", "transactions", "Amount", "cards",
        F.when(F.col("_typed") > 0, F.col("_online") / F.col("_typed")).alias("online_share"))


def expense_mix(df: DataFrame) -> DataFrame:
    """Spend and transactions per card tier, UTC day and expense category, with the category's
    share of the tier's daily spend and transactions.

    As in ``tier_mix``, the share is a window over already aggregated rows.
    """
    per_type = df.groupBy(F.col("card_type").alias("Card_type"), F.to_date("txn_datetime").alias("day"),
                          F.col("expense_type").alias("Expense_type")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("bigint").alias("Amount"),
        F.count("txn_datetime").alias("_timed"))
    timed = per_type.where(F.col("_timed") > 0).drop("_timed")
    day = Window.partitionBy("Card_type", "day")
    return timed.select(
        "Card_type", "day", "Expense_type", "transactions", "Amount",
        F.try_divide("transactions", F.sum("transactions").over(day)).alias("transaction_share"),
        F.try_divide("Amount", F.sum("Amount").over(day)).alias("amount_share"))


def merchant_hour_profile(df: DataFrame) -> DataFrame:
    """Per merchant, payment type and UTC hour of day: transactions and spend in total, the
    number of days with activity in that hour, and the averages per such day.

    Grouped per (merchant, payment type, day, hour) first and then per hour of day, so
    both levels combine map-side.
    """
    per_day = df.groupBy("merchant", "payment_type", F.to_date("txn_datetime").alias("day"),
                         F.hour("txn_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("bigint").alias("amt"),
        F.count("txn_datetime").alias("timed"))
    agg = per_day.where(F.col("timed") > 0).groupBy("merchant", "payment_type", "hour").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("amt").cast("bigint").alias("Amount"),
        F.count(F.lit(1)).alias("active_days"))
    return agg.select("merchant", "payment_type", "hour", "transactions", "Amount", "active_days",
                      (F.col("transactions") / F.col("active_days")).alias("transactions_per_day"),
                      (F.col("Amount") / F.col("active_days")).alias("amount_per_day"))
