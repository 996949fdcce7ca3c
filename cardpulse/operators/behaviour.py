"""What transactions say about behaviour: traffic spikes, drifting amounts, spending segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window, functions as F

from .checks import expense_ranges
from .lookups import bounded_broadcast
from .reports import tumbling_window

WINDOW_S = 300
DAY_S = 86_400
WINDOWS_A_DAY = DAY_S // WINDOW_S


def traffic_spikes(df: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Five-minute windows per state beside the state's own preceding 24 hours.

    A spike has more transactions than the mean of the 288 windows before it plus
    ``deviations`` times their population standard deviation; windows without records count
    as 0. Windows in a state's first 24 hours have no full baseline and are left out.

    Each window's total is also placed in the next day's partition as context, so a window
    partition holds two days of one state however long the history is.
    """
    per_window = df.groupBy(F.col("state").alias("State"),
                            tumbling_window(F.col("txn_datetime"), "5 minutes")["start"].alias("window_start")).agg(
        F.count("txn_datetime").alias("transactions"), F.sum("amount").cast("bigint").alias("Amount"))
    per_window = per_window.where(F.col("transactions") > 0).withColumn("s", F.unix_seconds("window_start"))
    earliest = per_window.groupBy(F.col("State").alias("_state")).agg(F.min("s").alias("_first"))

    day = F.to_date("window_start")
    placed = per_window.withColumn("p", F.explode(F.array(
        F.struct(day.alias("part"), F.lit(False).alias("context")),
        F.struct(F.date_add(day, 1).alias("part"), F.lit(True).alias("context")))))
    before = Window.partitionBy("State", "p.part").orderBy("s").rangeBetween(-DAY_S, -WINDOW_S)
    n = F.col("transactions")
    totals = placed.withColumns({"total": F.coalesce(F.sum(n).over(before), F.lit(0)),
                                 "squares": F.coalesce(F.sum(n * n).over(before), F.lit(0))})
    full = (totals.where(~F.col("p.context")).join(earliest, F.col("State").eqNullSafe(F.col("_state")))
            .where(F.col("s") >= F.col("_first") + DAY_S))
    # Integers up to the root, so equal counts give a deviation of exactly 0.
    spread = F.sqrt(F.lit(WINDOWS_A_DAY) * F.col("squares") - F.col("total") * F.col("total")) / WINDOWS_A_DAY
    return full.select("window_start", "State", "transactions", "Amount",
                       (F.col("total") / WINDOWS_A_DAY).alias("baseline_mean"), spread.alias("baseline_stddev")) \
        .withColumn("spike", n > F.col("baseline_mean") + F.lit(deviations) * F.col("baseline_stddev"))


def amount_quantiles(df: DataFrame, ranges: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of amounts per expense category and UTC day, with
    the category's configured bounds.

    Quantile summaries merge map-side; their rank error is at most 1 / ``accuracy`` of the group.
    """
    timed = F.when(F.col("txn_datetime").isNotNull(), F.col("amount"))
    agg = df.groupBy(F.col("expense_type").alias("Expense_type"), F.to_date("txn_datetime").alias("day")).agg(
        F.count(timed).alias("transactions"), F.percentile_approx(timed, [0.5, 0.95], accuracy).alias("q"))
    bounds = bounded_broadcast(expense_ranges(ranges).select(F.col("expense_type").alias("_type"), "lo", "hi"), 100_000)
    return (agg.where(F.col("transactions") > 0).join(bounds, F.col("Expense_type") == F.col("_type"), "left")
            .select("Expense_type", "day", "transactions", F.col("q")[0].alias("median_amount"),
                    F.col("q")[1].alias("p95_amount"), "lo", "hi"))


def spend_profiles(df: DataFrame, categories: list[str]) -> DataFrame:
    """Per card: transactions and Amount in the given categories, and each category's share of it.

    Only positive amounts count; cards without any are left out.
    """
    counted = F.when((F.col("amount") > 0) & F.col("expense_type").isin(categories), F.col("amount"))
    sums = [F.sum(F.when(F.col("expense_type") == c, counted)).alias(f"_{i}") for i, c in enumerate(categories)]
    per_card = df.groupBy("card_no").agg(F.count(counted).alias("transactions"), F.sum(counted).cast("bigint").alias("Amount"),
                                         F.count("card_no").alias("_carded"), *sums)
    shares = [F.coalesce(F.col(f"_{i}") / F.col("Amount"), F.lit(0.0)) for i in range(len(categories))]
    return per_card.where((F.col("transactions") > 0) & (F.col("_carded") > 0)).select(
        "card_no", "transactions", "Amount", F.array(*shares).cast("array<double>").alias("profile"))


def spend_segments(profiles: DataFrame, k: int = 4, seed: int = 7, tries: int = 5) -> DataFrame:
    """Group cards by their spending profile with k-means; adds ``segment`` (0 to k-1).

    Each card counts once. Of several starts, the one that uses most segments wins, then the one
    with the least squared distance. Pass a stored table, as every pass reads it again.
    """
    points = profiles.withColumn("_point", array_to_vector("profile"))
    if points.isEmpty():
        return profiles.withColumn("segment", F.lit(None).cast("int"))
    models = [KMeans(k=k, seed=seed + i, maxIter=100, tol=1e-6, featuresCol="_point", predictionCol="segment").fit(points)
              for i in range(tries)]
    best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    return best.transform(points).drop("_point")
