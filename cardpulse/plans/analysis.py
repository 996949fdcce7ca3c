"""Jobs for analysts: traffic spikes, amount quantiles, spending segments and an export without identities."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ..operators import behaviour
from ..operators.holders import without_identities
from ..session import work_dir
from ..tables import read_table
from .transactions import DECODED_MESSAGES_SQL, decoded

# DuckDB reference SQL: one window over each state's whole history.
TRAFFIC_SPIKES_SQL = "WITH " + DECODED_MESSAGES_SQL + """, per_window AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, txn_datetime) AS w, state AS "State", count(*) AS n,
         CAST(sum(amount) AS BIGINT) AS amt
  FROM decoded WHERE txn_datetime IS NOT NULL GROUP BY 1, 2
), totals AS (
  SELECT *, coalesce(sum(n) OVER before, 0) AS s, coalesce(sum(n * n) OVER before, 0) AS s2,
         min(w) OVER (PARTITION BY "State") AS earliest
  FROM per_window
  WINDOW before AS (PARTITION BY "State" ORDER BY w
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING)
), baseline AS (
  SELECT *, CAST(s AS DOUBLE) / 288 AS mean, sqrt(CAST(288 * s2 - s * s AS DOUBLE)) / 288 AS dev
  FROM totals WHERE w >= earliest + INTERVAL 24 HOUR
)
SELECT w AS window_start, "State", n AS transactions, amt AS "Amount", mean AS baseline_mean,
       dev AS baseline_stddev, n > mean + 3 * dev AS spike
FROM baseline"""


def traffic_spikes(spark: SparkSession, tables_dir: str, deviations: float = 3.0) -> DataFrame:
    """Five-minute windows per state, marked where traffic far exceeds the state's last 24 hours."""
    return behaviour.traffic_spikes(decoded(spark, tables_dir, ["state", "amount", "txn_datetime"]), deviations)


def category_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amounts per expense category and UTC day."""
    rows = decoded(spark, tables_dir, ["expense_type", "amount", "txn_datetime"])
    return behaviour.amount_quantiles(rows, read_table(spark, tables_dir, "expense_ranges"))


def card_spend_segments(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cardholders in k segments by how their spend divides over the configured expense categories."""
    rows = decoded(spark, tables_dir, ["card_no", "expense_type", "amount"])
    listed = read_table(spark, tables_dir, "expense_ranges").select("expense_type").distinct()
    categories = sorted(r["expense_type"] for r in listed.collect() if r["expense_type"] is not None)
    path = work_dir(spark, "spend-profiles")
    behaviour.spend_profiles(rows, categories).write.parquet(path)
    return behaviour.spend_segments(spark.read.parquet(path), k, seed).select("card_no", "transactions", "Amount", "segment")


def analyst_export(spark: SparkSession, tables_dir: str, secret: bytes | None = None, k: int = 5) -> DataFrame:
    """Every transaction without card numbers or rare holder details.

    Give the same ``secret`` to get the same card tokens again; by default each run draws its own.
    """
    rows = decoded(spark, tables_dir)
    return without_identities(rows, secret or secrets.token_bytes(32), k)
