"""Jobs on cards over time: details in force, their history, and cards that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import summaries, versions
from ..session import use_job_settings, work_dir
from ..tables import read_table
from .transactions import DECODED_MESSAGES_SQL, decoded

# DuckDB reference SQL.
CHANGES_SQL = """changes AS (
  SELECT card_no, timezone('UTC', changed_at) AS changed_at, age, gender, card_type, city, state
  FROM card_changes
  QUALIFY row_number() OVER (PARTITION BY card_no, changed_at ORDER BY change_id DESC) = 1
), issued AS (
  SELECT card_no, any_value(v.age) AS age, any_value(v.gender) AS gender, any_value(v.card_type) AS card_type,
         any_value(v.city) AS city, any_value(v.state) AS state
  FROM (SELECT DISTINCT card_no, struct_pack(age, gender, card_type, city, state) AS v FROM cards)
  GROUP BY card_no HAVING count(*) = 1
)"""

DETAILS_AT_TRANSACTION_SQL = "WITH " + DECODED_MESSAGES_SQL + ", " + CHANGES_SQL + """
SELECT d."partition", d."offset", d.card_no, d.txn_datetime, d.amount, d.expense_type,
       CASE WHEN c.changed_at IS NULL THEN i.age ELSE c.age END AS age,
       CASE WHEN c.changed_at IS NULL THEN i.gender ELSE c.gender END AS gender,
       CASE WHEN c.changed_at IS NULL THEN i.card_type ELSE c.card_type END AS card_type,
       CASE WHEN c.changed_at IS NULL THEN i.city ELSE c.city END AS city,
       CASE WHEN c.changed_at IS NULL THEN i.state ELSE c.state END AS state, c.changed_at
FROM decoded d ASOF LEFT JOIN changes c ON d.card_no = c.card_no AND d.txn_datetime >= c.changed_at
LEFT JOIN issued i ON i.card_no = d.card_no
WHERE d.card_no IS NOT NULL AND d.txn_datetime IS NOT NULL"""

CARD_HISTORY_SQL = "WITH " + CHANGES_SQL + """, versions AS (
  SELECT card_no, NULL::TIMESTAMP AS changed_at, age, gender, card_type, city, state FROM issued
  UNION ALL SELECT card_no, changed_at, age, gender, card_type, city, state FROM changes
), marked AS (
  SELECT *, row(age, gender, card_type, city, state)::VARCHAR AS v,
         lag(v) OVER (PARTITION BY card_no ORDER BY changed_at NULLS FIRST) AS before
  FROM versions
)
SELECT card_no, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY card_no ORDER BY changed_at NULLS FIRST) AS valid_to,
       age, gender, card_type, city, state
FROM marked WHERE before IS NULL OR v <> before"""

SPEND_CUBE_SQL = "WITH " + DECODED_MESSAGES_SQL + """, dimensions AS (
  SELECT state AS "State", card_type AS "Card_type", expense_type AS "Expense_type",
         CAST(txn_datetime AS DATE) AS day, amount FROM decoded
)
SELECT "State", "Card_type", "Expense_type", day, grouping("State") = 1 AS all_states, grouping("Card_type") = 1 AS all_tiers,
       grouping("Expense_type") = 1 AS all_categories, grouping(day) = 1 AS all_days,
       count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS "Amount"
FROM dimensions GROUP BY CUBE ("State", "Card_type", "Expense_type", day)"""


def card_details_at_transaction(spark: SparkSession, tables_dir: str, bucket: str = "10 minutes") -> DataFrame:
    """Every transaction with the holder details in force at its time."""
    rows = decoded(spark, tables_dir, ["card_no", "txn_datetime", "amount", "expense_type"])
    return versions.details_at_transaction(rows, read_table(spark, tables_dir, "cards"),
                                           read_table(spark, tables_dir, "card_changes"), bucket)


def spend_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and spend for every combination of state, tier, category and day, with all subtotals."""
    return summaries.spend_cube(decoded(spark, tables_dir, ["state", "card_type", "expense_type", "txn_datetime", "amount"]))


def distinct_cards_any_range(spark: SparkSession, tables_dir: str, spans: list[tuple[str, str]] | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """About how many cards each state had in each span of days, from stored day summaries.

    By default one span for each day, from the first day on. The summaries under ``<out_dir>/card-days``
    answer any other span through ``summaries.distinct_cards_in_spans``.
    """
    path = f"{out_dir or work_dir(spark, 'card-days')}/card-days"
    summaries.card_day_summaries(decoded(spark, tables_dir, ["card_no", "state", "txn_datetime"])).write.partitionBy("day").parquet(path)
    stored = spark.read.schema("State string, transactions long, cards binary, day date").parquet(path)
    if spans is None:
        days = stored.select("day").distinct()
        wanted = days.crossJoin(days.agg(F.min("day").alias("first_day"))).select("first_day", F.col("day").alias("last_day"))
    else:
        wanted = spark.createDataFrame(spans, "first_day string, last_day string").select(
            F.to_date("first_day").alias("first_day"), F.to_date("last_day").alias("last_day"))
    return summaries.distinct_cards_in_spans(stored, wanted)


def top_cards_per_merchant(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """The cards that make at least ``share`` of each merchant's transactions."""
    return summaries.frequent_cards(decoded(spark, tables_dir, ["merchant", "card_no"]), share)


def card_history_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of every card's details with the period in which they held; read it back."""
    use_job_settings(spark)
    path = f"{out_dir or work_dir(spark, 'card-history')}/history"
    versions.card_history(read_table(spark, tables_dir, "cards"), read_table(spark, tables_dir, "card_changes")).write.parquet(path)
    return spark.read.parquet(path)
