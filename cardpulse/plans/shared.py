"""Jobs over transactions derived from the generic events/customer/nation/region tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..operators.enrich import feed_messages
from ..operators.shared import derived_transactions
from .transactions import FEED_VALUE_SQL
from ..session import use_job_settings
from ..tables import read_table


# DuckDB reference SQL: the same derived transactions, for checks on another engine.
DERIVED_TRANSACTIONS_SQL = """
cards AS (
  SELECT c_custkey AS card_id,
         '5' || CAST(1 + c_custkey % 5 AS VARCHAR) || lpad(CAST(c_custkey AS VARCHAR), 14, '0') AS card_no,
         CAST(18 + c_custkey % 43 AS VARCHAR) AS age,
         CASE WHEN c_custkey % 2 = 0 THEN 'M' ELSE 'F' END AS gender,
         CASE WHEN c_custkey % 8 < 2 THEN 'Silver' WHEN c_custkey % 8 < 4 THEN 'Gold'
              WHEN c_custkey % 8 < 6 THEN 'Platinum' ELSE 'Signature' END AS card_type,
         n_name AS city, r_name AS state
  FROM customer JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
), txns AS (
  SELECT event_id, card_no, age, gender, card_type, city, state,
         CAST(date_trunc('second', ts) AS TIMESTAMP) AS txn_datetime,
         TIMESTAMP '2024-01-01 00:00:00' + to_seconds(event_id * 2) AS dense_datetime,
         CAST(round(value * 100) AS INTEGER) AS amount,
         CASE event_id % 7 WHEN 0 THEN 'Bills' WHEN 1 THEN 'Grocery' WHEN 2 THEN 'Food'
              WHEN 3 THEN 'Entertainment' WHEN 4 THEN 'Fuel' WHEN 5 THEN 'Travel' ELSE 'Shopping' END AS expense_type,
         CASE WHEN event_type IN ('click', 'view') THEN 'Online' ELSE 'Swipe' END AS txn_type,
         'M' || CAST(1 + event_id % 4 AS VARCHAR) AS merchant,
         CASE WHEN event_id % 8 < 4 THEN 'P1' ELSE 'P2' END AS payment_type
  FROM events JOIN cards ON user_id = card_id
)"""

SHARED_TRANSACTIONS_SQL = "WITH " + DERIVED_TRANSACTIONS_SQL + """
SELECT event_id, card_no, age, gender, card_type, city, state, txn_datetime, amount, expense_type,
       txn_type, merchant, payment_type FROM txns"""

_REPORT_SQL = """
SELECT strftime(time_bucket(INTERVAL 5 MINUTE, {t}), '%Y-%m-%d %H:%M:%S') AS "start",
       strftime(time_bucket(INTERVAL 5 MINUTE, {t}) + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M:%S') AS "end",
       card_type AS "Card_type", state AS "State",
       CAST(sum(CASE WHEN gender = 'M' THEN 1 ELSE 0 END) AS BIGINT) AS "totalMale",
       CAST(sum(CASE WHEN gender = 'F' THEN 1 ELSE 0 END) AS BIGINT) AS "totalFemale",
       CAST(sum(amount) AS BIGINT) AS "Amount"
FROM txns WHERE {t} IS NOT NULL GROUP BY 1, 2, 3, 4"""

SHARED_FEED_SQL = "WITH " + DERIVED_TRANSACTIONS_SQL + """
SELECT event_id, card_no AS key, """ + FEED_VALUE_SQL + """ AS value FROM txns"""

SHARED_SPEND_REPORT_SQL = "WITH " + DERIVED_TRANSACTIONS_SQL + _REPORT_SQL.format(t="txn_datetime")
SHARED_DENSE_SPEND_REPORT_SQL = "WITH " + DERIVED_TRANSACTIONS_SQL + _REPORT_SQL.format(t="dense_datetime")


def _derived(spark: SparkSession, tables_dir: str, dense_time: bool = False) -> DataFrame:
    use_job_settings(spark)
    t = {name: read_table(spark, tables_dir, name) for name in ("events", "customer", "nation", "region")}
    return derived_transactions(t["events"], t["customer"], t["nation"], t["region"], dense_time=dense_time)


def shared_table_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-field card transactions (plus event_id) derived from the shared tables."""
    return _derived(spark, tables_dir)


def shared_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute spend report over the derived transactions."""
    return reports.spend_report(_derived(spark, tables_dir))


def shared_window_report_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute spend report over the derived transactions, two seconds apart per event."""
    return reports.spend_report(_derived(spark, tables_dir, dense_time=True))


def shared_enriched_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed message (key, value) per derived transaction, with its event_id."""
    return feed_messages(_derived(spark, tables_dir), keep=["event_id"])
