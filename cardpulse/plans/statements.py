"""Jobs for cardholders and account managers: monthly statements and the ranking of cards by spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import statements
from ..operators.decode import decode_transactions
from ..operators.records import distinct_records
from ..session import use_job_settings, work_dir
from ..tables import read_table
from .transactions import DECODED_MESSAGES_SQL, decoded

# DuckDB reference SQL.
STATEMENT_LINES_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT card_no, CAST(date_trunc('month', txn_datetime) AS DATE) AS month, row_number() OVER so_far AS line,
       "partition", "offset", txn_datetime, merchant, expense_type, amount,
       CAST(sum(amount) OVER so_far AS BIGINT) AS month_to_date
FROM decoded WHERE card_no IS NOT NULL AND txn_datetime IS NOT NULL AND amount IS NOT NULL
WINDOW so_far AS (PARTITION BY card_no, date_trunc('month', txn_datetime) ORDER BY txn_datetime, "partition", "offset"
                  ROWS UNBOUNDED PRECEDING)"""

REVENUE_RANKING_SQL = "WITH " + DECODED_MESSAGES_SQL + """, totals AS (
  SELECT card_no, count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS "Amount"
  FROM decoded WHERE card_no IS NOT NULL AND amount IS NOT NULL GROUP BY card_no
)
SELECT *, rank() OVER (ORDER BY "Amount" DESC) AS rank,
       CAST(sum("Amount") OVER (ORDER BY "Amount" DESC) AS DOUBLE) / nullif(sum("Amount") OVER (), 0) AS leading_share
FROM totals"""


def card_statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's transactions of a calendar month in order, with the month's spend so far."""
    use_job_settings(spark)
    fields = ["card_no", "txn_datetime", "amount", "merchant", "expense_type"]
    rows = decode_transactions(read_table(spark, tables_dir, "txn_topic", spread=True), fields, dedupe=False)
    complete = F.col("card_no").isNotNull() & F.col("txn_datetime").isNotNull() & F.col("amount").isNotNull()
    return statements.statement_lines(distinct_records(rows, keep_if=complete)).select(
        "card_no", "month", "line", "partition", "offset", "txn_datetime", "merchant", "expense_type", "amount", "month_to_date")


def card_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cards by spend, with the share of all spend that the leading cards bring."""
    path = work_dir(spark, "card-totals")
    statements.card_totals(decoded(spark, tables_dir, ["card_no", "amount"])).write.parquet(path)
    return statements.revenue_ranking(spark.read.schema("card_no string, transactions long, Amount long").parquet(path))
