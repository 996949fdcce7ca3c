"""Jobs over the enriched feed topic table (``feed_topic``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feed as feed_ops
from ..operators.enrich import to_points as make_points
from ..operators.records import distinct_records
from ..session import use_job_settings
from ..sources.topics import RECORD_COLUMNS
from ..tables import read_table


# DuckDB reference SQL over feed_topic, for checks on another engine.
FEED_RECORDS_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, any_value(topic) AS topic, "partition", "offset",
       timezone('UTC', any_value("timestamp")) AS "timestamp"
FROM feed_topic GROUP BY "partition", "offset"
"""

FEED_WINDOW_TOTALS_SQL = """
WITH records AS (
  SELECT "partition", "offset", any_value(value) AS value FROM feed_topic GROUP BY "partition", "offset"
), docs AS (
  SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM records
), fields AS (
  SELECT timezone('UTC', TRY_CAST(json_extract_string(j, '$.Datetime') AS TIMESTAMPTZ)) AS t,
         json_extract_string(j, '$.State') AS "State",
         json_extract_string(j, '$.Expense_type') AS "Expense_type",
         CASE WHEN json_type(j, '$.Male') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.Male') AS BIGINT) END AS male,
         CASE WHEN json_type(j, '$.Female') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.Female') AS BIGINT) END AS female,
         CASE WHEN json_type(j, '$.Revenue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.Revenue') AS BIGINT) END AS revenue
  FROM docs WHERE j IS NOT NULL
)
SELECT time_bucket(INTERVAL 5 MINUTE, t) AS window_start, "State", "Expense_type", count(*) AS transactions,
       CAST(coalesce(sum(male), 0) AS BIGINT) AS "totalMale", CAST(coalesce(sum(female), 0) AS BIGINT) AS "totalFemale",
       CAST(sum(revenue) AS BIGINT) AS "Revenue"
FROM fields WHERE t IS NOT NULL GROUP BY 1, 2, 3"""


def _feed(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    use_job_settings(spark)
    return distinct_records(read_table(spark, tables_dir, "feed_topic", spread=True).select(*columns))


def dynamic_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per top-level field of each feed message, with its JSON type and text."""
    return feed_ops.json_fields(_feed(spark, tables_dir, ["partition", "offset", "value"]))


def to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed message as a time-series point of measurement transaction_details."""
    return make_points(_feed(spark, tables_dir, ["partition", "offset", "value"]), keep=["partition", "offset"])


def feed_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed totals per five-minute window, state and expense type."""
    return feed_ops.feed_window_totals(_feed(spark, tables_dir, ["partition", "offset", "value"]))


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record once, from the earliest offset to the latest, as a batch table."""
    return _feed(spark, tables_dir, RECORD_COLUMNS)
