"""Jobs over the raw transaction topic table (``txn_topic``).

Each job takes a session and the folder holding the input tables and returns a
DataFrame. Every job decodes only the message fields it uses, collapses stored
copies of a record by (partition, offset), then computes its result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.schemas import MESSAGE_FIELDS, TABLE_FIELDS
from ..operators import reports
from ..operators.decode import conform_columns, decode_transactions, output_names as rename_outputs
from ..operators.enrich import feed_messages, transaction_messages, with_gender_flags, with_tier_flags
from ..operators.records import distinct_records
from ..session import use_job_settings
from ..tables import read_table

REPORT_FIELDS = ["card_type", "state", "gender", "amount", "txn_datetime"]

# DuckDB reference SQL (used by the tests to check these jobs on another engine).
# Distinct records of txn_topic decoded as the jobs decode them: a JSON object
# only, exact field names, text verbatim, amount only from a JSON integer within
# 32 bits, txn_datetime 'yyyy-MM-dd HH:mm:ss' (or with 'T'), else null.
DECODED_MESSAGES_SQL = """
records AS (
  SELECT "partition", "offset", any_value(value) AS value, timezone('UTC', any_value("timestamp")) AS broker_ts
  FROM txn_topic GROUP BY "partition", "offset"
), texts AS (
  SELECT "partition", "offset", broker_ts, decode(value) AS t FROM records
), objects AS (
  SELECT "partition", "offset", broker_ts,
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM texts
), decoded AS (
  SELECT "partition", "offset", broker_ts,
    json_extract_string(j, '$.card_no') AS card_no,
    json_extract_string(j, '$.age') AS age,
    json_extract_string(j, '$.gender') AS gender,
    json_extract_string(j, '$.card_type') AS card_type,
    json_extract_string(j, '$.city') AS city,
    json_extract_string(j, '$.state') AS state,
    CASE WHEN regexp_matches(json_extract_string(j, '$.txn_datetime'),
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(replace(json_extract_string(j, '$.txn_datetime'), 'T', ' '), '%Y-%m-%d %H:%M:%S')
    END AS txn_datetime,
    CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.amount') AS INTEGER) END AS amount,
    json_extract_string(j, '$.expense_type') AS expense_type,
    json_extract_string(j, '$.txn_type') AS txn_type,
    json_extract_string(j, '$.merchant') AS merchant,
    json_extract_string(j, '$.payment_type') AS payment_type
  FROM objects
)"""

# The same decoding, where a JSON string holding an object is unwrapped once first.
UNWRAPPED_MESSAGES_SQL = DECODED_MESSAGES_SQL.replace(
    "decode(value) AS t FROM records",
    "CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'VARCHAR'"
    " AND starts_with(ltrim(json_extract_string(decode(value), '$')), '{')"
    " THEN json_extract_string(decode(value), '$') ELSE decode(value) END AS t FROM records")

# Feed message value built from decoded columns: compact JSON, null fields left out.
FEED_VALUE_SQL = """'{' || concat_ws(',',
    CASE WHEN txn_datetime IS NOT NULL
         THEN '"Datetime":"' || strftime(txn_datetime, '%Y-%m-%dT%H:%M:%S.%gZ') || '"' END,
    '"Male":' || CASE WHEN gender = 'M' THEN 1 ELSE 0 END,
    '"Female":' || CASE WHEN gender = 'F' THEN 1 ELSE 0 END,
    '"Platinum":' || CASE WHEN card_type = 'Platinum' THEN 1 ELSE 0 END,
    '"Silver":' || CASE WHEN card_type = 'Silver' THEN 1 ELSE 0 END,
    '"Gold":' || CASE WHEN card_type = 'Gold' THEN 1 ELSE 0 END,
    '"Signature":' || CASE WHEN card_type = 'Signature' THEN 1 ELSE 0 END,
    CASE WHEN state IS NOT NULL THEN '"State":' || to_json(state) END,
    CASE WHEN amount IS NOT NULL THEN '"Revenue":' || amount END,
    CASE WHEN expense_type IS NOT NULL THEN '"Expense_type":' || to_json(expense_type) END) || '}'"""

KEYED_FEED_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", card_no AS key, """ + FEED_VALUE_SQL + """ AS value FROM decoded"""

FEED_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT card_no AS key, """ + FEED_VALUE_SQL + """ AS value FROM decoded"""

UNWRAPPED_TABLE_FIELDS_SQL = "WITH " + UNWRAPPED_MESSAGES_SQL + """
SELECT "partition", "offset", card_no, age, gender, card_type, city, state, txn_datetime, amount,
       expense_type FROM decoded"""

TOPIC_RECORDS_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, any_value(topic) AS topic, "partition", "offset",
       timezone('UTC', any_value("timestamp")) AS "timestamp"
FROM txn_topic GROUP BY "partition", "offset"
"""

JSON_DECODE_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", card_no, age, gender, card_type, city, state, txn_datetime, amount,
       expense_type, txn_type, merchant, payment_type FROM decoded"""

CONFORMED_COLUMNS_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", card_no, age, gender, card_type, city, state, txn_datetime, amount,
       expense_type FROM decoded"""

EVENT_TIME_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", txn_datetime AS "Datetime" FROM decoded"""

GENDER_FLAGS_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", gender,
       CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS "Male",
       CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS "Female" FROM decoded"""

TIER_FLAGS_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", card_type,
       CASE WHEN card_type = 'Platinum' THEN 1 ELSE 0 END AS "Platinum",
       CASE WHEN card_type = 'Silver' THEN 1 ELSE 0 END AS "Silver",
       CASE WHEN card_type = 'Gold' THEN 1 ELSE 0 END AS "Gold",
       CASE WHEN card_type = 'Signature' THEN 1 ELSE 0 END AS "Signature" FROM decoded"""

OUTPUT_NAMES_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", card_no AS "Card_no", card_type AS "Card_type", state AS "State",
       expense_type AS "Expense_type", amount AS "Amount", amount AS "Revenue" FROM decoded"""

# Five-minute spend report per card tier and state.
FIVE_MINUTE_SPEND_REPORT_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT strftime(time_bucket(INTERVAL 5 MINUTE, txn_datetime), '%Y-%m-%d %H:%M:%S') AS "start",
       strftime(time_bucket(INTERVAL 5 MINUTE, txn_datetime) + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M:%S') AS "end",
       card_type AS "Card_type", state AS "State",
       CAST(sum(CASE WHEN gender = 'M' THEN 1 ELSE 0 END) AS BIGINT) AS "totalMale",
       CAST(sum(CASE WHEN gender = 'F' THEN 1 ELSE 0 END) AS BIGINT) AS "totalFemale",
       CAST(sum(amount) AS BIGINT) AS "Amount"
FROM decoded WHERE txn_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4"""

WINDOWED_SPEND_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT card_type AS "Card_type", state AS "State",
       time_bucket(INTERVAL 5 MINUTE, txn_datetime) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, txn_datetime) + INTERVAL 5 MINUTE AS window_end,
       CAST(sum(CASE WHEN gender = 'M' THEN 1 ELSE 0 END) AS BIGINT) AS "totalMale",
       CAST(sum(CASE WHEN gender = 'F' THEN 1 ELSE 0 END) AS BIGINT) AS "totalFemale",
       CAST(sum(amount) AS BIGINT) AS "Amount"
FROM decoded WHERE txn_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4"""

HOURLY_STATE_SPEND_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT date_trunc('hour', txn_datetime) AS window_start, state AS "State",
       count(*) AS transactions,
       CAST(sum(CASE WHEN gender = 'M' THEN 1 ELSE 0 END) AS BIGINT) AS "totalMale",
       CAST(sum(CASE WHEN gender = 'F' THEN 1 ELSE 0 END) AS BIGINT) AS "totalFemale",
       CAST(sum(amount) AS BIGINT) AS "Amount"
FROM decoded WHERE txn_datetime IS NOT NULL
GROUP BY 1, 2"""

STATE_EXPENSE_TOTALS_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT state AS "State", expense_type AS "Expense_type", count(*) AS transactions,
       CAST(sum(amount) AS BIGINT) AS "Amount"
FROM decoded GROUP BY 1, 2"""

MERCHANT_PAYMENT_TOTALS_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT merchant, payment_type, txn_type, count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS "Amount"
FROM decoded GROUP BY 1, 2, 3"""

CARD_DAILY_SPEND_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT card_no, CAST(txn_datetime AS DATE) AS day, count(*) AS transactions,
       CAST(sum(amount) AS BIGINT) AS "Amount", max(amount) AS max_amount
FROM decoded WHERE card_no IS NOT NULL AND txn_datetime IS NOT NULL GROUP BY 1, 2"""

DISTINCT_CARDS_PER_STATE_DAY_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT state AS "State", CAST(txn_datetime AS DATE) AS day, count(*) AS transactions,
       count(DISTINCT card_no) AS cards,
       count(DISTINCT CASE WHEN gender = 'M' THEN card_no END) AS male_cards,
       count(DISTINCT CASE WHEN gender = 'F' THEN card_no END) AS female_cards
FROM decoded WHERE txn_datetime IS NOT NULL GROUP BY 1, 2"""

LATENESS_PROFILE_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT date_trunc('hour', broker_ts) AS hour, count(*) AS records,
       count(txn_datetime) AS with_time,
       count(*) FILTER (WHERE epoch(broker_ts) - epoch(txn_datetime) > 300) AS late_5min,
       count(*) FILTER (WHERE epoch(txn_datetime) > epoch(broker_ts)) AS early,
       max(epoch(broker_ts) - epoch(txn_datetime)) AS max_lateness_s
FROM decoded GROUP BY 1"""


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return read_table(spark, tables_dir, "txn_topic", spread=True)


def decoded(spark: SparkSession, tables_dir: str, fields: list[str] | None = None,
            unwrap: bool = False) -> DataFrame:
    """Distinct transaction records of the topic table, decoded to the given fields."""
    return decode_transactions(_topic(spark, tables_dir), fields=fields, unwrap=unwrap)


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve message fields per record, with partition and offset."""
    return decoded(spark, tables_dir)


def conformed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine transaction-table columns in their fixed order, per record."""
    return conform_columns(decoded(spark, tables_dir, TABLE_FIELDS), keep=["partition", "offset"])


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event timestamp (Datetime) of each record."""
    return decoded(spark, tables_dir, ["txn_datetime"]).select(
        "partition", "offset", F.col("txn_datetime").alias("Datetime"))


def gender_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male / Female indicators beside the decoded gender."""
    return with_gender_flags(decoded(spark, tables_dir, ["gender"]))


def tier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platinum / Silver / Gold / Signature indicators beside the decoded card type."""
    return with_tier_flags(decoded(spark, tables_dir, ["card_type"]))


def output_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded fields under the report's output names, with Revenue = amount."""
    rows = decoded(spark, tables_dir, ["card_no", "card_type", "state", "expense_type", "amount"])
    return rename_outputs(rows, keep=["partition", "offset"])


def keyed_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed message (key = card number, value = 10-field JSON) per record."""
    rows = decoded(spark, tables_dir,
                   ["card_no", "gender", "card_type", "state", "txn_datetime", "amount", "expense_type"])
    return feed_messages(rows, keep=["partition", "offset"])


def transaction_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer message bytes re-encoded from records whose twelve fields all decode."""
    rows = decode_transactions(_topic(spark, tables_dir), dedupe=False)
    all_set = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in MESSAGE_FIELDS])
    complete = distinct_records(rows, keep_if=all_set)
    return transaction_messages(complete, keep=["partition", "offset"])


def wrapped_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine table fields per record, accepting objects wrapped inside a JSON string."""
    return decoded(spark, tables_dir, TABLE_FIELDS, unwrap=True)


def windowed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per card tier, state and five-minute window, window bounds as timestamps."""
    agg = reports.windowed_spend(decoded(spark, tables_dir, REPORT_FIELDS))
    return reports.window_bounds_as_timestamps(agg, ["Card_type", "State"]).select(
        "Card_type", "State", "window_start", "window_end", "totalMale", "totalFemale", "Amount")


def window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute spend report per card tier and state over the whole topic table."""
    return reports.spend_report(decoded(spark, tables_dir, REPORT_FIELDS))


def hourly_state_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend report with one-hour windows keyed by state."""
    return reports.hourly_state_spend(decoded(spark, tables_dir, ["state", "gender", "amount", "txn_datetime"]))


def state_expense_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and spend per state and expense type; every record counts."""
    rows = decoded(spark, tables_dir, ["state", "expense_type", "amount"])
    return reports.key_totals(rows, {"State": "state", "Expense_type": "expense_type"})


def merchant_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and spend per merchant, payment type and transaction type."""
    rows = decoded(spark, tables_dir, ["merchant", "payment_type", "txn_type", "amount"])
    return reports.key_totals(rows, {"merchant": "merchant", "payment_type": "payment_type",
                                     "txn_type": "txn_type"})


def card_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, count and largest amount per card and UTC day."""
    return reports.card_daily_spend(decoded(spark, tables_dir, ["card_no", "txn_datetime", "amount"]))


def distinct_cards_per_state_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct cardholders (all, male, female) and transactions per state and day."""
    rows = decoded(spark, tables_dir, ["card_no", "state", "gender", "txn_datetime"])
    return reports.distinct_cards_per_state_day(rows)


def distinct_cards_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cards and exact transactions per five-minute window, tier and state."""
    rows = decoded(spark, tables_dir, ["card_no", "card_type", "state", "txn_datetime"])
    return reports.distinct_cards_per_window(rows)


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker hour, how late or early records reach the topic."""
    rows = decode_transactions(_topic(spark, tables_dir), fields=["txn_datetime"],
                               keep=["partition", "offset", "timestamp"])
    return reports.lateness_profile(rows)


def topic_replay_decode(spark: SparkSession, tables_dir: str, servers: str | None = None) -> DataFrame:
    """Replay the raw topic from its earliest record to the end and decode the nine table fields.

    Plain and string-wrapped objects decode alike. With ``servers`` the replay
    reads Kafka from the earliest to the latest offsets; otherwise the archived table.
    """
    from ..sources.topics import read_topic
    use_job_settings(spark)
    if servers:
        records = read_topic(spark, "txn-raw", servers=servers, starting="earliest", ending="latest")
    else:
        records = read_table(spark, tables_dir, "txn_topic", spread=True)
    return decode_transactions(records, fields=TABLE_FIELDS, unwrap=True)


TIER_MIX_SQL = "WITH " + DECODED_MESSAGES_SQL + """, per_tier AS (
  SELECT state AS "State", CAST(txn_datetime AS DATE) AS day, card_type AS "Card_type",
         count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS "Amount"
  FROM decoded WHERE txn_datetime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT "State", day, "Card_type", transactions, "Amount",
       transactions / sum(transactions) OVER (PARTITION BY "State", day) AS transaction_share,
       "Amount" / sum("Amount") OVER (PARTITION BY "State", day) AS amount_share
FROM per_tier"""


def tier_mix_per_state_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and transactions of each card tier within each state and UTC day, with shares."""
    return reports.tier_mix(decoded(spark, tables_dir, ["state", "card_type", "amount", "txn_datetime"]))


def feed_report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per five-minute window, state and expense type: raw-message totals beside feed totals.

    The raw side counts decoded transactions with an event time and sums their
    amounts; the feed side is the feed's own window totals. Gaps point at lost or
    repeated feed messages.
    """
    from ..operators import feed as feed_ops
    rows = decoded(spark, tables_dir, ["state", "expense_type", "amount", "txn_datetime"])
    raw = rows.groupBy(reports.tumbling_window(F.col("txn_datetime"), "5 minutes").alias("window"),
                       F.col("state").alias("State"), F.col("expense_type").alias("Expense_type")).agg(
        F.count("txn_datetime").alias("transactions"), F.sum("amount").cast("bigint").alias("Revenue"))
    raw = raw.where(F.col("transactions") > 0).select(F.col("window.start").alias("window_start"), "State",
                                                      "Expense_type", "transactions", "Revenue")
    feed = distinct_records(read_table(spark, tables_dir, "feed_topic", spread=True)
                            .select("partition", "offset", "value"))
    return reports.feed_reconciliation(raw, feed_ops.feed_window_totals(feed))


LATE_REVISIONS_SQL = "WITH " + DECODED_MESSAGES_SQL + """, per_trigger AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, txn_datetime) AS w, card_type AS "Card_type", state AS "State",
         date_trunc('minute', broker_ts) AS trig, count(*) AS n, CAST(sum(amount) AS BIGINT) AS amt
  FROM decoded WHERE txn_datetime IS NOT NULL GROUP BY 1, 2, 3, 4
), per_group AS (
  SELECT w, "Card_type", "State", min(trig) AS first_report, max(trig) AS last_update, count(*) AS updates,
         CAST(sum(n) - arg_min(n, trig) AS BIGINT) AS revising_rows,
         coalesce(sum(amt), 0) - arg_min(coalesce(amt, 0), trig) AS revised
  FROM per_trigger GROUP BY 1, 2, 3
)
SELECT strftime(w, '%Y-%m-%d %H:%M:%S') AS "start", strftime(w + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M:%S') AS "end",
       "Card_type", "State", first_report, last_update, updates, revising_rows,
       CASE WHEN revising_rows > 0 THEN CAST(revised AS BIGINT) END AS revised_amount
FROM per_group"""


def late_revisions(spark: SparkSession, tables_dir: str, trigger_seconds: int = 60) -> DataFrame:
    """Per report group, how rows arriving in later triggers revised an already published window."""
    rows = decode_transactions(_topic(spark, tables_dir),
                               fields=["card_type", "state", "amount", "txn_datetime"],
                               keep=["partition", "offset", "timestamp"])
    return reports.late_revisions(rows, trigger_seconds)


CARD_ACTIVITY_SQL = "WITH " + DECODED_MESSAGES_SQL + """, seconds AS (
  SELECT card_no, txn_datetime AS t, count(*) AS n FROM decoded
  WHERE card_no IS NOT NULL AND txn_datetime IS NOT NULL GROUP BY 1, 2
), gaps AS (
  SELECT card_no, t, n, epoch(t) - epoch(lag(t) OVER (PARTITION BY card_no ORDER BY t)) AS gap FROM seconds
)
SELECT card_no, CAST(sum(n) AS BIGINT) AS transactions, count(DISTINCT CAST(t AS DATE)) AS active_days,
       min(t) AS first_seen, max(t) AS last_seen, CAST(max(gap) AS BIGINT) AS longest_gap_s
FROM gaps GROUP BY card_no"""


def card_activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: transactions, active days, first and last time and the longest gap between them."""
    return reports.card_activity(decoded(spark, tables_dir, ["card_no", "txn_datetime"]))


CARD_VELOCITY_ALERTS_SQL = "WITH " + DECODED_MESSAGES_SQL + """, seconds AS (
  SELECT card_no, txn_datetime AS t, count(*) AS n, CAST(sum(amount) AS BIGINT) AS amt FROM decoded
  WHERE card_no IS NOT NULL AND txn_datetime IS NOT NULL GROUP BY 1, 2
), spans AS (
  SELECT card_no, t,
         sum(n) OVER w AS transactions, sum(amt) OVER w AS amount
  FROM seconds
  WINDOW w AS (PARTITION BY card_no ORDER BY t RANGE BETWEEN INTERVAL 599 SECONDS PRECEDING AND CURRENT ROW)
)
SELECT card_no, t AS span_end, CAST(transactions AS BIGINT) AS transactions, CAST(amount AS BIGINT) AS "Amount"
FROM spans WHERE transactions > 5 OR coalesce(amount, 0) > 100000"""


def card_velocity_alerts(spark: SparkSession, tables_dir: str, span_seconds: int = 600,
                         max_transactions: int = 5, max_amount: int = 100_000) -> DataFrame:
    """Cards with more than ``max_transactions`` transactions or more than ``max_amount`` spent
    within ten minutes, one row per alerting transaction second."""
    rows = decoded(spark, tables_dir, ["card_no", "txn_datetime", "amount"])
    return reports.velocity_alerts(rows, span_seconds, max_transactions, max_amount)


STATE_DAY_SUMMARY_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT state AS "State", CAST(txn_datetime AS DATE) AS day, count(*) AS transactions,
       CAST(sum(amount) AS BIGINT) AS "Amount", count(DISTINCT card_no) AS cards,
       CASE WHEN count(txn_type) > 0
            THEN count(*) FILTER (WHERE txn_type = 'Online') / count(txn_type) END AS online_share
FROM decoded WHERE txn_datetime IS NOT NULL GROUP BY 1, 2"""


def state_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and UTC day: transactions, spend, distinct cards and the online share."""
    rows = decoded(spark, tables_dir, ["card_no", "state", "amount", "txn_datetime", "txn_type"])
    return reports.state_day_summary(rows)


EXPENSE_MIX_SQL = "WITH " + DECODED_MESSAGES_SQL + """, per_type AS (
  SELECT card_type AS "Card_type", CAST(txn_datetime AS DATE) AS day, expense_type AS "Expense_type",
         count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS "Amount"
  FROM decoded WHERE txn_datetime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT "Card_type", day, "Expense_type", transactions, "Amount",
       transactions / sum(transactions) OVER (PARTITION BY "Card_type", day) AS transaction_share,
       "Amount" / sum("Amount") OVER (PARTITION BY "Card_type", day) AS amount_share
FROM per_type"""


def expense_mix_per_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and transactions of each expense category within each card tier and UTC day, with shares."""
    return reports.expense_mix(decoded(spark, tables_dir, ["card_type", "expense_type", "amount", "txn_datetime"]))


MERCHANT_HOUR_PROFILE_SQL = "WITH " + DECODED_MESSAGES_SQL + """, agg AS (
  SELECT merchant, payment_type, CAST(hour(txn_datetime) AS INTEGER) AS hour, count(*) AS transactions,
         CAST(sum(amount) AS BIGINT) AS "Amount", count(DISTINCT CAST(txn_datetime AS DATE)) AS active_days
  FROM decoded WHERE txn_datetime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT merchant, payment_type, hour, transactions, "Amount", active_days,
       transactions / active_days AS transactions_per_day, "Amount" / active_days AS amount_per_day
FROM agg"""


def merchant_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant, payment type and UTC hour of day: totals, active days and per-day averages."""
    return reports.merchant_hour_profile(
        decoded(spark, tables_dir, ["merchant", "payment_type", "amount", "txn_datetime"]))
