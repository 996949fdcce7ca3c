"""Audit jobs over the card table, the transaction topic and the enriched feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import checks, profiles
from ..operators.decode import decode_transactions
from ..operators.feed import feed_consistency
from ..operators.records import distinct_records
from ..functions.json_codec import CORRUPT_FIELD, parse_message, parse_wire, value_text
from ..functions.schemas import MESSAGE_FIELDS
from ..session import use_job_settings, work_dir
from ..sinks.files import UniquenessError, write_unique_cards
from ..sources.topics import RECORD_COLUMNS
from ..tables import read_table


from .transactions import DECODED_MESSAGES_SQL

# DuckDB reference SQL for the audits (used by the tests on another engine).
UNIQUE_KEY_GATE_SQL = """
SELECT count(*) AS "rows", count(DISTINCT card_no) AS distinct_keys,
       count(DISTINCT card_no) = count(*) AS passed
FROM cards"""

CARD_DUPLICATES_SQL = """
WITH versions AS (
  SELECT card_no, age, gender, card_type, city, state, count(*) AS n
  FROM cards GROUP BY ALL
)
SELECT card_no, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS versions, count(*) > 1 AS conflicting
FROM versions GROUP BY card_no HAVING sum(n) >= 2"""

CARD_CITY_MISMATCH_SQL = """
SELECT DISTINCT c.card_no, c.city, c.state,
       CASE WHEN c.city IS NULL OR c.state IS NULL THEN 'missing'
            WHEN c.city NOT IN (SELECT city FROM cities) THEN 'unknown_city'
            ELSE 'wrong_state' END AS issue
FROM cards c
WHERE NOT EXISTS (SELECT 1 FROM cities x WHERE x.city = c.city AND x.state = c.state)"""

EXPENSE_RANGES_SQL = """
WITH parts AS (
  SELECT expense_type, regexp_replace(min_max, '\\s', '', 'g') AS mm FROM expense_ranges
), bounds AS (
  SELECT expense_type,
         CASE WHEN regexp_matches(split_part(mm, ',', 1), '^[+-]?[0-9]+$')
              THEN TRY_CAST(split_part(mm, ',', 1) AS INTEGER) END AS lo,
         CASE WHEN strpos(mm, ',') > 0 AND regexp_matches(substr(mm, strpos(mm, ',') + 1), '^[+-]?[0-9]+$')
              THEN TRY_CAST(substr(mm, strpos(mm, ',') + 1) AS INTEGER) END AS hi
  FROM parts
)
SELECT expense_type, lo, hi, coalesce(lo <= hi, false) AS valid FROM bounds"""

AMOUNT_RANGE_CHECK_SQL = "WITH " + DECODED_MESSAGES_SQL + ", ranges AS (" + EXPENSE_RANGES_SQL + """
)
SELECT d.expense_type, count(*) AS transactions,
       count(*) FILTER (WHERE d.amount IS NULL) AS null_amounts,
       min(d.amount) AS min_amount, max(d.amount) AS max_amount,
       CASE WHEN bool_or(r.expense_type IS NOT NULL)
            THEN count(*) FILTER (WHERE d.amount < r.lo OR d.amount > r.hi) END AS out_of_range
FROM decoded d LEFT JOIN ranges r ON d.expense_type = r.expense_type
GROUP BY d.expense_type"""

MESSAGE_CARD_MISMATCH_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT d."partition", d."offset", d.card_no,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cards c WHERE c.card_no = d.card_no) THEN 'unknown_card'
            ELSE 'details_differ' END AS issue
FROM decoded d
WHERE d.card_no IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM cards c WHERE c.card_no = d.card_no
    AND CAST(c.age AS VARCHAR) IS NOT DISTINCT FROM d.age AND c.gender IS NOT DISTINCT FROM d.gender
    AND c.card_type IS NOT DISTINCT FROM d.card_type AND c.city IS NOT DISTINCT FROM d.city
    AND c.state IS NOT DISTINCT FROM d.state)"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies
FROM txn_topic GROUP BY "partition"
"""

RETRY_SUSPECTS_SQL = """
WITH records AS (
  SELECT "partition", "offset", any_value(value) AS value, timezone('UTC', any_value("timestamp")) AS ts
  FROM txn_topic GROUP BY "partition", "offset"
)
SELECT value, count(*) AS records, min(ts) AS first_seen, max(ts) AS last_seen
FROM records WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2"""

LUHN_SQL_BODY = """list_sum(list_transform(range(length({b})), lambda i:
    CASE WHEN i % 2 = 0
         THEN (CAST(substr({b}, length({b}) - i, 1) AS INTEGER) * 2)
              - CASE WHEN CAST(substr({b}, length({b}) - i, 1) AS INTEGER) * 2 > 9 THEN 9 ELSE 0 END
         ELSE CAST(substr({b}, length({b}) - i, 1) AS INTEGER) END))"""

CARD_CHECK_DIGIT_SQL = """
WITH numbers AS (
  SELECT DISTINCT card_no, substr(card_no, 1, length(card_no) - 1) AS body
  FROM cards WHERE regexp_matches(card_no, '^[0-9]{2,}$')
), digits AS (
  SELECT card_no, body, CAST((10 - (""" + LUHN_SQL_BODY.format(b="body") + """) % 10) % 10 AS INTEGER) AS check_digit
  FROM numbers
)
SELECT card_no, body, check_digit, body || CAST(check_digit AS VARCHAR) AS completed FROM digits"""

CARD_LUHN_AUDIT_SQL = """
WITH numbers AS (
  SELECT card_no, count(*) AS "rows" FROM cards GROUP BY card_no
), checked AS (
  SELECT card_no, "rows",
         CASE WHEN regexp_matches(card_no, '^[0-9]+$')
              THEN CAST((10 - (""" + LUHN_SQL_BODY.format(b="substr(card_no, 1, length(card_no) - 1)") + """) % 10) % 10 AS INTEGER)
         END AS expected_last
  FROM numbers
)
SELECT card_no, coalesce(regexp_matches(card_no, '^5[1-5][0-9]{14}$'), false) AS well_formed,
       coalesce(expected_last = CAST(right(card_no, 1) AS INTEGER), false) AS luhn_valid,
       expected_last, "rows"
FROM checked"""


DECODE_QUARANTINE_SQL = "WITH " + DECODED_MESSAGES_SQL + """, judged AS (
  SELECT d.*, r.value,
    list_filter([CASE WHEN card_no IS NULL THEN 'card_no' END, CASE WHEN age IS NULL THEN 'age' END,
                 CASE WHEN gender IS NULL THEN 'gender' END, CASE WHEN card_type IS NULL THEN 'card_type' END,
                 CASE WHEN city IS NULL THEN 'city' END, CASE WHEN state IS NULL THEN 'state' END,
                 CASE WHEN txn_datetime IS NULL THEN 'txn_datetime' END, CASE WHEN amount IS NULL THEN 'amount' END,
                 CASE WHEN expense_type IS NULL THEN 'expense_type' END,
                 CASE WHEN txn_type IS NULL THEN 'txn_type' END, CASE WHEN merchant IS NULL THEN 'merchant' END,
                 CASE WHEN payment_type IS NULL THEN 'payment_type' END], lambda x: x IS NOT NULL) AS nulls,
    CASE WHEN r.value IS NULL OR octet_length(r.value) = 0 THEN 'empty'
         WHEN NOT json_valid(decode(r.value)) THEN 'unparseable'
         WHEN json_type(decode(r.value)) = 'VARCHAR'
              AND coalesce(json_valid(json_extract_string(decode(r.value), '$')), false)
              AND json_type(json_extract_string(decode(r.value), '$')) = 'OBJECT' THEN 'wrapped'
         WHEN json_type(decode(r.value)) <> 'OBJECT' THEN 'not_object'
    END AS early_reason
  FROM decoded d JOIN records r USING ("partition", "offset")
)
SELECT "partition", "offset", coalesce(early_reason, 'invalid_fields') AS reason,
       CASE WHEN early_reason IS NULL THEN nulls ELSE []::VARCHAR[] END AS null_fields, value
FROM judged WHERE early_reason IS NOT NULL OR len(nulls) > 0"""


def _t(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    use_job_settings(spark)
    return read_table(spark, tables_dir, name, spread=spread)


def unique_key_gate(spark: SparkSession, tables_dir: str, expected: int | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write the card table as a snapshot if its card numbers are unique; report the check in one row.

    A refused table writes nothing, so an earlier snapshot under ``out_dir`` stays the newest.
    """
    try:
        gate = write_unique_cards(_t(spark, tables_dir, "cards"), out_dir or work_dir(spark, "gated-cards"), expected)
    except UniquenessError as refused:
        gate = refused.gate
    return spark.createDataFrame([gate], "rows bigint, distinct_keys bigint, passed boolean")


def card_check_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct Luhn check digit for each distinct all-digit card number."""
    return checks.card_check_digits(_t(spark, tables_dir, "cards"))


def card_luhn_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and Luhn validity of each distinct card number; no card is rejected."""
    return checks.luhn_audit(_t(spark, tables_dir, "cards"))


def card_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card numbers on two or more card rows and how many holder versions they carry."""
    return checks.card_duplicates(_t(spark, tables_dir, "cards"))


def card_city_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose city and state are not a row of the city lookup."""
    return checks.card_city_mismatch(_t(spark, tables_dir, "cards"), _t(spark, tables_dir, "cities"))


def expense_range_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer bounds per expense category from the configured 'lo,hi' text."""
    return checks.expense_ranges(_t(spark, tables_dir, "expense_ranges"))


def amount_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expense category, transactions and amounts outside the configured range."""
    rows = decode_transactions(_t(spark, tables_dir, "txn_topic", spread=True), fields=["expense_type", "amount"])
    return checks.amount_range_check(rows, _t(spark, tables_dir, "expense_ranges"))


def message_card_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages naming unknown cards or card details no issued version has."""
    rows = decode_transactions(_t(spark, tables_dir, "txn_topic", spread=True),
                               fields=["card_no", "age", "gender", "card_type", "city", "state"])
    return checks.message_card_mismatch(rows, _t(spark, tables_dir, "cards"))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, missing offsets and stored copies per topic partition."""
    return profiles.offset_gaps(_t(spark, tables_dir, "txn_topic").select("partition", "offset"))


def retry_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bytes delivered at more than one offset, for review."""
    return profiles.retry_suspects(_t(spark, tables_dir, "txn_topic", spread=True))


def feed_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records with broken indicators, missing fields, bad revenue or unexpected keys."""
    feed = _t(spark, tables_dir, "feed_topic", spread=True).select("partition", "offset", "value")
    # Issues are computed per stored row, then copies collapse on the narrow result.
    return distinct_records(feed_consistency(feed), keep_if=F.size("issues") > 0)


def quarantine_split(topic: DataFrame) -> DataFrame:
    """Distinct transaction records, decoded and judged in one pass.

    Columns: the record as it came, outcome ('clean' or 'quarantine'), reason,
    null_fields and the twelve decoded fields. Written partitioned by outcome, clean readers prune straight to
    their partition and no record is decoded twice.
    """
    # Copies go first: raw records cross the shuffle once, and the decode runs behind it.
    records = distinct_records(topic.select(*RECORD_COLUMNS))
    raw = parse_wire(value_text(F.col("value")), flag_corrupt=True)
    msg = parse_message(value_text(F.col("value")), raw=raw)
    clean_object = raw.isNotNull() & raw[CORRUPT_FIELD].isNull()
    decoded = records.select(*RECORD_COLUMNS, clean_object.alias("_object"),
                             *[msg[n].alias(n) for n in MESSAGE_FIELDS])
    reason, null_fields = checks.quarantine_reason(F.col("value"), {n: F.col(n) for n in MESSAGE_FIELDS},
                                                   is_object=F.col("_object"))
    return decoded.select(
        *RECORD_COLUMNS,
        F.when(reason.isNull(), "clean").otherwise("quarantine").alias("outcome"),
        reason.alias("reason"), null_fields.alias("null_fields"),
        *MESSAGE_FIELDS)


def write_quarantine_split(judged: DataFrame, path: str) -> None:
    """Store judged records as a table partitioned by outcome."""
    judged.write.mode("errorifexists").partitionBy("outcome").parquet(path)


def decode_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge every transaction record, store clean and quarantined records, return the quarantine."""
    path = out_dir or work_dir(spark, "decode-quarantine")
    write_quarantine_split(quarantine_split(_t(spark, tables_dir, "txn_topic", spread=True)), path)
    stored = spark.read.parquet(path)
    return stored.where(F.col("outcome") == "quarantine").select(
        "partition", "offset", "reason", "null_fields", "value")
