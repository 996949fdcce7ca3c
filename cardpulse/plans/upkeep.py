"""Jobs that keep the stored tables in order: one transaction history, a card table without conflicts,
transactions recovered from faulty messages, and no trace of removed cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.schemas import CARD_FIELDS, MESSAGE_FIELDS, TABLE_FIELDS
from ..operators.decode import decode_transactions
from ..operators.erasure import removed_traces, without_traces
from ..operators.holders import settle_cards
from ..operators.ingest import judge_log_lines, judge_messages
from ..operators.recovery import recover_transactions
from ..session import use_job_settings, work_dir
from ..sinks.files import write_unique_cards
from ..storage import write_once
from ..streaming.jobs import run_until_done
from ..tables import read_table
from .logs import VALID_LOG_ROWS_SQL
from .streams import clean_records
from .transactions import DECODED_MESSAGES_SQL, UNWRAPPED_MESSAGES_SQL

HISTORY_COLUMNS = ["source", *TABLE_FIELDS]

# Tables that hold card numbers: the columns to search, and those that tell a table's rows apart.
SEARCHED_TABLES = {
    "txn_topic": (["key", "value"], ["partition", "offset"]),
    "feed_topic": (["key", "value"], ["partition", "offset"]),
    "txn_log": (["card_no"], ["card_no"]),
    "card_changes": (["card_no"], ["card_no"]),
}

# DuckDB reference SQL.
TRANSACTION_HISTORY_SQL = "SELECT 'log' AS source, * EXCLUDE (log_file) FROM (" + VALID_LOG_ROWS_SQL + """)
UNION ALL BY NAME
SELECT 'topic' AS source, * FROM (WITH """ + UNWRAPPED_MESSAGES_SQL + """
  SELECT card_no, TRY_CAST(regexp_replace(age, '\\.0$', '') AS INTEGER) AS age, gender, card_type, city, state,
         txn_datetime, amount, expense_type
  FROM decoded
  WHERE regexp_full_match(card_no, '[0-9]{16}') AND regexp_full_match(age, '[+-]?[0-9]+(\\.0)?')
    AND TRY_CAST(regexp_replace(age, '\\.0$', '') AS INTEGER) IS NOT NULL
    AND amount IS NOT NULL AND txn_datetime IS NOT NULL AND expense_type IS NOT NULL)"""

SETTLED_CARDS_SQL = "WITH " + DECODED_MESSAGES_SQL + """, versions AS (
  SELECT *, count(*) OVER (PARTITION BY card_no) AS n
  FROM (SELECT DISTINCT card_no, age, gender, card_type, city, state FROM cards)
), ranked AS (
  SELECT v.*, d.broker_ts, row_number() OVER (
           PARTITION BY v.card_no ORDER BY d.broker_ts DESC NULLS LAST, d."partition" DESC, d."offset" DESC) AS place
  FROM versions v LEFT JOIN decoded d
    ON d.card_no = v.card_no AND d.age IS NOT DISTINCT FROM CAST(v.age AS VARCHAR)
   AND d.gender IS NOT DISTINCT FROM v.gender AND d.card_type IS NOT DISTINCT FROM v.card_type
   AND d.city IS NOT DISTINCT FROM v.city AND d.state IS NOT DISTINCT FROM v.state
)
SELECT card_no, age, gender, card_type, city, state FROM ranked
WHERE place = 1 AND card_no IS NOT NULL AND (n = 1 OR broker_ts IS NOT NULL)"""


def transaction_history_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_per_trigger: int | None = None) -> DataFrame:
    """Bring the transaction log and the raw topic into one typed table; return its valid rows.

    The table lies under ``<out_dir>/history``, with valid and quarantined rows in partitions of
    their own; quarantined ones keep their raw content. The topic is followed as a stream. Another
    run on the same folder resumes after the last stored batch and loads no log twice.
    """
    use_job_settings(spark)
    root = out_dir or work_dir(spark, "transaction-history")
    table = f"{root}/history"

    def history(judged: DataFrame, source: str, raw) -> DataFrame:
        return judged.select(F.lit(source).alias("source"), *TABLE_FIELDS, F.when(~F.col("valid"), raw).alias("raw"),
                             F.when(F.col("valid"), "valid").otherwise("quarantine").alias("outcome"))

    lines = judge_log_lines(read_table(spark, tables_dir, "txn_log", spread=True), keep=["log_file"])
    as_read = F.to_json(F.struct("log_file", *[F.col(f"raw_{c}").alias(c) for c in TABLE_FIELDS]), {"ignoreNullFields": "false"})
    from_log = history(lines, "log", as_read.cast("binary"))
    write_once(from_log, f"{table}/load=log", partition_by="outcome")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_once(history(judge_messages(batch), "topic", F.col("value")), f"{table}/load=topic-{batch_id}", partition_by="outcome")

    records = clean_records(spark, tables_dir, root, max_per_trigger=max_per_trigger)
    writer = (records.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
              .trigger(availableNow=True))
    run_until_done(writer.start())
    stored = spark.read.schema(from_log.schema.add("load", "string")).parquet(table)
    return stored.where(F.col("outcome") == "valid").select(*HISTORY_COLUMNS)


def card_table_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle card numbers with conflicting details by the latest message and publish the card snapshot.

    All versions of numbers that no message settles are stored under ``quarantine``. The snapshot
    under ``<out_dir>/cards`` is replaced only if card numbers are then unique.
    """
    use_job_settings(spark)
    root, run = out_dir or work_dir(spark, "card-repair"), work_dir(spark, "settled-cards")
    messages = decode_transactions(read_table(spark, tables_dir, "txn_topic", spread=True), CARD_FIELDS,
                                   keep=["partition", "offset", "timestamp"], dedupe=False)
    settled, unsettled = settle_cards(read_table(spark, tables_dir, "cards"), messages)
    settled.write.parquet(run)
    unsettled.write.mode("append").parquet(f"{root}/quarantine")
    stored = spark.read.parquet(run)
    write_unique_cards(stored, f"{root}/cards")
    return stored


def transaction_recovery(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the transactions that can be read from all messages, small faults mended; return them.

    The table lies under ``<out_dir>/transactions``. Records that stay unreadable or incomplete are
    beside them in the partition ``outcome=quarantine``, with their raw value.
    """
    use_job_settings(spark)
    path = f"{out_dir or work_dir(spark, 'transaction-recovery')}/transactions"
    judged = recover_transactions(read_table(spark, tables_dir, "txn_topic", spread=True))
    outcome = F.when(F.col("valid"), "valid").otherwise("quarantine").alias("outcome")
    stored = judged.select("partition", "offset", *MESSAGE_FIELDS, "recovered", "value", outcome)
    stored.write.partitionBy("outcome").parquet(path)
    clean = spark.read.schema(stored.schema).parquet(path).where(F.col("outcome") == "valid")
    return clean.select("partition", "offset", *MESSAGE_FIELDS, "recovered")


def removed_card_erasure(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write topics, log and card changes without any row that names a card missing in the card table.

    The cleaned tables lie under ``out_dir`` by their own names; the given ones stay. What is found is
    cached while its table is written and dropped then, as it holds the numbers to be erased. Returns
    what each table lost.
    """
    use_job_settings(spark)
    root = out_dir or work_dir(spark, "removed-card-erasure")
    cards = read_table(spark, tables_dir, "cards")
    lost = []
    for name, (searched, row_key) in SEARCHED_TABLES.items():
        table, path = read_table(spark, tables_dir, name), f"{root}/{name}.parquet"
        removed = removed_traces(table, searched, row_key, cards).persist()
        try:
            cards_erased = removed.select("trace").distinct().count()
            # Planned once the cache is filled: its size tells whether the table's rows need a shuffle.
            without_traces(table, row_key, removed).write.parquet(path)
        finally:
            removed.unpersist(blocking=True)
        before, kept = table.count(), spark.read.schema(table.schema).parquet(path).count()
        lost.append((name, before, before - kept, cards_erased))
    return spark.createDataFrame(lost, "table_name string, rows_before long, rows_erased long, cards_erased long")
