"""Decoding raw transaction messages into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.json_codec import parse_message, unwrap_json_string, value_text
from ..functions.schemas import MESSAGE_FIELDS, TABLE_FIELDS
from .records import RECORD_KEY, distinct_records


def decode_transactions(topic: DataFrame, fields: list[str] | None = None,
                        keep: list[str] | None = None, unwrap: bool = False,
                        dedupe: bool = True) -> DataFrame:
    """Decode the ``value`` bytes of transaction records into flat message columns.

    Bad input never raises: unparseable, empty, array or wrapped values give null
    fields; a field of the wrong type gives null for that field only. Fields are
    matched by exact, case-sensitive name and extra keys are ignored.

    fields  message fields to keep (default all twelve, in message order)
    keep    record columns to carry along (default partition and offset)
    unwrap  also accept an object wrapped inside a JSON string
    dedupe  collapse stored copies of one (partition, offset) record
    """
    wanted = fields or MESSAGE_FIELDS
    carry = RECORD_KEY if keep is None else keep
    text = value_text(F.col("value"))
    if unwrap:
        text = unwrap_json_string(text)
    msg = parse_message(text, wanted)
    out = topic.select(*carry, *[msg[name].alias(name) for name in wanted])
    return distinct_records(out) if dedupe else out


def conform_columns(df: DataFrame, columns: list[str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Put rows in the fixed transaction-table column order, dropping other fields."""
    return df.select(*(keep or []), *(columns or TABLE_FIELDS))


def with_event_time(df: DataFrame, source: str = "txn_datetime", target: str = "Datetime") -> DataFrame:
    """Add the event timestamp column. Text is parsed strictly; timestamps pass through."""
    column = F.col(source)
    dtype = dict(df.dtypes)[source]
    if dtype == "string":
        from ..functions.times import parse_event_time
        column = parse_event_time(column)
    return df.withColumn(target, column.cast("timestamp"))


# Output names of the report and feed, as a map from decoded field to output name.
OUTPUT_NAMES = {
    "card_no": "Card_no",
    "card_type": "Card_type",
    "state": "State",
    "expense_type": "Expense_type",
    "amount": "Amount",
}


def output_names(df: DataFrame, keep: list[str] | None = None, revenue: bool = True) -> DataFrame:
    """Rename decoded fields to the output names; copy amount to Revenue. Values unchanged.

    Names are set with explicit aliases, so no lower-case column survives beside
    its renamed twin.
    """
    cols: list[Column] = [F.col(src).alias(dst) for src, dst in OUTPUT_NAMES.items()]
    if revenue:
        cols.append(F.col("amount").alias("Revenue"))
    return df.select(*(keep or []), *cols)
