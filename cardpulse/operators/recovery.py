"""Reading transactions out of messages with small faults: other spellings, stray spaces, numbers as text."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.json_codec import PARSE_OPTIONS, one_json_value, unwrap_json_string, value_text
from ..functions.schemas import EVENT_TIME_FORMAT, GENDERS, MESSAGE_FIELDS, TIER_ORDER
from ..functions.text import int_from_text
from ..functions.times import parse_event_time
from .records import RECORD_KEY, distinct_records

SPACE = " \t\r\n"
DASHED_TIME_FORMATS = ["yyyy-MM-dd HH-mm-ss", "yyyy-MM-dd'T'HH-mm-ss"]


def named_value(entries: Column, name: str) -> Column:
    """The value of the key ``name``, else of the only key that equals it in another letter case, else null."""
    exact = F.filter(entries, lambda e: e["key"] == name)
    alike = F.filter(entries, lambda e: F.lower(e["key"]) == name)
    single = F.size(F.array_distinct(F.transform(alike, lambda e: e["key"]))) == 1
    return F.when(F.size(exact) > 0, F.element_at(exact, -1)["value"]).when(single, F.element_at(alike, -1)["value"])


def listed_spelling(text: Column, known: list[str]) -> Column:
    """The value of ``known`` that ``text`` equals in any letter case, else null."""
    return F.coalesce(*[F.when(F.lower(text) == k.lower(), F.lit(k)) for k in known])


def mended_fields(exact: Column, entries: Column) -> dict[str, Column]:
    """The twelve message fields as far as their meaning is certain.

    ``exact`` holds the texts under the fields' own names; ``entries`` are the message's keys and values,
    for fields that have none there.
    """
    def mended(name: str) -> Column:
        trimmed = F.btrim(F.coalesce(exact[name], named_value(entries, name)), F.lit(SPACE))
        value = F.when(trimmed != "", trimmed)
        if name == "gender":
            return listed_spelling(value, GENDERS)
        if name == "card_type":
            return listed_spelling(value, TIER_ORDER)
        if name == "amount":
            return F.when(~value.startswith("+"), int_from_text(value, allow_dot_zero=True))
        if name == "txn_datetime":
            return F.coalesce(parse_event_time(value), *[F.try_to_timestamp(value, F.lit(f)) for f in DASHED_TIME_FORMATS])
        return value

    return {name: mended(name) for name in MESSAGE_FIELDS}


def recover_transactions(records: DataFrame) -> DataFrame:
    """Judge every record: the twelve fields with small faults mended, ``recovered``, ``valid`` and the raw ``value``.

    Fields are found in any letter case, in plain messages and in those wrapped in a JSON string; text
    loses white space at its ends. ``recovered`` tells that the strict decoding gives another row. A row
    is ``valid`` with a card number of 16 digits, a time, an amount and a category; all others keep
    their ``value``. Stored copies of a record count once.
    """
    texts = records.select(*RECORD_KEY, "value", value_text(F.col("value")).alias("text"))
    texts = texts.withColumn("inner", one_json_value(unwrap_json_string(F.col("text"))))
    all_text = ", ".join(f"{name} string" for name in MESSAGE_FIELDS)
    parsed = texts.select(*RECORD_KEY, "value", "inner", (F.col("inner") != F.col("text")).alias("wrapped"),
                          F.from_json("inner", all_text, PARSE_OPTIONS).alias("exact"),
                          F.from_json("inner", "amount int", PARSE_OPTIONS)["amount"].alias("whole_amount"))
    # Only messages that lack a field are searched for other spellings of its name.
    lacking = reduce(or_, [F.col(f"exact.{name}").isNull() for name in MESSAGE_FIELDS])
    entries = F.when(lacking, F.map_entries(F.from_json("inner", "map<string,string>", PARSE_OPTIONS)))
    read = parsed.withColumn("entries", entries).select(
        *RECORD_KEY, "value", "wrapped", "exact", "whole_amount",
        *[c.alias(name) for name, c in mended_fields(F.col("exact"), F.col("entries")).items()])
    strict = {name: F.col(f"exact.{name}") for name in MESSAGE_FIELDS} | {
        "amount": F.col("whole_amount"), "txn_datetime": parse_event_time(F.col("exact.txn_datetime"))}
    differs = reduce(or_, [~F.col(name).eqNullSafe(value) for name, value in strict.items()], F.col("wrapped"))
    needed = [F.col(c).isNotNull() for c in ("txn_datetime", "amount", "expense_type")]
    valid = reduce(and_, needed, F.coalesce(F.col("card_no").rlike(r"^[0-9]{16}\z"), F.lit(False)))
    judged = read.select(*RECORD_KEY, *MESSAGE_FIELDS, (valid & differs).alias("recovered"), valid.alias("valid"), "value")
    return distinct_records(judged.withColumn("value", F.when(~F.col("valid"), F.col("value"))))
