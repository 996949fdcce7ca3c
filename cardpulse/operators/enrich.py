"""Enrichment: indicator columns, feed messages, producer messages and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.flags import gender_indicators, tier_indicators
from ..functions.json_codec import feed_value, message_value, one_json_value
from ..functions.schemas import MESSAGE_FIELDS, POINT_MEASUREMENT
from ..functions.times import parse_iso_time


def with_gender_flags(df: DataFrame, gender: str = "gender") -> DataFrame:
    """Add Male and Female: 1 for exactly 'M' / 'F', else 0 (never null)."""
    return df.withColumns(gender_indicators(F.col(gender)))


def with_tier_flags(df: DataFrame, card_type: str = "card_type") -> DataFrame:
    """Add Platinum, Silver, Gold and Signature one-hot indicators (exact match)."""
    return df.withColumns(tier_indicators(F.col(card_type)))


def feed_messages(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed feed messages from decoded transactions.

    key is the card number; value is compact JSON with Datetime (ISO-8601 UTC with
    milliseconds), the six indicators, State, Revenue and Expense_type, in that
    order; null fields are left out. A stateless projection: no shuffle.
    """
    columns = {
        "Datetime": F.col("txn_datetime"),
        **gender_indicators(F.col("gender")),
        **tier_indicators(F.col("card_type")),
        "State": F.col("state"),
        "Revenue": F.col("amount"),
        "Expense_type": F.col("expense_type"),
    }
    return df.select(*(keep or []), F.col("card_no").alias("key"), feed_value(columns).alias("value"))


def transaction_messages(df: DataFrame, keep: list[str] | None = None,
                         fields: list[str] | None = None) -> DataFrame:
    """Producer message bytes for typed transaction rows (12 fields by default).

    amount is a JSON number; every other field is a JSON string, age included;
    txn_datetime is written as 'yyyy-MM-dd HH:mm:ss'.
    """
    return df.select(*(keep or []), message_value(fields or MESSAGE_FIELDS).alias("value"))


def to_points(feed: DataFrame, keep: list[str] | None = None,
              measurement: str = POINT_MEASUREMENT) -> DataFrame:
    """Time-series points from feed message values.

    measurement is fixed, tags are empty, time is the Datetime field read as
    ISO-8601 UTC (null when missing or unreadable) and fields is the whole value
    parsed as JSON with its types kept (null when not valid JSON).
    """
    text = one_json_value(feed["value"].cast("string"))
    return feed.select(
        *(keep or []),
        F.lit(measurement).alias("measurement"),
        parse_iso_time(F.get_json_object(text, "$.Datetime")).alias("time"),
        F.create_map().cast("map<string,string>").alias("tags"),
        F.try_parse_json(text).alias("fields"),
    )
