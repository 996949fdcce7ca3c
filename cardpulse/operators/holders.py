"""Card holders: settling conflicting card details, and hiding who a transaction belongs to."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.schemas import CARD_FIELDS

EXPORTED_DETAILS = ["age_from", "gender", "card_type", "state"]


def settle_cards(cards: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per card number, and the versions of the card numbers that can't be settled.

    Rows equal in all six card fields are one version. Of several versions of a number, the one
    that the latest message (by broker time, partition, offset) names in full is right. Without
    such a message all versions are returned as unsettled, as are rows without a number.
    ``messages`` has the card fields as text with ``timestamp``, ``partition`` and ``offset``.
    """
    versions = cards.select(*CARD_FIELDS).distinct()
    # A hot card's messages fold to its few versions before the shuffle.
    named = messages.groupBy(*[F.col(c).alias(f"m_{c}") for c in CARD_FIELDS]).agg(
        F.max(F.struct("timestamp", "partition", "offset")).alias("named"))
    same = F.lit(True)
    for c in CARD_FIELDS:
        same = same & F.col(c).cast("string").eqNullSafe(F.col(f"m_{c}"))
    per_card = versions.join(named, same, "left").groupBy("card_no").agg(
        F.count("*").alias("versions"), F.max(F.struct("named", *CARD_FIELDS)).alias("latest"))
    settled = per_card.where(F.col("card_no").isNotNull()
                             & ((F.col("versions") == 1) | F.col("latest.named").isNotNull())).select(
        *[F.col(f"latest.{c}").alias(c) for c in CARD_FIELDS])
    numbers = settled.select(F.col("card_no").alias("_settled"))
    return settled, versions.join(numbers, F.col("card_no") == F.col("_settled"), "left_anti")


def keyed_token(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, as hexadecimal digits; null for null.

    The key becomes part of the query plan, so event logs need the same care as the secret.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (bytes(b ^ pad for b in key) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(F.lit(inner), text.cast("binary")), 256)
    return F.sha2(F.concat(F.lit(outer), F.unhex(digest)), 256)


def without_identities(transactions: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """Transactions with a token for the card number and only common holder details.

    Ages are rounded down to tens. The combination of age, gender, tier and state stays where at
    least ``k`` different card numbers share it (null equals null); elsewhere all four are null.
    """
    age_from = F.when(F.col("age").rlike(r"^[0-9]{1,3}\z"), F.floor(F.col("age").try_cast("int") / 10) * 10).cast("int")
    rows = transactions.withColumn("age_from", age_from)
    per_card = rows.groupBy(*EXPORTED_DETAILS, "card_no").agg(F.count("card_no").alias("n"))
    common = (per_card.where(F.col("n") > 0).groupBy(*[F.col(c).alias(f"c_{c}") for c in EXPORTED_DETAILS])
              .agg(F.count("*").alias("cards")).where(F.col("cards") >= k))
    same = F.lit(True)
    for c in EXPORTED_DETAILS:
        same = same & F.col(c).eqNullSafe(F.col(f"c_{c}"))
    return rows.join(common, same, "left").select(
        "partition", "offset", keyed_token(F.col("card_no"), secret).alias("card_token"),
        *[F.col(f"c_{c}").alias(c) for c in EXPORTED_DETAILS],
        "txn_datetime", "amount", "expense_type", "txn_type", "merchant", "payment_type")
