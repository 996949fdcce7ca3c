"""Schemas and value domains of the transaction system."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a raw transaction message, in message order.
MESSAGE_FIELDS = [
    "card_no", "age", "gender", "card_type", "city", "state", "txn_datetime",
    "amount", "expense_type", "txn_type", "merchant", "payment_type",
]

# Fields of the transaction table (CSV log and SQL table), in their fixed order.
TABLE_FIELDS = [
    "card_no", "age", "gender", "card_type", "city", "state", "txn_datetime",
    "amount", "expense_type",
]

# Columns of the card table.
CARD_FIELDS = ["card_no", "age", "gender", "card_type", "city", "state"]

# Typed transaction table.
TABLE_SCHEMA = T.StructType([
    T.StructField("card_no", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("txn_datetime", T.TimestampType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("expense_type", T.StringType()),
])

CARD_SCHEMA = T.StructType([
    T.StructField("card_no", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

# Columns of a topic record, as a Kafka source delivers them.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Fields of an enriched feed message value, in output order.
FEED_FIELDS = [
    "Datetime", "Male", "Female", "Platinum", "Silver", "Gold", "Signature",
    "State", "Revenue", "Expense_type",
]

# Gender values and the indicator column each one sets.
GENDER_FLAGS = {"Male": "M", "Female": "F"}

# Card tiers; each is also the name of its indicator column.
CARD_TIERS = ["Platinum", "Silver", "Gold", "Signature"]

# Value domains used by the generators.
GENDERS = ["M", "F"]
TIER_ORDER = ["Silver", "Gold", "Platinum", "Signature"]
TXN_TYPES = ["Online", "Swipe"]
MERCHANTS = ["M1", "M2", "M3", "M4"]
PAYMENT_TYPES = ["P1", "P2"]
# Mastercard issuer prefixes used for generated 16-digit card numbers.
CARD_PREFIXES = ["51", "52", "53", "54", "55"]
CARD_NUMBER_LENGTH = 16
MIN_AGE, MAX_AGE = 18, 60

# Time-series measurement that holds one point per feed message.
POINT_MEASUREMENT = "transaction_details"

# Text form of event times in messages and logs.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
