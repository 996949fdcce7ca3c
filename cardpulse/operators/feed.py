"""Operators over enriched feed messages (schema-less JSON values)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from ..functions.json_codec import PARSE_OPTIONS, one_json_value
from ..functions.times import parse_iso_time
from .checks import feed_issues
from .reports import tumbling_window

# Typed view of a feed value for totals: indicators and revenue count only when
# they are JSON integers; text fields are read verbatim.
FEED_TOTALS_SCHEMA = T.StructType([
    T.StructField("Datetime", T.StringType()),
    T.StructField("Male", T.LongType()),
    T.StructField("Female", T.LongType()),
    T.StructField("State", T.StringType()),
    T.StructField("Revenue", T.LongType()),
    T.StructField("Expense_type", T.StringType()),
])


def json_fields(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per top-level field of each JSON-object value, with its JSON type and text.

    json_type is string, number, boolean, null, object or array; value_text is the
    value as compact JSON (strings keep their quotes, whole fractions like 200.0 their point).
    Values that are not exactly one JSON object give no rows.
    """
    keep = keep or ["partition", "offset"]
    text = one_json_value(F.col("value").cast("string"))
    docs = feed.select(*keep, F.try_parse_json(text).alias("doc"),
                       F.from_json(text, "map<string,string>", PARSE_OPTIONS).alias("texts"))
    spark = feed.sparkSession
    exploded = docs.lateralJoin(spark.tvf.variant_explode(F.col("doc").outer()))
    text = F.to_json(F.col("value"))
    first = F.substring(text, 1, 1)
    json_type = (F.when(first == '"', "string").when(first == "{", "object").when(first == "[", "array")
                 .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))
    return exploded.where(F.col("key").isNotNull()).select(
        *keep, F.col("key").alias("field"), json_type.alias("json_type"),
        F.when(json_type == "number", F.col("texts")[F.col("key")]).otherwise(text).alias("value_text"))


def feed_window_totals(feed: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Per five-minute window, state and expense type: records, gender sums and revenue."""
    doc = F.from_json(one_json_value(F.col("value").cast("string")), FEED_TOTALS_SCHEMA, {"allowSingleQuotes": "false"})
    rows = feed.select(parse_iso_time(doc["Datetime"]).alias("t"), doc["State"].alias("State"),
                       doc["Expense_type"].alias("Expense_type"), doc["Male"].alias("Male"),
                       doc["Female"].alias("Female"), doc["Revenue"].alias("Revenue"))
    # Records without a readable time fall into a null window, dropped after the
    # aggregate (a filter before it would be pushed into the scan and parse twice).
    agg = rows.groupBy(tumbling_window(F.col("t"), duration).alias("window"), "State", "Expense_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Male").cast("bigint").alias("totalMale"),
        F.sum("Female").cast("bigint").alias("totalFemale"),
        F.sum("Revenue").cast("bigint").alias("Revenue"),
        F.count("t").alias("_timed"))
    agg = agg.where(F.col("_timed") > 0)
    # Indicator sums over no integer values are 0; revenue stays null when none is known.
    return agg.select(F.col("window.start").alias("window_start"), "State", "Expense_type",
                      "transactions",
                      F.coalesce("totalMale", F.lit(0)).cast("bigint").alias("totalMale"),
                      F.coalesce("totalFemale", F.lit(0)).cast("bigint").alias("totalFemale"),
                      "Revenue")


def feed_consistency(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Issues of every feed record, sorted alphabetically (empty when the record is sound)."""
    keep = keep or ["partition", "offset"]
    return feed.select(*keep, F.array_sort(feed_issues(feed)).alias("issues"))
