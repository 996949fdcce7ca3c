"""Allow or block web pages by a curated list, and by what association rules learn from it.

Pages that the list decides are labelled. FP-growth mines which combinations of host labels and
path parts go with each verdict, and the surviving rules decide the pages that the list leaves
open. Rules are found through an inverted index from url parts to rules.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import small_side, stored
from .decontamination import LOWER, UPPER

# Host, path and verdict; a rule holds for subdomains and for longer paths.
CURATED_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
VERDICTS = ("verdict=allow", "verdict=block")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def curated_rule(host: str, path: str, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        here = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(start)
        fits = F.when(here, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def url_tokens(host: str, path: str) -> Column:
    """Distinct host labels and path parts, marked by where they stand."""
    labels = F.transform(F.split(F.col(host), r"\."), lambda x: F.concat(F.lit("host="), x))
    parts = F.transform(F.split(F.col(path), "/"), lambda x: F.concat(F.lit("path="), x))
    return F.array_except(F.concat(labels, parts), F.array(F.lit("host="), F.lit("path=")))


def mined_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that go with a verdict: ``rule_id``, ``tokens``, ``verdict``, ``confidence``, ``support``.

    A combination is dropped when a part of it decides the same with at least its confidence.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict="), F.col("verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.element_at("consequent", 1).isin(*VERDICTS)).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(F.element_at("consequent", 1), "=", -1).alias("verdict"), "confidence", "support")
    rules = stored(rules.withColumn("rule_id", F.xxhash64("tokens", "verdict")), "url-rules")
    # A shorter rule inside a longer one shares all its tokens with it.
    index = rules.select("rule_id", "verdict", "confidence", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    inner = index.select(*[F.col(c).alias(f"inner_{c}") for c in index.columns])
    redundant = (index.join(inner, (F.col("token") == F.col("inner_token")) & (F.col("verdict") == F.col("inner_verdict"))
                            & (F.col("n") > F.col("inner_n")) & (F.col("confidence") <= F.col("inner_confidence")))
                 .groupBy("rule_id", "inner_rule_id", "inner_n").count().where("count = inner_n").select("rule_id"))
    return stored(rules.join(redundant, "rule_id", "left_anti"), "pruned-url-rules")


def rule_verdicts(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident rule for each distinct row of ``tokens``: ``tokens`` and ``mined``.

    Ties go to the rule with more support, then to the one that comes first as text.
    """
    index = small_side(rules.select("rule_id", F.size("tokens").alias("n"), "verdict", "confidence", "support",
                                    F.concat_ws(" ", "tokens").alias("name"), F.explode("tokens").alias("token")))
    best = F.min(F.struct((-F.col("confidence")).alias("c"), (-F.col("support")).alias("s"), "name", "verdict"))
    return (tokens.withColumn("token", F.explode("tokens")).join(index, "token")
            .groupBy("tokens", "rule_id", "n", "verdict", "confidence", "support", "name").count().where("count = n")
            .groupBy("tokens").agg(best["verdict"].alias("mined")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, default: str = "allow") -> DataFrame:
    """A verdict for the url of every page.

    One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the curated rule that
    decided, else null) and ``verdict``: that rule's, else that of the best mined rule, else
    ``default``. A null url, or one without ``://``, has an empty host and path. Other columns
    are not read.
    """
    rules = CURATED_RULES if rules is None else rules
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("curated", curated_rule("host", "path", rules)).withColumn("tokens", url_tokens("host", "path"))
    labelled = parsed.where("curated IS NOT NULL").select("tokens", F.col("curated.verdict").alias("verdict"))
    mined = mined_rules(labelled, min_support, min_confidence)

    # Only tokens that some rule has can matter; few distinct combinations of them are left.
    vocabulary = [r["token"] for r in mined.select(F.explode("tokens").alias("token")).distinct().collect()]
    known = F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, vocabulary)).cast("array<string>")))
    parsed = parsed.withColumn("tokens", known)
    open_ = parsed.where("curated IS NULL").select("tokens").distinct()
    verdicts = stored(rule_verdicts(open_, mined), "url-verdicts")
    return parsed.join(small_side(verdicts), "tokens", "left").select(
        "page_id", "host", "path", F.col("curated.rule").alias("rule"),
        F.coalesce("curated.verdict", "mined", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page of the crawl."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
