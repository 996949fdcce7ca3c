"""Find training documents that contain passages of benchmark items.

Benchmark texts become windows of ten normalised words. Any occurrence of a window covers a
whole five-word block of the document, so a scan looks up only every fifth position in a
broadcast set of five-word strings. Documents with a hit are then compared window by window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import free_name, small_side, stored

WINDOW_WORDS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Every ASCII character that is neither a digit nor a lower-case letter ends a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case; none for null. Letters beyond ASCII keep their case."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # lower() is much faster than translate() and does the same to ASCII text.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS,
                      id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``size`` and ``window`` (words) of each item; a shorter item is one window."""
    words = items.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(window_words))
    windows = words.withColumn("size", size).withColumn("at", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
    return windows.select("item_id", "size", F.slice("words", F.col("at"), F.col("size")).alias("window")).distinct()


def block_size(window_size: int) -> int:
    """The longest block that every run of ``window_size`` words holds one of, if blocks lie end to end."""
    return (window_size + 1) // 2


def hash_blocks(words: str, size: int, step: int) -> Column:
    """Hashes of the ``size``-word strings that start at every ``step``-th word."""
    return F.expr(f"transform(sequence(0, cast((size({words}) - {size}) div {step} as int)), "
                  f"i -> xxhash64({size}, slice({words}, i * {step} + 1, {size})))")


def blocks_if_long(words: str, size: int, step: int) -> Column:
    return F.when(F.size(words) >= size, hash_blocks(words, size, step)).otherwise(F.array().cast("array<long>"))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents contain windows of benchmark items, and how many of their words.

    One row per document id: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``item_ids`` (of the items found, sorted as strings) and ``spans`` (``start`` word
    and ``size`` of every occurrence). Null and empty texts have no words; items without words
    match nothing, and items without an id mark words but are not listed. Rows that repeat an id
    with equally many words count as one document. Other columns are not read.
    """
    windows = stored(benchmark_windows(items, window_words), "benchmark-windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    texts = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    blocks = sorted({block_size(n) for n in sizes})
    if not blocks:
        return texts.select("doc_id", F.size("words").alias("n_words")).distinct().select(
            "doc_id", F.col("n_words").cast("long"), F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("item_ids"), F.array().cast("array<struct<start: int, size: int>>").alias("spans"))

    parts = [windows.where(F.col("size").isin([n for n in sizes if block_size(n) == b]))
             .select(F.explode(hash_blocks("window", b, 1)).alias("hash")) for b in blocks]
    wanted = stored(reduce(DataFrame.union, parts).distinct().withColumn("found", F.lit(True)), "benchmark-blocks")
    scanned = texts.select("doc_id", F.size("words").alias("n_words"),
                           F.explode_outer(F.concat(*[blocks_if_long("words", b, b) for b in blocks])).alias("hash"))
    counted = stored(scanned.join(small_side(wanted), "hash", "left").groupBy("doc_id", "n_words")
                     .agg(F.count("found").alias("blocks")), "scanned-documents")

    suspects = small_side(counted.where("blocks > 0").select("doc_id").distinct())
    near = texts.join(suspects, "doc_id", "left_semi")
    places = reduce(DataFrame.union, [
        near.select("doc_id", "words", F.lit(n).alias("size"), F.posexplode(blocks_if_long("words", n, 1)).alias("start", "hash"))
        .select("doc_id", "size", "start", "hash", F.slice("words", F.col("start") + 1, n).alias("window")) for n in sizes])
    known = windows.withColumn("hash", F.xxhash64("size", "window"))
    hits = places.join(small_side(known), ["hash", "size", "window"]).select("doc_id", "start", "size", "item_id").distinct()
    found = hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans"))
    # Occurrences in order of their start: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["start"] + s["size"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(seen["end"], s["start"]))).alias("n")))["n"]
    return counted.select("doc_id", F.col("n_words").cast("long")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<start: int, size: int>>")).alias("spans"))


def without_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that contain no window of any benchmark item, columns unchanged.

    Rows without an id are kept.
    """
    name = free_name(docs, "contaminated")
    hit = contamination(docs, items, window_words).where("n_hit > 0").select(F.col("doc_id").alias(name))
    return docs.join(hit, docs["doc_id"] == hit[name], "left_anti")


def corpus_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
