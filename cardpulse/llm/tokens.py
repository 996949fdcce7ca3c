"""Exact token ids of whole texts, and how many tokens documents have.

A byte-level vocabulary never joins text across the space before a word, so a text is cut
at its spaces and every word's ids are looked up in a bounded cache; only words that are
not there are encoded.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .common import stored

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
CACHED_WORDS = 600_000
# How the vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that a cut at single spaces would split.
_SPACE_RUN = re.compile(r"\s (?!\S)")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level rank file in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def added_tokens(path: str) -> dict[str, int]:
    """Ids of the tokens that were added to a vocabulary whole, from the .json file beside its rank file."""
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Encoder(dict):
    """Maps a word to the ids of a space and that word, four little-endian bytes each."""

    def __init__(self, path: str):
        import tiktoken
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in added_tokens(path).items()}
        # Of tokens that start at the same place the longest counts; without any, nothing matches.
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cuts = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        # Added tokens are cut out before, so what is encoded here is ordinary text.
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 100:
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, four bytes each; none for null. An added token in it is one id."""
        if not text:
            return b""
        ordinary, *rest = self.cuts.split(text)
        return self.ordinary(ordinary) + b"".join(
            self.added[token] + self.ordinary(part) for token, part in zip(rest[::2], rest[1::2]))

    def ordinary(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if not text:
            return b""
        if _SPACE_RUN.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    return Encoder(path)


def token_lengths(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """One row ``n_tokens`` (long) per document; a null or empty text has 0 tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            lengths = [len(encode(text)) // 4 for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "n_tokens long")


def length_table(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """Exact histogram of ``n_tokens`` with the sums that answer every context limit.

    One row per length that occurs, with

    * ``documents``: documents of exactly this length,
    * ``documents_up_to``: documents that fit a context of this length whole,
    * ``quantile``: the share of all documents that they make up,
    * ``tokens_up_to``: all tokens of those documents,
    * ``tokens_truncated``: tokens left in the corpus when every document is cut to this length,
    * ``tokens_total``: tokens of the corpus.

    For a limit between two lengths that occur, the row of the next lower one has the documents
    that fit, and the truncated total grows by one token for each longer document and step.
    No documents give no rows. Sums run within blocks of ``block`` lengths and over the blocks'
    totals, so no window holds more than ``block`` rows or one row per block.
    """
    # Both uses below read the stored histogram, so no text is encoded twice.
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")), "token-lengths")
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / block))
    tokens = F.col("n_tokens") * F.col("documents")
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
              .select("block",
                      F.coalesce(F.sum("d").over(later_blocks), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(later_blocks), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(everything).alias("documents_total"),
                      F.sum("t").over(everything).alias("tokens_total")))
    later = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.join(blocks, "block")
            .withColumn("longer", F.col("later_documents") + F.coalesce(F.sum("documents").over(later), F.lit(0)))
            .withColumn("longer_tokens", F.col("later_tokens") + F.coalesce(F.sum(tokens).over(later), F.lit(0)))
            .select("n_tokens", "documents",
                    (F.col("documents_total") - F.col("longer")).alias("documents_up_to"),
                    ((F.col("documents_total") - F.col("longer")) / F.col("documents_total")).alias("quantile"),
                    (F.col("tokens_total") - F.col("longer_tokens")).alias("tokens_up_to"),
                    (F.col("tokens_total") - F.col("longer_tokens")
                     + F.col("longer") * F.col("n_tokens")).alias("tokens_truncated"),
                    "tokens_total"))


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length table of all documents under the byte-level vocabulary."""
    return length_table(token_lengths(read_table(spark, tables_dir, "documents"), vocabulary_path()))
