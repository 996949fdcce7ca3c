"""Byte-level BPE of whole texts into token ids, and back.

Text is split into words first. A minimal perfect hash finds the words that are tokens as they
are; one comparison proves each hit. The others are merged pair by pair: a heap holds the
candidate pairs by rank, and the bytes form a linked list.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import slices
from .repeats import PrefixHashes
from .tokens import SPLIT_PATTERN, vocabulary_path

MERGED_WORDS = 400_000
WORDS_AT_ONCE = 200_000
CHARS_AT_ONCE = 1 << 20


def spread(hashes: np.ndarray, seed: np.ndarray | int, size: int) -> np.ndarray:
    """Places below ``size`` for 64-bit hashes; every seed gives others."""
    mixed = (hashes ^ (np.asarray(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def hashes_of(words: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each word."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = offsets[:-1] - offsets[0]
    hashes = PrefixHashes(data).of(starts, np.diff(offsets))
    return hashes ^ (hashes >> np.uint64(29))


class PerfectHash:
    """Gives each of n known words its own place below n, by one seed for each small bucket of words."""

    def __init__(self, words: pa.BinaryArray):
        hashes, n = hashes_of(words), len(words)
        if len(np.unique(hashes)) < n:
            raise ValueError("words must differ")
        self.size, self.buckets = n, n // 4 + 1
        bucket = spread(hashes, 0, self.buckets)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=self.buckets)
        begins = np.cumsum(sizes) - sizes
        self.seeds = np.zeros(self.buckets, np.int64)
        free = np.ones(n, bool)
        # The largest buckets choose first. A single word takes any place that is left, kept as a negative seed.
        for b in np.argsort(-sizes, kind="stable"):
            if sizes[b] < 2:
                break
            mine = hashes[order[begins[b]:begins[b] + sizes[b]]]
            first, count = 1, 4
            while not self.seeds[b]:
                tried = np.arange(first, first + count)
                places = spread(mine[None], tried[:, None], n)
                ordered = np.sort(places, axis=1)
                fits = np.flatnonzero(free[places].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1))
                if len(fits):
                    self.seeds[b] = tried[fits[0]]
                    free[places[fits[0]]] = False
                first, count = first + count, 4 * count
        single = np.flatnonzero(sizes == 1)
        self.seeds[single] = -1 - np.flatnonzero(free)

    def places(self, words: pa.BinaryArray) -> np.ndarray:
        """The place of each word; of an unknown one, the place of some other word."""
        hashes = hashes_of(words)
        seeds = self.seeds[spread(hashes, 0, self.buckets)]
        return np.where(seeds < 0, -1 - seeds, spread(hashes, np.maximum(seeds, 0), self.size))


class BytePairs:
    """Encodes and decodes with the ranks of one vocabulary file; a token's rank is its id."""

    def __init__(self, path: str):
        import regex
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.by_id = pa.array(sorted(self.ranks, key=self.ranks.get), pa.binary())
        if max(self.ranks.values()) != len(self.ranks) - 1:
            raise ValueError(f"{path} must rank its tokens from 0 without gaps")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.merged: dict[bytes, bytes] = {}

    @cached_property
    def table(self) -> PerfectHash:
        """The whole-word table. Tasks get it from the driver, which works it out once."""
        return PerfectHash(self.by_id)

    @cached_property
    def id_at(self) -> np.ndarray:
        """The id of the word at each place of the table."""
        return np.argsort(self.table.places(self.by_id)).astype(np.int32)

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word: the adjacent pair of lowest rank is joined, the leftmost first, until none is a token."""
        rank_of, n = self.ranks.get, len(word)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the piece that starts at each byte
        # What each piece and the next one make: their rank, then the place, in one number. -1 is no token.
        joined = [-1 if (rank := rank_of(word[i:i + 2])) is None else rank << 32 | i for i in range(n - 1)] + [-1]
        heap = [pair for pair in joined if pair >= 0]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            i = pair & 0xFFFFFFFF
            if joined[i] != pair:  # one of the two has grown or gone since
                continue
            middle = end[i]
            after = end[i] = end[middle]
            joined[middle] = joined[i] = -1
            if after < n:
                before[after] = i
                if (rank := rank_of(word[i:end[after]])) is not None:
                    joined[i] = rank << 32 | i
                    heappush(heap, joined[i])
            if i:
                left = before[i]
                rank = rank_of(word[left:after])
                joined[left] = -1 if rank is None else rank << 32 | left
                if rank is not None:
                    heappush(heap, joined[left])
        ranks = self.ranks
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i:end[i]]])
            i = end[i]
        return out

    def word_ids(self, words: pa.BinaryArray) -> pa.ListArray:
        """The ids of each word, from the table or else by merging."""
        ids = self.id_at[self.table.places(words)]
        known = pc.equal(self.by_id.take(pa.array(ids)), words).to_numpy(zero_copy_only=False)
        missed = np.flatnonzero(~known)
        found = []
        for word in words.take(pa.array(missed)).to_pylist():
            merged = self.merged.get(word)
            if merged is None:
                merged = array("i", self.merge(word)).tobytes()
                if len(self.merged) >= MERGED_WORDS:
                    self.merged.clear()
                if len(word) <= 100:
                    self.merged[word] = merged
            found.append(merged)
        counts = np.ones(len(words), np.int64)
        counts[missed] = [len(merged) // 4 for merged in found]
        flat = np.repeat(ids, counts)
        flat[np.repeat(~known, counts)] = np.frombuffer(b"".join(found), np.int32)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], counts.cumsum()]), pa.int32()), pa.array(flat, pa.int32()))

    def split_text(self, text: str) -> Iterator[list[str]]:
        """The words of a text, in lists of bounded size.

        What follows a part can change only its last two words, so the next part starts with these.
        """
        at, size = 0, CHARS_AT_ONCE
        while at + size < len(text):
            words = self.split(text[at:at + size])[:-2]
            if words:
                yield words
                at, size = at + sum(map(len, words)), CHARS_AT_ONCE
            else:
                size *= 2
        yield self.split(text[at:])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        parts, counts, words, owners = [], np.zeros(len(texts), np.int64), [], []

        def finish() -> None:
            column = pa.array(words, pa.string()).dictionary_encode()
            ids = self.word_ids(column.dictionary.cast(pa.binary())).take(column.indices)
            lengths = ids.value_lengths().to_numpy(zero_copy_only=False)
            rows = np.repeat(*np.array(owners, np.int64).reshape(-1, 2).T)
            counts[:] += np.bincount(rows, lengths, len(texts)).astype(np.int64)
            parts.append(ids.flatten())

        for row, text in enumerate(texts):
            for some in self.split_text(text or ""):
                words += some
                owners.append((row, len(some)))
                if len(words) >= WORDS_AT_ONCE:
                    finish()
                    words, owners = [], []
        if words:
            finish()
        offsets = pa.array(np.concatenate([[0], counts.cumsum()]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(parts) if parts else pa.array([], pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        tokens = self.by_id.take(ids.flatten())
        ends = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset:tokens.offset + len(tokens) + 1] if len(tokens) else np.zeros(1, np.int32)
        rows = np.concatenate([[0], pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False).cumsum()])
        # The tokens lie one after another, so a text is the stretch from its first to its last one.
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[rows]), tokens.buffers()[2] or pa.py_buffer(b"")])


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One coder per Python worker and vocabulary."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row's whole text.

    ``vocabulary`` is the path of a rank file. Strings of special tokens are ordinary text. A null
    or empty text has no ids, repeated rows come back as often as they are given, and an empty
    table gives no rows. Other columns are not read.
    """

    table = byte_pairs(vocabulary).table

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(vocabulary)
        coder.table = table
        for batch in batches:
            for part in slices(batch):
                ids = coder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id`` and ``ids``) with ``data`` added, the bytes of the text. Null ids give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, byte_pairs(vocabulary).decode(part.column(1))], ["doc_id", "ids", "data"])

    given = encoded.select("doc_id", "ids")
    return given.mapInArrow(decode, f"doc_id {given.schema['doc_id'].dataType.simpleString()}, ids array<int>, data binary")


def corpus_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), vocabulary_path())
    return decode_texts(encoded, vocabulary_path()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
