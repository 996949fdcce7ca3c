"""Remove long passages that already occur earlier in the corpus, exact to the byte.

Every 100-byte string holds an anchor: the 24-byte string in it with the smallest hash. Equal
strings have equal anchors, so only passages around repeated anchors can repeat. They meet by
anchor, and where their surroundings differ, their suffixes are sorted: comparisons find the
common extension of two suffixes by binary search over prefix polynomial hashes, a mergesort
orders them, and neighbours that share 100 bytes are verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .common import small_side, stored

SPAN = 100
ANCHOR = 24
BASE = 0x9E3779B97F4A7C15 | 1
UNBASE = pow(BASE, -1, 1 << 64)
SUFFIXES_AT_ONCE = 200_000
BLOCK_BYTES = 4 << 20
CROWDED = 5_000


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.ones(n, np.uint64)
    if n > 1:
        out[1:] = np.uint64(base)
        np.multiply.accumulate(out, out=out)
    return out


class PrefixHashes:
    """Polynomial hashes of any substring of ``data`` from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])
        self.shift = powers(UNBASE, len(data) + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.shift[start]

    def of_all(self, length: int) -> np.ndarray:
        """Mixed hashes of all substrings of ``length`` bytes, fit to be compared by size."""
        h = (self.sums[length:] - self.sums[:-length]) * self.shift[:-length]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def anchored_runs(data: np.ndarray, span: int = SPAN) -> tuple[np.ndarray, ...]:
    """Cut the starts of all ``span``-byte strings into runs that share an anchor.

    Returns, for each run, the anchor's hash, both halves of a strong digest of all bytes that the
    run's strings cover, the first start, the number of starts, and how many bytes the anchor lies
    behind the first start.
    """
    hashes = PrefixHashes(data)
    least = hashes.of_all(ANCHOR)
    width, starts = span - ANCHOR + 1, len(data) - span + 1
    place, reach = np.arange(len(least), dtype=np.int32), 1

    def smaller(a: slice, b: slice) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(least[a], least[b]), np.where(least[b] < least[a], place[b], place[a])

    # The leftmost smallest of ``width`` neighbours, from ranges of doubling length.
    while 2 * reach <= width:
        least, place = smaller(slice(None, -reach), slice(reach, None))
        reach *= 2
    least, place = smaller(slice(None, starts), slice(width - reach, width - reach + starts))
    first = np.flatnonzero(np.diff(place, prepend=-1))
    count = np.diff(np.append(first, starts))
    text, ends = memoryview(data), first + count + span - 1
    digests = b"".join([blake2b(text[a:b], digest_size=16).digest() for a, b in zip(first.tolist(), ends.tolist())])
    body, check = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return least[first].view(np.int64), body, check, first, count, place[first] - first


def runs_by_block(data: np.ndarray, span: int = SPAN, block: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchored_runs`` of a text of any length, in memory that a block of it takes.

    Blocks overlap so that each string lies in one. A run that is cut at their border loses nothing:
    its parts keep the anchor, and are compared string by string with runs that are cut elsewhere.
    """
    for start in range(0, len(data) - span + 1, block):
        anchor, body, check, first, count, lead = anchored_runs(data[start:start + block + span - 1], span)
        yield anchor, body, check, first + start, count, lead


def common_length(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common beginning of suffixes ``a`` and ``b``, up to ``limit``, by binary search."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), limit)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def merge_sorted_groups(data: np.ndarray, hashes: PrefixHashes, suffixes: np.ndarray, group: np.ndarray,
                        span: int) -> np.ndarray:
    """Mergesort the suffixes of each group by their first ``span`` bytes; equal ones keep their order.

    ``group`` is ascending. All merges of a round run at once: each suffix finds its place in the
    neighbouring run by binary search, with one common-extension search for each comparison.
    """
    begins = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    sizes = np.diff(np.append(begins, len(group)))
    begin, end = np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)
    every, width = np.arange(len(suffixes)), 1
    while width < sizes.max(initial=0):
        at = every[end - begin > width]
        run = (at - begin[at]) // width
        low = np.minimum(begin[at] + (run ^ 1) * width, end[at])
        high, base = np.minimum(low + width, end[at]), low.copy()
        from_right = run % 2 == 1
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) // 2
            mine, other = suffixes[at[open_]], suffixes[middle]
            shared = common_length(hashes, mine, other, span)
            tie = shared == span
            shared = np.minimum(shared, span - 1)
            after = np.where(tie, from_right[open_], data[other + shared] < data[mine + shared])
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        merged = suffixes.copy()
        merged[begin[at] + (run - run % 2) * width + (at - begin[at]) % width + low - base] = suffixes[at]
        suffixes, width = merged, 2 * width
    return suffixes


def repeated_starts(data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, span: int = SPAN) -> np.ndarray:
    """Those suffixes whose first ``span`` bytes an earlier suffix of their group has, too."""
    if len(suffixes) < 2:
        return suffixes[:0]
    hashes = PrefixHashes(data)
    ordered = merge_sorted_groups(data, hashes, suffixes, group, span)
    near = np.flatnonzero((group[1:] == group[:-1]) & (hashes.of(ordered[1:], span) == hashes.of(ordered[:-1], span)))
    windows = np.lib.stride_tricks.sliding_window_view(data, span)
    same = [(windows[ordered[part]] == windows[ordered[part + 1]]).all(axis=1)
            for part in np.array_split(near, len(near) // 50_000 + 1)]
    return ordered[near[np.concatenate(same)] + 1]


def passage_runs(texts: DataFrame, span: int, block: int = BLOCK_BYTES) -> DataFrame:
    """The anchored runs of all texts: ``anchor``, ``body``, ``check``, ``doc_id``, ``first``, ``n``, ``lead``.

    Of equal runs within a batch only the earliest keeps its anchor. The others certainly repeat;
    they have ``lead`` -1 and any anchor, so that a frequent passage doesn't fill one task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column(1)):
                for part in runs_by_block(np.frombuffer(text.as_buffer(), np.uint8), span, block):
                    parts.append(part)
                    rows.append(np.full(len(part[0]), row))
            if not parts:
                continue
            anchor, body, check, first, n, lead = (np.concatenate(column) for column in zip(*parts))
            row = np.concatenate(rows)
            age = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)[1][row]
            order = np.lexsort((first, age, check, body, anchor))
            equal = (np.diff(anchor[order]) == 0) & (np.diff(body[order]) == 0) & (np.diff(check[order]) == 0)
            moved = (np.diff(age[order]) != 0) | (np.diff(first[order]) != 0)
            later = order[1:][equal & moved]
            lead[later] = -1
            anchor[later] = body[later] ^ (row[later] * 1_000_003 + first[later]) * 0x5851F42D4C957F2D
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(body), pa.array(check), batch.column(0).take(pa.array(row)),
                 pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(lead.astype(np.int32))],
                ["anchor", "body", "check", "doc_id", "first", "n", "lead"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"anchor long, body long, check long, doc_id {id_type}, first int, n int, lead int")


def repeated_runs(runs: DataFrame, span: int) -> DataFrame:
    """Compare the runs of each anchor: byte ranges ``doc_id``, ``start``, ``end`` with ``anchor``, ``lead``.

    A run that equals an earlier one repeats as a whole and has a null ``anchor``. The first of
    each kind is only returned if its anchor has other kinds, too: parts of it may repeat.
    """
    same_anchor = Window.partitionBy("anchor")
    by_age = same_anchor.orderBy("body", "check", "doc_id", "first")
    moved = (F.lag("doc_id").over(by_age) != F.col("doc_id")) | (F.lag("first").over(by_age) != F.col("first"))
    equal = (F.lag("body").over(by_age) == F.col("body")) & (F.lag("check").over(by_age) == F.col("check"))
    repeats = F.coalesce((F.col("lead") < 0) | (equal & moved), F.lit(False))
    mixed = reduce(or_, [F.min(c).over(same_anchor) != F.max(c).over(same_anchor) for c in ("body", "check")])
    return (runs.withColumns({"whole": repeats, "mixed": mixed}).where("whole OR mixed")
            .select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("n") + span - 1).alias("end"),
                    F.when(~F.col("whole"), F.col("anchor")).alias("anchor"), "lead"))


def differing_repeats(fragments: DataFrame, span: int) -> DataFrame:
    """Sort the suffixes of passages that share an anchor but not all their bytes.

    ``fragments`` has ``anchor``, ``lead`` (bytes before the anchor's place), ``doc_id``, ``first``
    and ``data``. Returns the byte ranges that repeat as ``doc_id``, ``start`` and ``end``.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, ids, firsts, leads, data = [], [], [], [], []

        def finish() -> pa.RecordBatch:
            sizes = np.array([len(d) for d in data], np.int64)
            offsets = np.cumsum(sizes) - sizes
            counts = sizes - span + 1
            owner = np.repeat(np.arange(len(data)), counts)
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            # Equal strings have their anchor at the same distance.
            bucket = np.cumsum(np.concatenate([[0], np.array(anchors[1:]) != np.array(anchors[:-1])]))
            group = bucket[owner] * 2 * span + np.array(leads)[owner] - inner
            order = np.argsort(group, kind="stable")
            text = np.frombuffer(b"".join(data), np.uint8)
            found = np.sort(repeated_starts(text, (offsets[owner] + inner)[order], group[order], span))
            piece = np.searchsorted(offsets, found, "right") - 1
            start = found - offsets[piece] + np.array(firsts)[piece]
            opens = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (np.diff(piece) != 0)])) if len(found) else found
            closes = np.append(opens[1:], len(found)) - 1 if len(found) else found
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[p] for p in piece[opens]], id_type), pa.array(start[opens].astype(np.int32)),
                 pa.array((start[closes] + span).astype(np.int32))], ["doc_id", "start", "end"])

        waiting, last = 0, None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row == last:  # a repeated row is no earlier text
                    continue
                last = anchor, lead, doc_id, first, fragment = row
                if waiting > SUFFIXES_AT_ONCE and anchor != anchors[-1]:
                    yield finish()
                    anchors, ids, firsts, leads, data, waiting = [], [], [], [], [], 0
                anchors.append(anchor), ids.append(doc_id), firsts.append(first), leads.append(lead), data.append(fragment)
                waiting += len(fragment) - span + 1
        if data:
            yield finish()

    rows = fragments.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first")
    rows = rows.select("anchor", "lead", "doc_id", "first", "data")
    return rows.mapInArrow(search, f"doc_id {fragments.schema['doc_id'].dataType.simpleString()}, start int, end int")


def crowded_repeats(fragments: DataFrame, span: int) -> DataFrame:
    """The same as ``differing_repeats`` for anchors with too many surroundings to sort in one task.

    Every string of such an anchor is its own key, and only the earliest place of each is kept
    before the shuffle.
    """
    strings = fragments.withColumn("at", F.explode(F.expr(f"sequence(0, octet_length(data) - {span})")))
    digest = F.sha2(F.substring("data", F.col("at") + 1, F.lit(span)), 256)
    places = strings.select("doc_id", (F.col("first") + F.col("at")).alias("start"),
                            F.substring(F.unhex(digest), 1, 16).alias("digest"))
    earliest = places.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
    later = places.join(earliest, "digest").where(F.struct("doc_id", "start") > F.col("earliest"))
    return later.select("doc_id", "start", (F.col("start") + span).alias("end"))


def repeated_ranges(texts: DataFrame, span: int, crowded: int = CROWDED, block: int = BLOCK_BYTES) -> DataFrame:
    """Byte ranges ``doc_id``, ``start``, ``end`` that together cover every repeated ``span``-byte string."""
    found = stored(repeated_runs(passage_runs(texts, span, block), span), "repeated-runs")
    ranges = found.where("anchor IS NULL").select("doc_id", "start", "end")
    differing = found.where("anchor IS NOT NULL")
    many = stored(differing.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor"), "crowded-anchors")
    marked = differing.distinct().join(small_side(many.withColumn("many", F.lit(True))), "anchor", "left")
    # One row per document, so that its text is looked up once.
    by_doc = stored(marked.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "lead", "start", "end", "many")).alias("runs")),
                    "differing-runs")
    runs = texts.join(small_side(by_doc), "doc_id").select("doc_id", "data", F.explode("runs").alias("run"))
    fragments = runs.select("run.anchor", "run.lead", "doc_id", F.col("run.start").alias("first"), "run.many",
                            F.substring("data", F.col("run.start") + 1, F.col("run.end") - F.col("run.start")).alias("data"))
    ranges = ranges.union(differing_repeats(fragments.where("many IS NULL"), span))
    return ranges if many.isEmpty() else ranges.union(crowded_repeats(fragments.where("many"), span))


def without_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[dict]]:
    """What is left of ``data`` without the ranges, and the ranges joined where they touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order].astype(np.int64), np.maximum.accumulate(np.minimum(ends[order], len(data)))
    opens = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    begins, closes = starts[opens].tolist(), reach[np.append(opens[1:], len(starts)) - 1].tolist()
    kept = b"".join([data[a:b] for a, b in zip([0, *closes], [*begins, len(data)])])
    return kept, [{"start": a, "end": b} for a, b in zip(begins, closes) if a < b]


def remove_repeats(docs: DataFrame, span: int = SPAN, id_col: str = "doc_id", text_col: str = "text",
                   crowded: int = CROWDED, block: int = BLOCK_BYTES) -> DataFrame:
    """Remove every byte that lies in a ``span``-byte string which also starts earlier.

    Earlier means a smaller id, or the same document and an earlier start; strings overlap
    freely, never cross documents, and are judged on the texts as given. One row per row of
    ``docs``: ``doc_id``, ``n_bytes`` of its UTF-8 text, ``kept`` (the bytes that stay) and
    ``spans`` (``start`` and ``end`` of each removed stretch). A null text is empty. Rows that
    repeat an id with the same text are one document and all keep the same bytes; a text
    without an id neither loses bytes nor makes others lose any. Other columns are not read.
    Anchors with over ``crowded`` different surroundings are compared string by string. Texts are
    searched in blocks of ``block`` bytes, so that memory doesn't grow with their length.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("data"))
    ranges = repeated_ranges(texts.where("doc_id IS NOT NULL"), span, crowded, block)
    by_doc = stored(ranges.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")),
                    "repeated-ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for data, starts, ends in zip(batch.column(1), batch.column(2), batch.column(3)):
                rest, gone = (data.as_py(), []) if not starts.is_valid else without_ranges(
                    data.as_py(), starts.values.to_numpy(), ends.values.to_numpy())
                kept.append(rest), spans.append(gone)
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(d.as_buffer()) for d in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(kept, pa.binary()), pa.array(spans, span_type)],
                                             ["doc_id", "n_bytes", "kept", "spans"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(small_side(by_doc), "doc_id", "left").select("doc_id", "data", "starts", "ends").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
