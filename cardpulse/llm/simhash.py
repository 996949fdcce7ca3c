"""Near-duplicate documents by 64-bit SimHash fingerprints and BK-trees.

Fingerprints within the radius agree on some blocks of their bits, so they meet in at least
one shard of fingerprints with equal blocks. Each shard grows a BK-tree: children are keyed by
their Hamming distance to the parent, and a search follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import free_name, stored
from .components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_LIMIT = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text; 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes; repeated shingles count each time.
    """
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for a in range(0, n, 4096):
        part = hashes[a:a + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            bits = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    return texts.mapInArrow(hashed, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, bits long")


class BKTree:
    """Fingerprints with their nodes, linked into groups as they are added."""

    def __init__(self, radius: int):
        self.radius = radius
        self.bits: list[int] = []
        self.children: list[dict[int, int]] = []
        self.group: list[int] = []
        self.uniform: list[bool] = []  # every fingerprint below was in one group when it came

    def root(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def add(self, bits: int) -> None:
        """Join ``bits`` with the groups of all fingerprints within the radius and insert it.

        A subtree that lies in the newcomer's group already has no link to add and is skipped,
        so a dense group costs each newcomer a few steps, not one for each member.
        """
        new = len(self.bits)
        self.bits.append(bits)
        self.children.append({})
        self.group.append(new)
        self.uniform.append(True)
        if not new:
            return
        search = [0]
        while search:
            at = search.pop()
            if self.uniform[at] and self.root(at) == self.root(new):
                continue
            distance = (bits ^ self.bits[at]).bit_count()
            if distance <= self.radius:
                a, b = self.root(at), self.root(new)
                self.group[max(a, b)] = min(a, b)
            search += [child for edge, child in self.children[at].items() if abs(edge - distance) <= self.radius]
        at = 0
        while True:
            if self.uniform[at] and self.root(at) != self.root(new):
                self.uniform[at] = False
            distance = (bits ^ self.bits[at]).bit_count()
            if distance not in self.children[at]:
                self.children[at][distance] = new
                return
            at = self.children[at][distance]


def block_masks(radius: int, equal_blocks: int) -> list[int]:
    """Masks of which two fingerprints within ``radius`` agree on at least one."""
    n = radius + equal_blocks
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    return [sum(picked) for picked in combinations(blocks, equal_blocks)]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def shard_links(prints: DataFrame, radius: int, equal_blocks: int, limit: int | None) -> DataFrame:
    """Links ``a``-``b`` that join the fingerprints of every shard as far as they are near.

    ``prints`` has one row per fingerprint: ``bits`` and its ``node``. Of each near group in a
    shard, every node is linked to the first one only. A shard of more than ``limit`` fingerprints
    is not searched; its rows come back with a null ``b``.
    """
    masks = block_masks(radius, equal_blocks)
    shards = (prints.select("node", "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(signed(m)))
                                                                  for m in masks])).alias("mask", "part"))
              .repartition("mask", "part").sortWithinPartitions("mask", "part")
              .select("mask", "part", "bits", "node"))

    def linked(nodes: list, bits: list[int]) -> Iterable[tuple]:
        tree = BKTree(radius)
        for value in bits:
            tree.add(value & 0xFFFFFFFFFFFFFFFF)
        roots = [tree.root(i) for i in range(len(nodes))]
        return [(nodes[i], nodes[r]) for i, r in enumerate(roots) if i != r]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, bits, large = None, [], [], False
        for batch in batches:
            mask, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(mask):
                continue
            starts = np.flatnonzero(np.concatenate([[True], (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])]))
            ends = np.concatenate([starts[1:], [len(mask)]])
            values, owners, out = batch.column(2).to_pylist(), batch.column(3).to_pylist(), []
            for a, b in zip(starts.tolist(), ends.tolist()):
                if key != (mask[a], part[a]):
                    if len(nodes) > 1 and not large:
                        out += linked(nodes, bits)
                    key, nodes, bits, large = (mask[a], part[a]), [], [], False
                nodes += owners[a:b]
                bits += values[a:b]
                if limit and (large or len(nodes) > limit):
                    out += [(node, None) for node in nodes]
                    nodes, bits, large = [], [], True
            yield as_batch(out)
        if len(nodes) > 1 and not large:
            yield as_batch(linked(nodes, bits))

    node_type = prints.schema["node"].dataType.simpleString()
    arrow_type = pa.int64() if node_type == "bigint" else pa.int32() if node_type == "int" else pa.string()

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], arrow_type),
                                           pa.array([r[1] for r in rows], arrow_type)], ["a", "b"])

    return shards.mapInArrow(search, f"a {node_type}, b {node_type}")


def near_links(prints: DataFrame, radius: int, limit: int = SHARD_LIMIT) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` of each other, in shards of bounded size.

    Fingerprints from overfull shards meet again in finer ones, which have more blocks in common.
    """
    links = stored(shard_links(prints, radius, 2, limit), "near-links")
    crowded = links.where("b IS NULL").select(F.col("a").alias("node")).distinct()
    links = links.where("b IS NOT NULL")
    if crowded.isEmpty():
        return links
    return links.union(shard_links(prints.join(crowded, "node"), radius, 4, None))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of its group. Null and empty texts have fingerprint 0 and
    are linked like others. Repeated rows come back as often as they are given. Rows without an
    id are left out of linking and have a null group unless an equal fingerprint has one. Other
    columns are not read.
    """
    prints = stored(with_fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes.where("node IS NOT NULL"), max_distance))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate group.

    Columns stay as they are. Rows without an id are kept, as nothing tells which of them is first.
    """
    name = free_name(docs, "component")
    later = (near_duplicates(docs, shingle_words, max_distance).where("doc_id <> component_id")
             .select(F.col("doc_id").alias(name)).distinct())
    return docs.join(later, docs["doc_id"] == later[name], "left_anti")


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
