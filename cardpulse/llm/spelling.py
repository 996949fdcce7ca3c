"""Group the spelling variants of words: which words lie one edit apart, and which spelling prevails.

Words within one edit share their first or their last half, so words meet by equal halves. Each
group is a sorted list. Words with a common beginning share the rows of the edit matrix for it,
so a row is worked out once for a whole range of the list; the common beginnings of neighbours
show where a range splits, and a range whose row exceeds one edit is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import stored

LETTERS = "a-zÀ-ÿ"
MIN_LETTERS = 7
COUNTED_WORDS = 300_000
WORDS_AT_ONCE = 50_000
SEARCHES_AT_ONCE = 5_000
CROWDED = 100_000


def thinned(doc_id: object, word: str, every: int) -> str:
    """The word, or for one in ``every`` pairs of document and word, the word without one letter."""
    drawn = crc32(f"{doc_id}:{word}".encode())
    if drawn % every:
        return word
    at = drawn % len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = 2, thin_every: int | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, of all words with enough letters and occurrences.

    A word is a maximal run of Latin letters; only A-Z are lower-cased. With ``thin_every`` a letter is
    left out of some of the words (see ``thinned``), which gives corpora without typing errors some.
    """
    # Shorter runs stay too short.
    runs = re.compile(f"[{LETTERS}]{{{max(1, min_letters)},}}").findall

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()

        def batch_of(found: Counter[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = runs((text or "").encode("utf-8", "replace").lower().decode())
                if not thin_every:
                    totals.update(words)
                    continue
                for word, n in Counter(words).items():
                    totals[thinned(doc_id, word, thin_every)] += n
            if len(totals) > COUNTED_WORDS:
                yield batch_of(totals)
                totals.clear()
        yield batch_of(totals)

    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc_id"), F.col(text_col).cast("string"))
    return (texts.mapInArrow(counted, "word string, n long").where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def common_beginnings(letters: np.ndarray, first: np.ndarray, step: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each word of a list, how many letters it begins with that the one before has, too (the first: none)."""
    shared = np.zeros(len(size), np.int64)
    alike, depth = np.arange(1, len(size)), 0
    while len(alike):
        alike = alike[(size[alike] > depth) & (size[alike - 1] > depth)]
        alike = alike[letters[first[alike] + step[alike] * depth] == letters[first[alike - 1] + step[alike - 1] * depth]]
        depth += 1
        shared[alike] = depth
    return shared


def one_edit_pairs(letters: np.ndarray, first: np.ndarray, step: np.ndarray, size: np.ndarray, shared: np.ndarray,
                   begins: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of words of one group that are exactly one edit apart, as places in the list.

    The list is sorted within groups; ``begins`` holds the groups' first places (and the end of the list),
    ``half`` the letters that all words of each group begin with. Letter ``d`` of word ``i`` is
    ``letters[first[i] + d * step[i]]``. Many words search at once, letter by letter: a search is a
    range of the list and the three entries of the matrix row that can be within one edit.
    """
    counts = np.diff(begins)
    group = np.repeat(np.arange(len(counts)), counts)
    every = np.flatnonzero(counts[group] > 1)
    every = every[np.argsort(half[group[every]], kind="stable")]
    splits = np.argsort(shared, kind="stable")
    split_depths = shared[splits]

    def search(waiting: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        depths, started, depth = half[group[waiting]], 0, 0
        word = low = high = left = middle = right = waiting[:0]
        while started < len(waiting) or len(word):
            if not len(word):
                depth = max(depth, int(depths[started]))
            # Words that share all letters so far are 1, 0 and 1 edits from one letter fewer, as many and one more.
            until = np.searchsorted(depths, depth, "right")
            new = waiting[started:until]
            started, one = until, np.ones(len(new), np.int64)
            word, low, high = (np.concatenate(p) for p in ((word, new), (low, begins[group[new]]), (high, begins[group[new] + 1])))
            left, middle, right = (np.concatenate(p) for p in ((left, one), (middle, one * 0), (right, one)))

            # A word that ends here is the first of its range; its distance is the entry at the searcher's length.
            ends = size[low] == depth
            longer = size[word] - depth
            distance = np.where(longer == 0, middle, np.where(longer == 1, right, np.where(longer == -1, left, 2)))
            hit = ends & (distance == 1)
            yield word[hit], low[hit]

            # Split each range by its next letter.
            at = splits[np.searchsorted(split_depths, depth):np.searchsorted(split_depths, depth, "right")]
            a, b = np.searchsorted(at, low, "right"), np.searchsorted(at, high)
            children = (b - a) + ~ends
            parent = np.repeat(np.arange(len(word)), children)
            nth = np.arange(len(parent)) - np.repeat(children.cumsum() - children, children)
            nth -= (~ends)[parent]
            inner = a[parent] + nth
            start = np.where(nth < 0, low[parent], at[np.minimum(inner, len(at) - 1)] if len(at) else 0)
            last = inner + 1 >= b[parent]
            stop = np.where(last, high[parent], at[np.minimum(inner + 1, len(at) - 1)] if len(at) else 0)

            # The next row of the matrix. Entries beyond the searcher's end count as 2.
            word, letter = word[parent], letters[first[start] + step[start] * depth]
            mine, from_, room = first[word], step[word], size[word]

            def differs(d: int) -> np.ndarray:
                inside = (d >= 0) & (d < room)
                return np.where(inside, letters[np.where(inside, mine + from_ * d, 0)] != letter, 2)

            before = np.minimum(left[parent] + differs(depth - 1), middle[parent] + 1)
            here = np.minimum(np.minimum(middle[parent] + differs(depth), right[parent] + 1), before + 1)
            after = np.minimum(right[parent] + differs(depth + 1), here + 1)
            alive = np.minimum(np.minimum(before, here), after) < 2
            word, low, high = word[alive], start[alive], stop[alive]
            left, middle, right = before[alive], here[alive], after[alive]
            depth += 1

    # In blocks, as a search has many ranges at first.
    found = [pairs for a in range(0, len(every), SEARCHES_AT_ONCE) for pairs in search(every[a:a + SEARCHES_AT_ONCE])]
    return (np.concatenate([every[:0], *(w for w, _ in found)]), np.concatenate([every[:0], *(o for _, o in found)]))


def near_in_groups(rows: pa.Table) -> pa.RecordBatch:
    """For each word with near words in these groups: how many, and the most frequent of them.

    ``rows`` is sorted by ``side``, ``length``, ``cell`` and the word as read from its shared half: from
    its first letter on side 0, from its last on side 1.
    """
    text = rows["word"].combine_chunks()
    letters = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), np.uint32)
    side, length, cell, n = (rows[c].to_numpy() for c in ("side", "length", "cell", "n"))
    size = pc.utf8_length(text).to_numpy().astype(np.int64)
    start = size.cumsum() - size
    step = 1 - 2 * side.astype(np.int64)
    first = np.where(side == 0, start, start + size - 1)
    shared = common_beginnings(letters, first, step, size)
    half = np.where(side == 0, length // 2, length - length // 2).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], new_groups(side, length, cell, shared, half)]))
    word, other = one_edit_pairs(letters, first, step, size, shared, np.append(begins, len(size)), half[begins])

    # Pairs of this length whose other half is equal, too, are counted by their first half alone.
    mine = rows["asks"].to_numpy(zero_copy_only=False)[word] & rows["answers"].to_numpy(zero_copy_only=False)[other]
    mine &= np.minimum(size[word], size[other]) == length[word]
    word, other = word[mine], other[mine]
    again, depth = np.flatnonzero(side[word] == 1), 0
    while len(again):
        whole = depth == length[word[again]] // 2
        word[again[whole]] = -1
        again = again[~whole]
        again = again[letters[start[word[again]] + depth] == letters[start[other[again]] + depth]]
        depth += 1
    word, other = word[word >= 0], other[word >= 0]

    place = np.empty(len(size), np.int64)
    place[pc.sort_indices(text).to_numpy()] = np.arange(len(size))
    order = np.lexsort((place[other], -n[other], word))
    word, other = word[order], other[order]
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    counts = np.diff(np.append(heads, len(word)))
    best = other[heads]
    return pa.RecordBatch.from_arrays([text.take(pa.array(word[heads])), pa.array(counts, pa.int64()), text.take(pa.array(best)),
                                       pa.array(n[best], pa.int64())], ["word", "n_near", "form", "form_n"])


def new_groups(side: np.ndarray, length: np.ndarray, cell: np.ndarray, shared: np.ndarray, half: np.ndarray) -> np.ndarray:
    """For all rows but the first: whether it begins another group than the row before."""
    return ((side[1:] != side[:-1]) | (length[1:] != length[:-1]) | (cell[1:] != cell[:-1]) | (shared[1:] < half[1:]))


def near_words(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word, ``form`` with ``form_n``, for words that have any.

    ``words`` has distinct words of two letters or more and their ``n``. Groups of more than ``crowded``
    words are cut into blocks, and every pair of blocks is searched on its own.
    """
    # The shorter of two near words has the length s; a word is it, or one letter longer.
    keys = stored(words.select("word", "n", F.explode(F.expr("""
        flatten(transform(array(length(word), length(word) - 1), s -> array(
            struct(0 as side, s as length, left(word, s div 2) as half),
            struct(1 as side, s as length, right(word, s - s div 2) as half))))""")).alias("key")).select("word", "n", "key.*"), "word-halves")
    group = ["side", "length", "half"]
    blocks = F.ceil(F.col("count") / crowded).cast("int")
    meeting = keys.groupBy(*group).count().where("count > 1").select(*group, blocks.alias("blocks"))
    # A word asks in its own row of block pairs and answers in its own column.
    block = F.expr("pmod(xxhash64(word), blocks)")
    cells = F.expr("""array_union(transform(sequence(0, blocks - 1), b -> cast(block * blocks + b as int)),
                                  transform(sequence(0, blocks - 1), b -> cast(b * blocks + block as int)))""")
    rows = (keys.join(meeting, group).withColumn("block", block).withColumn("cell", F.explode(cells))
            .withColumn("asks", F.expr("cell div blocks = block")).withColumn("answers", F.expr("cell % blocks = block"))
            .repartition(*group, "cell")
            .sortWithinPartitions("side", "length", "cell", F.expr("if(side = 0, word, reverse(word))"))
            .select("side", "length", "cell", "asks", "answers", "word", "n"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows, enough = 0, WORDS_AT_ONCE
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows < enough:
                continue
            table = pa.Table.from_batches(waiting)
            cut = last_group(table)
            if cut:
                yield near_in_groups(table.slice(0, cut))
            waiting, rows = table.slice(cut).to_batches(), table.num_rows - cut
            enough = WORDS_AT_ONCE + rows
        if rows:
            yield near_in_groups(pa.Table.from_batches(waiting))

    def last_group(table: pa.Table) -> int:
        """Where the last group begins, which may go on in the next batch."""
        last = table.slice(table.num_rows - 1).to_pylist()[0]
        half = last["length"] // 2 if last["side"] == 0 else last["length"] - last["length"] // 2
        edge = last["word"][:half] if last["side"] == 0 else last["word"][-half:]
        same = pc.starts_with(table["word"], edge) if last["side"] == 0 else pc.ends_with(table["word"], edge)
        for name in ("side", "length", "cell"):
            same = pc.and_(same, pc.equal(table[name], last[name]))
        return int(np.argmax(same.to_numpy()))

    return (rows.mapInArrow(search, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``form``) with ``root``: the last word on the way from form to form.

    Each round doubles the steps taken. A form is always more frequent than its word, so every way ends.
    """
    step = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(step.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if step.where("moved").isEmpty():
            break
        step = step.drop("moved")
    return words.join(step.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_groups(words: DataFrame, ratio: int = 10, crowded: int = CROWDED) -> DataFrame:
    """Which spelling each word is a variant of.

    ``words`` has distinct, non-null ``word`` of two letters or more and ``n``, its occurrences. Near
    words differ by one inserted, deleted or replaced letter. Returns ``word``; ``form``, its near word
    of largest ``n`` (ties: the smallest) if that is at least ``ratio`` times the word's own, else null;
    ``root``, the last word reached from form to form (the word itself without a form); ``n``, ``n_near``
    (how many near words it has) and ``form_n``. An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = words.join(near_words(words, crowded), "word", "left")
    prevails = F.col("form_n") >= ratio * F.col("n")
    forms = stored(best.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(prevails, F.col("form")).alias("form"),
                               F.when(prevails, F.col("form_n")).alias("form_n")), "spelling-forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def corpus_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among all longer words of the documents, one in 31 of which loses a letter first."""
    return spelling_groups(word_counts(read_table(spark, tables_dir, "documents"), thin_every=31))
