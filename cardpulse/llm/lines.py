"""Remove lines that repeat an earlier line, exactly or but for one word.

Two lines are near when one word was replaced, added or left out. Lines that are near have one
half in common, so equal halves pick the few lines that may have a partner. Those emit every
variant with one word deleted as a hashed key; equal variants meet, the earliest line of each
meeting is compared word by word, and the later line goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import free_name, small_side, stored

MIN_WORDS = 6
LONG_LINE = 256
# Any character that is not white space, in any script.
NOT_BLANK = r"(?U)\S"


def text_lines(texts: DataFrame) -> DataFrame:
    """``place`` (document and line number), ``line`` and ``n`` words of all lines that are not blank."""
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    n = F.expr("length(line) - length(replace(line, ' ', '')) + 1")
    return lines.where(F.col("line").rlike(NOT_BLANK)).select(F.struct("doc_id", "at").alias("place"), "line", n.alias("n"))


def half_keys(line: str, n: str) -> Column:
    """Hashed halves of a line, of which near lines share one.

    With ``s`` the word count of the shorter of two near lines, they share its first ``s div 2``
    words or its others. A line may be the shorter one (s = n) or the longer one (s = n - 1).
    """
    keys = [f"xxhash64({side}, {n} - {less}, substring_index({line}, ' ', {words}))" for less in (0, 1) for side, words in (
        (0, f"({n} - {less}) div 2"), (1, f"({n} - {less}) div 2 - ({n} - {less})"))]
    return F.expr(f"array({', '.join(keys)})")


def without_word(line: str, n: str, i: str) -> str:
    """SQL for ``line`` without its ``i``-th of ``n`` words."""
    return (f"concat_ws(' ', if({i} > 1, substring_index({line}, ' ', {i} - 1), null), "
            f"if({i} < {n}, substring_index({line}, ' ', {i} - {n}), null))")


def running_hashes(words: str, block: int = 256) -> str:
    """SQL for the hashes of the first 0, 1, 2... words of an array; whole blocks are appended, not single words."""
    one_block = ("aggregate(block, struct(done.h as h, cast(array() as array<bigint>) as part), (b, w) -> "
                 "struct(xxhash64(b.h, w) as h, array_append(b.part, xxhash64(b.h, w)) as part))")
    return (f"aggregate(transform(sequence(0, (size({words}) - 1) div {block}), k -> slice({words}, k * {block} + 1, {block})), "
            "struct(0L as h, cast(array(0L) as array<bigint>) as part), (done, block) -> element_at(transform("
            f"array({one_block}), x -> struct(x.h as h, concat(done.part, x.part) as part)), 1), done -> done.part)")


def line_variants(lines: DataFrame) -> DataFrame:
    """``place``, ``i``, ``words`` and ``hash`` of every line as it is (``i`` = 0) and without one word.

    Variants of up to ``LONG_LINE`` words are cut out and hashed, and ``i`` is the word left out. Of a
    longer one the words before and after the gap are hashed, which running hashes give at once; a line as
    it is then comes once for every place where another may have a word more.
    """
    cut = (f"transform(sequence(if(n > {LONG_LINE}, 1, 0), n), i -> struct(i, n - if(i = 0, 0, 1) as words, "
           f"xxhash64(if(i = 0, line, {without_word('line', 'n', 'i')})) as hash))")
    first, last = running_hashes("split(line, ' ')"), running_hashes("reverse(split(line, ' '))")
    joined = f"""flatten(transform(array(struct({first} as first, {last} as last)), h -> concat(
        transform(sequence(1, n + 1), i -> struct(0 as i, n as words, xxhash64(h.first[i - 1], h.last[n + 1 - i], i) as hash)),
        if(n = {LONG_LINE} + 1, array(), transform(sequence(1, n), i ->
            struct(1 as i, n - 1 as words, xxhash64(h.first[i - 1], h.last[n - i], i) as hash))))))"""
    variants = f"concat(if(n > {LONG_LINE} + 1, array(), {cut}), if(n <= {LONG_LINE}, array(), {joined}))"
    return lines.select("place", F.explode(F.expr(variants)).alias("v")).select("place", "v.*")


def one_word_apart(a: str, b: str) -> Column:
    """True if the lines' common first and last words leave at most one word of the longer one."""
    x, y = F.split(a, " "), F.split(b, " ")
    shorter, longer = F.least(F.size(x), F.size(y)), F.greatest(F.size(x), F.size(y))

    def shared(u: Column, v: Column) -> Column:
        differs = F.array_position(F.zip_with(u, v, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(differs == 0, shorter).otherwise(differs - 1)

    return shared(x, y) + shared(F.reverse(x), F.reverse(y)) >= longer - 1


def near_lines(lines: DataFrame) -> DataFrame:
    """``place`` of every line that is one word apart from an earlier one.

    ``lines`` has one row per distinct line: ``place`` (of its first occurrence), ``line``, ``n``.
    Lines with the same variant at the same ``i`` differ in the word left out; a variant that equals
    a whole line (``i`` = 0) has one word more. Each meeting keeps only its earliest places, so
    frequent variants make no pairs.
    """
    variants = line_variants(lines)
    meeting = variants.groupBy("hash", "words", "i").agg(F.min("place").alias("earliest"))
    whole = F.min(F.when(F.col("i") == 0, F.col("earliest")))
    longer = F.min(F.when(F.col("i") > 0, F.col("earliest")))
    across = meeting.groupBy("hash", "words").agg(whole.alias("whole"), longer.alias("longer"), F.count("*").alias("kinds"))
    partner = F.when(F.col("i") == 0, F.col("longer")).otherwise(F.least("earliest", "whole"))
    met = (variants.join(meeting, ["hash", "words", "i"]).join(across, ["hash", "words"])
           .select("place", partner.alias("partner")).where("partner < place").distinct())
    texts = lines.select("place", "line")
    pairs = (met.join(texts, "place")
             .join(texts.select(F.col("place").alias("partner"), F.col("line").alias("other")), "partner"))
    return pairs.where(one_word_apart("line", "other")).select("place").distinct()


def repeated_lines(texts: DataFrame, min_words: int) -> DataFrame:
    """``place`` of every line that equals an earlier line or, from ``min_words`` words, is near to one."""
    digest = F.expr("substring(unhex(sha2(line, 256)), 1, 16)")
    halves = F.when(F.col("n") >= min_words, half_keys("line", "n"))
    lines = stored(text_lines(texts).select("place", digest.alias("digest"), halves.alias("halves")), "line-digests")
    distinct = stored(lines.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("copies"),
                                                  F.min("halves").alias("halves")), "distinct-lines")
    copied = small_side(distinct.where("copies > 1").select("digest", "first"))
    copies = lines.join(copied, "digest").where("place <> first").select("place")

    halves = distinct.select("first", F.explode("halves").alias("half"))
    shared = stored(halves.groupBy("half").count().where("count > 1").select("half"), "shared-halves")
    suspects = stored(halves.join(small_side(shared), "half").select(F.col("first").alias("place")).distinct(), "similar-lines")
    long_lines = text_lines(texts).where(F.col("n") >= min_words)
    similar = long_lines.join(small_side(suspects), "place", "left_semi").dropDuplicates(["place"])
    return copies.union(near_lines(stored(similar, "similar-texts")))


def with_kept_lines(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``docs`` with the lines that stay as their text, and the name of a new column of removed line numbers."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    places = repeated_lines(texts.where("doc_id IS NOT NULL"), min_words)
    owner, gone = free_name(docs, "owner"), free_name(docs, "gone")
    by_doc = stored(places.groupBy(F.col("place.doc_id").alias(owner)).agg(F.collect_set("place.at").alias(gone)),
                    "repeated-lines")
    # Every removed number belongs to a line of the text, unless rows with different texts share an id.
    kept = F.expr(f"array_join(transform(array_except(sequence(0, size(split(`{text_col}`, '\n')) - 1), {gone}), "
                  f"i -> element_at(split(`{text_col}`, '\n'), i + 1)), '\n')")
    joined = docs.join(small_side(by_doc), docs[id_col] == by_doc[owner], "left").drop(owner)
    return joined.withColumn(text_col, F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(kept)), gone


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line that repeats an earlier one or is one word apart from it.

    Earlier means a smaller id, or the same document and an earlier line; lines are judged as
    given, not by what is left. Words end at single spaces. Lines of fewer than ``min_words`` words
    only go if they equal an earlier one, as one word is much of what they say; blank lines stay.
    Returns ``doc_id``, ``text`` (the lines that stay) and ``n_removed``. A null
    text stays null; a text without an id stays whole and takes part in nothing. Rows that repeat
    an id are taken for one document. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kept, gone = with_kept_lines(texts, min_words, "doc_id", "text")
    return kept.select("doc_id", "text", F.coalesce(F.size(gone), F.lit(0)).alias("n_removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated lines, for further use: all columns stay, ``n_chars`` follows the text.

    A document that lost lines and has only blank ones left is dropped, as all it said stands in
    earlier lines. Documents that lose nothing are returned as they are.
    """
    kept, gone = with_kept_lines(docs, min_words, "doc_id", "text")
    kept = kept.where(F.col(gone).isNull() | F.col("text").rlike(NOT_BLANK))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col(gone).isNull(), F.col("n_chars")).otherwise(length))
    return kept.select(*docs.columns)


def corpus_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return dedup_lines(read_table(spark, tables_dir, "documents"))
