"""Erasing every trace of cards that are no longer in the card table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# A run of exactly 16 digits that starts like a card number. The 5 stands first, so that only places with a 5 are looked at.
CARD_TRACE = r"5(?<![0-9]5)[1-5][0-9]{14}(?![0-9])"


def card_traces(*columns: Column) -> Column:
    """The different card numbers in text or bytes, whatever surrounds them.

    Bytes are read one character each, so that unreadable messages are searched as well.
    """
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(CARD_TRACE), F.lit(0)) for c in columns]
    return F.array_distinct(F.concat(*found))


def removed_traces(table: DataFrame, searched: list[str], row_key: list[str], cards: DataFrame) -> DataFrame:
    """The ``row_key`` of each row of ``table`` with each card number in its ``searched`` columns that ``cards`` lacks."""
    kinds = dict(table.dtypes)
    texts = [F.decode(c, "ISO-8859-1") if kinds[c] == "binary" else F.col(c) for c in searched]
    traces = table.select(*row_key, F.explode(card_traces(*texts)).alias("trace"))
    # The card table grows with the business. It is shuffled, as a broadcast would take all of it through the driver.
    known = cards.select(F.col("card_no").alias("trace")).distinct().hint("merge")
    return traces.join(known, "trace", "left_anti")


def without_traces(table: DataFrame, row_key: list[str], removed: DataFrame) -> DataFrame:
    """``table`` without the rows that ``removed_traces`` found; copies of others stay.

    A row's traces follow from its key: rows that agree in it are copies.
    """
    return table.join(removed.select(*row_key).distinct(), row_key, "left_anti").select(*table.columns)
