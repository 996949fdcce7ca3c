"""Strict text-to-number conversions for hand-written configuration and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INT_TEXT = r"^[+-]?[0-9]+\z"
INT_TEXT_DOT_ZERO = r"^[+-]?[0-9]+(\.0)?\z"


def int_from_text(text: Column, allow_dot_zero: bool = False) -> Column:
    """Integer from text that is exactly an integer (optionally followed by '.0'); else null.

    Values outside the 32-bit range give null.
    """
    pattern = INT_TEXT_DOT_ZERO if allow_dot_zero else INT_TEXT
    digits = F.regexp_replace(text, r"\.0\z", "") if allow_dot_zero else text
    return F.when(text.rlike(pattern), digits.try_cast("int"))


def blank_as_null(text: Column) -> Column:
    """Empty text becomes null; everything else is kept verbatim."""
    return F.when(text != "", text)


def range_bounds(min_max: Column) -> tuple[Column, Column]:
    """Integer bounds of an inclusive 'lo,hi' range; white space is ignored."""
    compact = F.regexp_replace(min_max, r"\s", "")
    parts = F.split(compact, ",", 2)
    return int_from_text(F.get(parts, 0)), int_from_text(F.get(parts, 1))
