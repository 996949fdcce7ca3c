"""0/1 indicator columns for gender and card tier."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .schemas import CARD_TIERS, GENDER_FLAGS


def indicator(column: Column, value: str) -> Column:
    """1 when the column equals ``value`` exactly (case and spaces matter), else 0; never null."""
    return F.when(column == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def gender_indicators(gender: Column) -> dict[str, Column]:
    """Male and Female indicators: 1 only for exactly 'M' / 'F'."""
    return {name: indicator(gender, value) for name, value in GENDER_FLAGS.items()}


def tier_indicators(card_type: Column) -> dict[str, Column]:
    """One indicator per card tier, named after the tier; unknown tiers give all zeros."""
    return {tier: indicator(card_type, tier) for tier in CARD_TIERS}
