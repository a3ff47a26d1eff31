"""Rounding used only on reported values; core operators keep full precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column, places: int = 2) -> Column:
    """Round half to even, as reports and exports show numbers."""
    return F.bround(c, places)


def round_half_away(c: Column, places: int = 1) -> Column:
    """Round with halves away from zero, as display summaries show numbers."""
    return F.round(c, places)


def round_half_up(c: Column) -> Column:
    """Round to a whole number with halves toward positive infinity."""
    return F.floor(c + F.lit(0.5)).cast("bigint")
