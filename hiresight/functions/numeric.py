"""Rounding and ratio helpers.

Reports round half away from zero (SQL ``ROUND``); scores and shares round
half to even. Division goes through ``try_divide`` so an empty group gives
NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double") * F.lit(100.0), col(denominator).cast("double"))


def round1(c: Column | str) -> Column:
    """Round to one decimal, half away from zero."""
    return F.round(col(c).cast("double"), 1)


def round_even(c: Column | str, scale: int = 0) -> Column:
    """Round half to even."""
    return F.bround(col(c).cast("double"), scale)


def round_even_int(c: Column | str) -> Column:
    return F.bround(col(c).cast("double"), 0).cast("int")
