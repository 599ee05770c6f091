"""Exact money arithmetic.

Amounts arrive as doubles with two decimals. Sums are taken as decimals so
they are exact and independent of summation order, then rounded half-up
(Spark's ``round`` on decimals) and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(18,2)"
PRICE = "decimal(10,2)"


def as_money(col) -> Column:
    """A double amount as an exact two-place decimal."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def money_sum(col) -> Column:
    """Exact sum of an amount column (NULLs ignored, NULL when all are)."""
    return F.sum(as_money(col))


def rounded(col: Column, places: int = 2) -> Column:
    """Round a decimal half-up and return it as a double."""
    return F.round(col, places).cast("double")


def rounded_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` of sums with up to two decimals, rounded half-up once, as a double.

    Works on whole hundredths, so no digit is lost before the rounding. NULL
    when either is NULL or ``den`` is zero.
    """
    whole = "decimal(30,0)"
    n, d = (F.abs(c * 100).cast(whole) for c in (num, den))
    doubled = n * F.lit(2 * 10 ** places).cast("decimal(6,0)") + d
    steps = (doubled - doubled % (d * 2)) / (d * 2)
    size = steps.cast("double") / 10 ** places
    return F.when(den != 0, F.when((num < 0) != (den < 0), -size).otherwise(size))
