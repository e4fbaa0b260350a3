"""Percentages with the reports' decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_TYPE = "decimal(10,2)"


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half up to two places; NULL when d is 0 or NULL.

    Both operands are widened to exact decimals before dividing, so no
    floating-point step can move a half-way value (23/4000 gives 0.58).
    """
    n = numerator.cast("decimal(19,0)") * F.lit(100)
    d = denominator.cast("decimal(19,0)")
    return F.try_divide(n, F.nullif(d, F.lit(0))).cast(PERCENT_TYPE)


def zero_if_null(col: Column) -> Column:
    """NULL becomes 0 (the reports zero-fill only their e-mail counts)."""
    return F.coalesce(col, F.lit(0).cast("bigint"))
