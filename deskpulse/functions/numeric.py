"""Exact decimal arithmetic for scores, rates and means.

Scores are compared at two decimal places, and a binary double cannot hold
1.005 exactly, so every stored rate, mean and score is computed in
``DecimalType`` and rounded half up (Spark's ``round``; not ``bround``).
Integer operands are widened to ``decimal(20,0)`` before dividing, which gives
the quotient 18 decimal places: far more than any rounding here needs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(20,0)"


def dec(value: str | int) -> Column:
    """A decimal literal, never a float."""
    return F.lit(Decimal(str(value)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Exact ``numerator / denominator`` for integer columns; NULL when the denominator is 0 or NULL."""
    d = denominator.cast(WIDE)
    return F.when(d != 0, numerator.cast(WIDE) / d)


def div0(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as an exact decimal, or 0 when the denominator is 0 or NULL."""
    return F.coalesce(ratio(numerator, denominator), dec(0))


def div0_double(numerator: Column, denominator: Column) -> Column:
    """Floating ``numerator / denominator``, or 0.0 when the denominator is 0 or NULL."""
    d = denominator.cast("double")
    return F.coalesce(F.when(d != 0, numerator.cast("double") / d), F.lit(0.0))


def round_to(c: Column, places: int, precision: int) -> Column:
    """Round half up and store as ``decimal(precision, places)``; NULL if it does not fit."""
    return F.round(c, places).try_cast(f"decimal({precision},{places})")


def truncated_mean(total: Column, count: Column, places: int = 6) -> Column:
    """Mean of a decimal column truncated toward zero at ``places`` decimals.

    ``total`` and ``count`` are the aggregated sum and non-NULL count. The
    quotient is formed from integers, so the truncation is exact.
    """
    scaled = (total * F.lit(10**places)).cast("decimal(28,0)")
    q = scaled / count.cast("decimal(12,0)")
    whole = F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q))
    return F.when(count > 0, whole.cast("decimal(28,0)") * F.lit(Decimal(1).scaleb(-places)))
