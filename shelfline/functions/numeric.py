"""Exact truncated means.

Reports show means truncated toward zero to two decimals (14/3 is 4.66, not
4.67).  Floating point cannot do that reliably (1.15 is stored below 1.15), so
the means are computed with integer or wide-decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of intermediate means that are averaged again.  Ten digits before the
# point hold any mean of integers and leave room to add and multiply without
# losing digits after it.
MEAN_TYPE = "decimal(28,18)"
# Guard added before truncating a mean of such means: it absorbs their rounding
# (at most 10^-18), so an exact boundary such as (1/3 + 1/3 + 7/3) / 3 = 1 stays
# 1.00 instead of dropping to 0.99.
TRUNCATION_GUARD = "0.00000000000000001"


def _quotient_toward_zero(n: Column, d: Column) -> Column:
    """Integer quotient of two integers, truncated toward zero.

    ``|n| / |d|`` is a decimal(38,18) rounded at 18 digits; for a divisor
    below 10^17 the fractional part of an inexact quotient is at least 1/d,
    far above that rounding, so ``floor`` is exact.
    """
    q = F.floor(F.abs(n).cast("decimal(20,0)") / F.abs(d).cast("decimal(20,0)"))
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    """Integer ``numerator / denominator`` truncated toward zero to 2 decimals.

    Returns ``decimal(18,2)``; NULL when the denominator is 0 or NULL.
    """
    cents = F.when(
        denominator != 0,
        _quotient_toward_zero(numerator.cast("long") * 100, denominator.cast("long")),
    )
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as ``MEAN_TYPE``, rounded half up at 18 digits."""
    return F.when(
        count != 0,
        total.cast("decimal(20,0)") / count.cast("decimal(20,0)"),
    ).cast(MEAN_TYPE)


def truncate_guarded(mean: Column) -> Column:
    """Truncate a mean of exact means toward zero to 2 decimals, with the guard."""
    mean = mean.cast(MEAN_TYPE)
    guard = F.lit(TRUNCATION_GUARD).cast(MEAN_TYPE)
    cents = F.when(mean >= 0, F.floor((mean + guard) * 100)).otherwise(
        F.ceil((mean - guard) * 100)
    )
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")
