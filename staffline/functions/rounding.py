"""Rounding and exact means.

Means are taken over exact decimal sums and rounded with integer arithmetic,
so a result does not depend on how rows are spread over partitions or in which
order partial sums meet.  Rounding is half to even, as in NumPy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts and hours are summed as decimals with six places: every value keyed
# in with up to six decimals, and less than 10^22, is then summed without error.
SUM_TYPE = "decimal(28,6)"


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Scale, round to the nearest integer with ties to even, unscale.

    ``rint`` is the same operation NumPy uses, so values that are not exact in
    binary round the same way; adding 0.0 turns ``-0.0`` into ``0.0``."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_sum(c: Column) -> Column:
    """Aggregate: exact decimal sum of a double column, nulls skipped."""
    return F.sum(c.cast(SUM_TYPE))


def rounded_mean(total: Column, n: Column, digits: int) -> Column:
    """``total / n`` rounded half to even to ``digits`` decimals, computed
    exactly from a decimal ``total`` (six places) and an integer count.
    Null when ``n`` is 0 or null."""
    t = F.abs(total) * F.lit(10 ** digits)
    q = F.call_function("div", t, n)
    r = t - q * n
    bump = F.when((r * 2 > n) | ((r * 2 == n) & (q % 2 == 1)), 1).otherwise(0)
    signed = F.signum(total) * (q + bump)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10 ** digits)) + F.lit(0.0))


def truncated_mean(total: Column, n: Column) -> Column:
    """``total / n`` truncated toward zero to a whole number, exactly."""
    return F.when(n > 0, F.call_function("div", total, n))


def half_even_whole(total: Column, n: Column) -> Column:
    """``total / n`` rounded half to even to a whole number, as a long."""
    return rounded_mean(total, n, 0).cast("long")
