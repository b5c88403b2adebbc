"""Interquartile fences from exact quartiles, linearly interpolated (position
``p * (n - 1)``).  Values are counted and ranked over many tasks, so any number
of distinct values will do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.operators.percentiles import exact_group_percentiles


def iqr_fences(values: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """One row: q1, q3, iqr and the fences ``k`` interquartile ranges beyond;
    all null if there is no value."""
    found = exact_group_percentiles(values, [], col, [0.25, 0.75])
    q1, q3 = F.max("p_0"), F.max("p_1")
    return found.agg(
        q1.alias("q1"), q3.alias("q3"), (q3 - q1).alias("iqr"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper_fence"))


def outside_fences(values: DataFrame, col: str, fences: DataFrame) -> DataFrame:
    """Rows of ``values`` strictly outside the fences of a one-row ``fences``.

    The fences enter as scalar subqueries: Spark computes them once and the
    filter stays a plain map over ``values``."""
    lo: Column = fences.select("lower_fence").scalar()
    hi: Column = fences.select("upper_fence").scalar()
    return values.where((F.col(col) < lo) | (F.col(col) > hi))
