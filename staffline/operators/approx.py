"""Approximate statistics for tables too large for exact ones.

``percentile_approx`` and ``approx_count_distinct`` keep fixed-size sketches
that merge across tasks, so their memory does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10000


def approx_fences(values: DataFrame, col: str, k: float = 3.0, accuracy: int = ACCURACY) -> DataFrame:
    """Quartiles within ``1/accuracy`` in rank, and fences ``k`` IQRs beyond them."""
    qs = values.agg(F.percentile_approx(col, [0.25, 0.75], accuracy).alias("qs"))
    q1, q3 = F.col("qs")[0].cast("double"), F.col("qs")[1].cast("double")
    return qs.select(q1.alias("q1"), q3.alias("q3"), (q3 - q1).alias("iqr"),
                     (q1 - F.lit(k) * (q3 - q1)).alias("lower_fence"),
                     (q3 + F.lit(k) * (q3 - q1)).alias("upper_fence"))
