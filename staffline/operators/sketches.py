"""Quantile sketches kept per period: summaries that merge, so quartiles of any
span of time follow from them without reading the values again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a sketch; ranks are then off by about 0.3 % at most, also after merging.
SKETCH_SIZE = 1000


def summarise(values: DataFrame, column: str, by: list[str]) -> DataFrame:
    """``by`` and a ``sketch`` of ``column`` for each combination that has a value.
    Sketches stay small however many values they sum up."""
    return (values.where(F.col(column).isNotNull()).groupBy(*by)
            .agg(F.kll_sketch_agg_double(F.col(column).cast("double"), SKETCH_SIZE).alias("sketch")))


def merged_fences(summaries: DataFrame, by: list[str], k: float = 3.0) -> DataFrame:
    """Quartiles of everything summed up in each group of ``summaries``, and fences
    ``k`` interquartile ranges beyond them; null without any value."""
    def quartile(rank: float) -> Column:
        return F.when(F.kll_sketch_get_n_double("sketch") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank)))

    q1, q3 = F.col("q1"), F.col("q3")
    return (summaries.groupBy(*by).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
            .select(*by, quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
            .select(*by, "q1", "q3", (q1 - k * (q3 - q1)).alias("lower_fence"), (q3 + k * (q3 - q1)).alias("upper_fence")))
