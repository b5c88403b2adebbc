"""Exact per-group percentiles without sorting a whole group in one task.

Equal values of a group are counted first.  The counts are then dealt by value
range, so a large group is spread over many tasks; each range knows how many
values lie below it, and ranks inside a range follow from a running sum.  The
result interpolates linearly at position ``p * (n - 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import job_folder


def exact_group_percentiles(df: DataFrame, keys: list[str], value: str, ps: list[float],
                            weight: str | None = None) -> DataFrame:
    """Per group of ``keys`` (null keys form their own group): the number of
    non-null values ``n`` and columns ``p_0, p_1, ...`` holding the exact
    percentiles ``ps`` of ``value``.  ``weight`` names a column of repeat
    counts when values come pre-counted."""
    spark, groups = df.sparkSession, [f"_k{i}" for i in range(max(1, len(keys)))]
    named = [F.col(k).alias(g) for k, g in zip(keys, groups)] or [F.lit(0).alias("_k0")]
    counts = (df.where(F.col(value).isNotNull())
              .select(*named, F.col(value).cast("double").alias("_v"),
                      (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"))
              .groupBy(*groups, "_v").agg(F.sum("_w").alias("_c")))
    # Stored, so the ranges stay as they were dealt.
    path = job_folder(spark, "value_counts")
    ranged = counts.repartitionByRange(*groups, "_v").withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    stored = spark.read.schema(ranged.schema).parquet(path)

    group = Window.partitionBy(*groups)
    sizes = stored.groupBy(*groups, "_range").agg(F.sum("_c").alias("_size"))
    below = F.sum("_size").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(*[F.col(g).alias(f"{g}_") for g in groups], F.col("_range").alias("_range_"),
                         F.coalesce(below, F.lit(0)).alias("_below"), F.sum("_size").over(group).alias("_n"))
    same = F.col("_range") == F.col("_range_")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"{g}_"))
    inside = Window.partitionBy(*groups, "_range").orderBy("_v")
    ranked = (stored.withColumn("_sum", F.sum("_c").over(inside)).join(sizes, same)
              .withColumn("_last", F.col("_below") + F.col("_sum") - 1)
              .withColumn("_first", F.col("_last") - F.col("_c") + 1))
    found, result = [], []
    for i, p in enumerate(ps):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        low = F.floor(position)
        high = F.least(low + 1, F.col("_n") - 1)
        found += [F.max(F.when(r.between(F.col("_first"), F.col("_last")), F.col("_v"))).alias(f"_{side}{i}")
                  for side, r in (("low", low), ("high", high))]
        result.append((F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * (position - low)).alias(f"p_{i}"))
    return ranked.groupBy(*groups, "_n").agg(*found).select(
        *[F.col(g).alias(k) for k, g in zip(keys, groups)], F.col("_n").alias("n"), *result)
