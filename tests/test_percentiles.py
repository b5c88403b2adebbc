import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.operators.percentiles import exact_group_percentiles


def test_matches_numpy_on_skewed_groups(spark):
    # One group holds most rows, with many repeated values; one group is null.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).when(F.col("id") % 10 == 8, F.lit(2))
        .otherwise(F.lit(None)).cast("long").alias("g"),
        F.when(F.col("id") % 7 == 0, F.lit(5.0)).otherwise((F.col("id") * 7919 % 1009).cast("double"))
        .alias("v"))
    got = {r.g: (r.p_0, r.p_1) for r in
           exact_group_percentiles(df, ["g"], "v", [0.5, 0.9]).collect()}
    rows = df.collect()
    for g in (1, 2, None):
        vals = np.array([r.v for r in rows if r.g == g])
        want = np.percentile(vals, [50, 90])
        assert got[g] == pytest.approx(tuple(want), abs=1e-9)


def test_tiny_groups(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 1.0), (2, 5.0), (3, None)], "g long, v double")
    got = {r.g: (r.p_0, r.p_1) for r in exact_group_percentiles(df, ["g"], "v", [0.5, 0.9]).collect()}
    assert got[1] == (3.0, 3.0)
    assert got[2] == pytest.approx((3.0, 4.6))
    assert 3 not in got


def test_without_group_keys(spark):
    df = spark.range(1001).select((F.col("id") * 3 % 1001).cast("double").alias("v"))
    row = exact_group_percentiles(df, [], "v", [0.25, 0.75]).first()
    assert (row.n, row.p_0, row.p_1) == (1001, 250.0, 750.0)
