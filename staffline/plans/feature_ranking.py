"""Which payslip fields best predict net pay: a random-forest regressor
trained with Spark MLlib on every payslip, its feature importances ranked."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.sources.tables import Tables

from staffline.operators.columns import numeric_columns
from staffline.sources.tables import SALARY_SCHEMA

IDENTIFIERS = ("payslip_id", "employee_no")
TARGET = "net_salary"
# The numeric payslip fields, identifiers and the target left out.
PAY_FIELDS = [f.name for f in SALARY_SCHEMA.fields
              if f.name not in IDENTIFIERS + (TARGET,) and f.dataType.typeName() == "double"]


def net_salary_feature_ranking(salary: DataFrame, num_trees: int = 20, max_depth: int = 5,
                               seed: int = 7) -> DataFrame:
    """One row per numeric pay field: its importance for predicting net pay
    (importances sum to 1) and its rank.  Payslips without a net pay are left
    out; a missing field counts as 0."""
    fields = numeric_columns(salary, IDENTIFIERS + (TARGET,))
    rows = salary.where(F.col(TARGET).isNotNull()).select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in fields], TARGET)
    data = VectorAssembler(inputCols=fields, outputCol="features").transform(rows)
    model = RandomForestRegressor(featuresCol="features", labelCol="net_salary", numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed).fit(data)
    weights = model.featureImportances.toArray().tolist()
    ranked = sorted(zip(fields, weights), key=lambda fw: (-fw[1], fw[0]))
    spark = salary.sparkSession
    return spark.createDataFrame(
        [(i + 1, f, float(w)) for i, (f, w) in enumerate(ranked)],
        "rank int, feature string, importance double")


def net_salary_feature_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return net_salary_feature_ranking(Tables(spark, base_dir).salary)
