"""One data-quality report over the four raw HR feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.keys import drop_known_employees
from staffline.sources.tables import Tables

FEEDS = ["employees", "attendance", "salary", "leaves"]


def table_checks(name: str, df: DataFrame, employees: DataFrame) -> DataFrame:
    """Rows, exact repeats (rows minus distinct rows) and, for fact tables,
    rows whose employee number the staff master lacks."""
    spark = df.sparkSession
    rows = df.select(F.count(F.lit(1))).scalar()
    # Whole rows are told apart by 128 bits of hash, so only those are shuffled;
    # hashing skips nulls, hence the flags that say where they are.
    content = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    record = df.select(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
    distinct_rows = record.distinct().select(F.count(F.lit(1))).scalar()
    checks = [("rows", rows), ("repeated_rows", rows - distinct_rows)]
    if name != "employees":
        per_key = df.groupBy("employee_no").agg(F.count(F.lit(1)).alias("n"))
        orphans = drop_known_employees(per_key, employees).select(
            F.coalesce(F.sum("n"), F.lit(0))).scalar()
        checks.append(("orphan_rows", orphans))
    one = spark.range(1)
    return reduce(DataFrame.unionByName, [
        one.select(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"),
                   value.cast("long").alias("row_count")) for check, value in checks])


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    employees = tables["employees"]
    return reduce(DataFrame.unionByName,
                  [table_checks(n, tables[n], employees) for n in FEEDS])


def data_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return data_quality_report({n: getattr(t, n) for n in FEEDS})


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'rows' AS check_name, (SELECT count(*) FROM {t}) AS row_count"
     for t in FEEDS]
    + [f"SELECT '{t}', 'repeated_rows', (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
       for t in FEEDS]
    + [f"SELECT '{t}', 'orphan_rows', (SELECT count(*) FROM {t} WHERE employee_no NOT IN (SELECT employee_no FROM employees))"
       for t in FEEDS if t != "employees"])
