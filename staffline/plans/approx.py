"""Approximate versions of the fence, project-count and pay-percentile reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.approx import ACCURACY, approx_fences
from staffline.operators.keys import keep_known_employees
from staffline.plans.attendance import with_hours
from staffline.plans.attendance_quality import known_hours
from staffline.plans.payroll import clean_payslips, distinct_payslips
from staffline.sources.tables import Tables


def hours_approx_fences(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    return approx_fences(known_hours(attendance, employees), "hours")


def approx_distinct_projects(attendance: DataFrame, employees: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Distinct project codes per employee; the sketch stays small for few codes."""
    valid = with_hours(attendance).where(F.col("hours").between(0, 24))
    agg = valid.groupBy("employee_no").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("project_code", log2_buckets)), F.lit(0)).alias("projects"))
    return keep_known_employees(agg, employees)


def salary_approx_percentiles(salary: DataFrame, employees: DataFrame) -> DataFrame:
    slips = distinct_payslips(clean_payslips(salary, employees))
    return slips.groupBy("pay_month").agg(
        F.count(F.lit(1)).alias("payslips"),
        F.percentile_approx("net_salary", [0.5, 0.9], ACCURACY).alias("_p")).select(
        "pay_month", "payslips", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def hours_approx_fences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hours_approx_fences(t.attendance, t.employees)


def approx_distinct_projects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return approx_distinct_projects(t.attendance, t.employees)


def salary_approx_percentiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return salary_approx_percentiles(t.salary, t.employees)
