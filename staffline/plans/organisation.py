"""Figures rolled up along the reporting lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.operators.hierarchy import people_below
from staffline.plans.payroll import SUMMARY, salary_figures
from staffline.sources.tables import Tables


def org_rollup(employees: DataFrame, salary: DataFrame) -> DataFrame:
    """Per manager with anyone below at any level: how many people that is, and
    the sum of their average pay (null if none has an average)."""
    return people_below(employees, salary_figures(salary)).withColumnRenamed("pay_total", "average_pay_total")


def org_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return org_rollup(t.employees, t.salary)


ORG_ROLLUP_SQL = f"""
WITH RECURSIVE links AS (SELECT employee_no AS e, min(reporting_emp_1) AS m FROM employees GROUP BY employee_no),
below(m, e) AS (SELECT m, e FROM links WHERE m IS NOT NULL
                UNION SELECT l.m, b.e FROM below b JOIN links l ON l.e = b.m WHERE l.m IS NOT NULL)
SELECT b.m AS manager_no, count(*) AS all_reports, CAST(sum(s.average_salary) AS BIGINT) AS average_pay_total
FROM below b LEFT JOIN {SUMMARY} s ON s.employee_no = b.e WHERE b.m <> b.e GROUP BY b.m
"""
