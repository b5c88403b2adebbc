"""Pay and working hours for outsiders to study, by groups of similar staff in
which no one can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.rounding import exact_sum
from staffline.operators.anonymity import similar_groups
from staffline.plans.attendance import attendance_figures
from staffline.plans.employees import employee_impute_features
from staffline.plans.payroll import salary_figures
from staffline.sources.tables import Tables

#: Trait columns and what their ranges are called in the release.
TRAITS = {"gender_code": "gender", "year_joined": "joined", "birth_year": "born"}
LEAST_PEOPLE = 10


def release_people(employees: DataFrame, attendance: DataFrame, salary: DataFrame) -> DataFrame:
    """Each known employee with both average pay and average hours, and their
    traits: the smallest on record, -1 if there is none."""
    traits = employee_impute_features(employees).groupBy("employee_no").agg(
        *[F.coalesce(F.min(t), F.lit(-1)).alias(t) for t in TRAITS])
    return (traits.join(salary_figures(salary), "employee_no")
            .join(attendance_figures(attendance).select("employee_no", "average_work_time"), "employee_no"))


def anonymous_pay_release(employees: DataFrame, attendance: DataFrame, salary: DataFrame,
                          least: int = LEAST_PEOPLE) -> DataFrame:
    """A row per group of at least ``least`` people: the range of each trait, how
    many they are, and their mean pay and hours.  Nothing is released if there
    are fewer people in all.

    People are first added up by their traits, of which there are only so many
    combinations, so the grouping works on a table that hardly grows with the staff."""
    cells = release_people(employees, attendance, salary).groupBy(*TRAITS).agg(
        F.count(F.lit(1)).alias("people"), exact_sum(F.col("average_salary")).alias("pay"),
        exact_sum(F.col("average_work_time")).alias("hours"))
    ranges = [f(t).cast("int").alias(f"{name}_{end}") for t, name in TRAITS.items() for f, end in ((F.min, "from"), (F.max, "to"))]
    n = F.sum("people")
    return (similar_groups(cells, list(TRAITS), least).groupBy("group")
            .agg(*ranges, n.alias("employees"), (F.sum("pay").cast("double") / n).alias("mean_salary"),
                 (F.sum("hours").cast("double") / n).alias("mean_hours"))
            .where(F.col("employees") >= least).drop("group"))


def anonymous_pay_release_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return anonymous_pay_release(t.employees, t.attendance, t.salary)
