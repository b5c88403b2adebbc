"""Refreshing a stored employee profile from new attendance and payslips.

The stored table keeps, next to the published figures, the running totals
they come from (exact sums, counts, project sets).  A new batch is reduced to
the same totals per employee, added to the stored totals of the employees it
touches, and their rows are written under the batch's number.  Rerunning a batch rewrites the same folder from the totals stored
before it, so a rerun after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.rounding import exact_sum, rounded_mean, truncated_mean
from staffline.plans.payroll import repaired_payslips
from staffline.session import job_folder
from staffline.streaming import keyed_table

FIGURES = ["average_work_time", "average_late_hours", "average_leave_early_hours",
           "project_codes", "absent_count", "average_salary"]
ATT_TOTALS = ["project_codes", "absent_count", "worked_rows", "hours_total", "hours_n",
              "late_total", "late_n", "early_total", "early_n"]
PAY_TOTALS = ["net_total", "net_n"]


def batch_totals(attendance: DataFrame, salary: DataFrame) -> DataFrame:
    """Per employee: attendance and payslip totals of one batch."""
    att = _attendance_totals(attendance)
    pay = repaired_payslips(salary).groupBy("employee_no").agg(
        exact_sum(F.col("net_salary")).alias("net_total"), F.count("net_salary").alias("net_n"))
    return att.join(pay, "employee_no", "full")


def _attendance_totals(attendance: DataFrame) -> DataFrame:
    from staffline.plans.attendance import MAX_HOURS, MIN_HOURS, summary_totals, with_hours
    return summary_totals(with_hours(attendance).where(F.col("hours").between(MIN_HOURS, MAX_HOURS)))


def add_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stored totals plus a batch's totals, for the employees of either."""
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, "employee_no", "full")

    def plus(c):
        return (F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0)))

    def plus_nullable(c):
        return F.when(F.col(f"o.{c}").isNull(), F.col(f"n.{c}")).when(
            F.col(f"n.{c}").isNull(), F.col(f"o.{c}")).otherwise(F.col(f"o.{c}") + F.col(f"n.{c}"))

    sets = F.array_union(F.coalesce(F.col("o.project_codes"), F.array().cast("array<string>")),
                         F.coalesce(F.col("n.project_codes"), F.array().cast("array<string>")))
    has_att = F.col("o.project_codes").isNotNull() | F.col("n.project_codes").isNotNull()
    cols = [F.col("employee_no"), F.when(has_att, sets).alias("project_codes")]
    for c in ["absent_count", "worked_rows", "hours_n", "late_n", "early_n", "net_n"]:
        cols.append(plus(c).alias(c))
    for c in ["hours_total", "late_total", "early_total", "net_total"]:
        cols.append(plus_nullable(c).alias(c))
    return j.select(*cols)


def figures(totals: DataFrame) -> DataFrame:
    """Published profile figures from totals (null where the employee has none)."""
    att = F.coalesce(F.col("worked_rows"), F.lit(0)) > 0
    return totals.select(
        "employee_no",
        F.when(att, rounded_mean(F.col("hours_total"), F.col("hours_n"), 2)).alias("average_work_time"),
        F.when(att, rounded_mean(F.col("late_total"), F.col("late_n"), 2)).alias("average_late_hours"),
        F.when(att, rounded_mean(F.col("early_total"), F.col("early_n"), 2)).alias("average_leave_early_hours"),
        F.when(att, F.sort_array("project_codes")).alias("project_codes"),
        F.when(att, F.col("absent_count").cast("long")).alias("absent_count"),
        truncated_mean(F.col("net_total"), F.col("net_n")).alias("average_salary"),
        *[F.col(c).cast(_TOTAL_TYPES.get(c, "long")).alias(f"t_{c}") for c in ATT_TOTALS + PAY_TOTALS])


_TOTAL_TYPES = {"project_codes": "array<string>", "hours_total": "decimal(38,6)",
                "late_total": "decimal(38,6)", "early_total": "decimal(38,6)",
                "net_total": "decimal(38,6)"}


def apply_batch(table_path: str, batch_id: int, employees: DataFrame, attendance: DataFrame,
                salary: DataFrame) -> None:
    """Merge one batch into the stored profile; batch 0 is the first load.

    Rows are written for employees with new records and for those the stored
    profile does not have yet.  The batch's totals are stored once, as several
    steps read them."""
    spark = employees.sparkSession
    known = employees.select("employee_no").distinct()
    batch = batch_totals(attendance, salary).join(known, "employee_no", "left_semi")
    path = job_folder(spark, "profile_batch")
    batch.write.parquet(path)
    new = spark.read.schema(batch.schema).parquet(path)
    columns = [F.col(f"t_{c}").alias(c) for c in ATT_TOTALS + PAY_TOTALS]
    if batch_id == 0:
        stored = figures(new).where(F.lit(False))
    else:
        log = keyed_table.read_log(spark, table_path).where(F.col("batch_id") < batch_id)
        stored = keyed_table.read_latest_from(log, ["employee_no"])
    touched = (known.join(stored.withColumn("_stored", F.lit(True)), "employee_no", "left")
               .join(new.select("employee_no", F.lit(True).alias("_new")), "employee_no", "left")
               .where(F.col("_new") | F.col("_stored").isNull()))
    keyed_table.write_batch(figures(add_totals(touched.select("employee_no", *columns), new)), table_path, batch_id)


def read_profile(spark: SparkSession, table_path: str) -> DataFrame:
    return keyed_table.read_latest(spark, table_path, ["employee_no"]).select("employee_no", *FIGURES)
