"""Reports that bring attendance, pay, leave and the staff master together:
punctuality per designation, leave balances, absences without a reason, months
with pay or work but not both, and labour cost per project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.parsing import parse_iso_date, year_month
from staffline.functions.payroll import repair_net
from staffline.functions.rounding import exact_sum, rounded_mean
from staffline.operators.keys import keep_known_employees
from staffline.plans.attendance import MAX_HOURS, with_hours, with_punctuality
from staffline.sources.holidays import holiday_dates
from staffline.sources.tables import Tables


def _worked(attendance: DataFrame) -> DataFrame:
    """Records with more than 0 and at most 24 hours and a readable date."""
    return (with_hours(attendance).where((F.col("hours") > 0) & (F.col("hours") <= MAX_HOURS))
            .withColumn("month", year_month(parse_iso_date(F.col("date")))).where(F.col("month").isNotNull()))


def late_arrival_trend(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Per designation and month: worked records and their exact mean late-arrival
    hours, rounded half to even; early arrivals are negative.  A record counts
    once for each designation its employee has on the staff master."""
    per_person = with_punctuality(_worked(attendance)).groupBy("employee_no", "month").agg(
        F.count("late_hours").alias("n"), exact_sum(F.col("late_hours")).alias("total")).where("n > 0")
    posts = employees.select("employee_no", "designation_id").distinct()
    return (per_person.join(posts, "employee_no").groupBy("designation_id", "month")
            .agg(F.sum("n").alias("late_rows"), F.sum("total").alias("total"))
            .select("designation_id", "month", "late_rows",
                    rounded_mean(F.col("total"), F.col("late_rows"), 2).alias("mean_late_hours")))


def leave_balance_by_year(leaves: DataFrame, employees: DataFrame, entitlements: DataFrame,
                          annual: str = "Anual", casual: str = "Casual") -> DataFrame:
    """Per employee, designation and year: leave days taken against those granted.
    A full day counts 1 and a half day 0.5, types compared exactly as keyed; a
    balance is negative if overdrawn and null where nothing was entered."""
    days = F.when(F.col("leave_type") == "Full Day", 1.0).when(F.col("leave_type") == "Half Day", 0.5).otherwise(0.0)
    taken = (leaves.where(F.col("apply_type").isin(annual, casual))
             .withColumn("year", F.year(parse_iso_date(F.col("leave_date")))).where(F.col("year").isNotNull())
             .dropDuplicates(["leave_id"]).groupBy("employee_no", "year").agg(
                 F.sum(F.when(F.col("apply_type") == annual, days).otherwise(0.0)).alias("annual_taken"),
                 F.sum(F.when(F.col("apply_type") == casual, days).otherwise(0.0)).alias("casual_taken")))
    granted = entitlements.select("designation_id", F.col("leave_year").alias("granted_year"),
                                  F.col("annual_days").alias("annual_entitled"), F.col("casual_days").alias("casual_entitled"))
    posts = employees.select("employee_no", "designation_id").distinct()
    return (taken.join(posts, "employee_no").withColumn("granted_year", F.format_string("%04d", "year"))
            .join(granted, ["designation_id", "granted_year"], "left")
            .select("employee_no", "designation_id", "year", "annual_taken", "casual_taken",
                    "annual_entitled", "casual_entitled",
                    (F.col("annual_entitled") - F.col("annual_taken")).alias("annual_balance"),
                    (F.col("casual_entitled") - F.col("casual_taken")).alias("casual_balance")))


def unexplained_absences(attendance: DataFrame, leaves: DataFrame, holidays: DataFrame,
                         employees: DataFrame) -> DataFrame:
    """Days recorded as absent, with no worked record, that are no holiday and for
    which the employee requested no leave of any kind."""
    days = (with_hours(attendance).select("employee_no", parse_iso_date(F.col("date")).alias("absent_day"), "hours")
            .where(F.col("absent_day").isNotNull()).groupBy("employee_no", "absent_day").agg(
                F.coalesce(F.bool_or(F.col("hours") == 0), F.lit(False)).alias("absent"),
                F.coalesce(F.bool_or((F.col("hours") > 0) & (F.col("hours") <= MAX_HOURS)), F.lit(False)).alias("worked"))
            .where(F.col("absent") & ~F.col("worked")).select("employee_no", "absent_day"))
    asked = leaves.select("employee_no", parse_iso_date(F.col("leave_date")).alias("absent_day")).distinct()
    free = holiday_dates(holidays).withColumnRenamed("holiday_date", "absent_day")
    return keep_known_employees(days.join(free, "absent_day", "left_anti")
                                .join(asked, ["employee_no", "absent_day"], "left_anti"), employees).select(
        "employee_no", "absent_day")


def pay_attendance_gaps(salary: DataFrame, attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee-months that were paid but not worked, or worked but not paid."""
    paid = (salary.withColumn("net", repair_net(F.col("net_salary"), F.col("total_earnings")))
            .where(F.col("net") != 0).select("payslip_id", "employee_no", F.col("pay_month").alias("month"), "net")
            .dropDuplicates(["payslip_id"]).groupBy("employee_no", "month").agg(exact_sum(F.col("net")).alias("net_pay")))
    worked = (_worked(attendance).select("id", "employee_no", "month", "hours").dropDuplicates(["id"])
              .groupBy("employee_no", "month").agg(exact_sum(F.col("hours")).alias("worked_hours")))
    one_sided = paid.join(worked, ["employee_no", "month"], "full").where(
        F.col("net_pay").isNull() | F.col("worked_hours").isNull())
    return keep_known_employees(one_sided, employees).select(
        "employee_no", "month",
        F.when(F.col("worked_hours").isNull(), "paid_not_worked").otherwise("worked_not_paid").alias("finding"),
        F.col("net_pay").cast("double").alias("net_pay"), F.col("worked_hours").cast("double").alias("worked_hours"))


def project_labour_cost(salary: DataFrame, attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Each month's gross pay charged to projects in proportion to the hours each
    employee worked on them.  Hours without a project code, and pay of months
    without hours, are charged to the null project, so no pay is lost."""
    pay = keep_known_employees(
        salary.select("payslip_id", "employee_no", "pay_month", "total_earnings").dropDuplicates(["payslip_id"])
        .groupBy("employee_no", "pay_month").agg(exact_sum(F.col("total_earnings")).alias("pay"))
        .where(F.col("pay").isNotNull()), employees)
    hours = (_worked(attendance).select("id", "employee_no", F.col("month").alias("pay_month"), "project_code", "hours")
             .dropDuplicates(["id"]).groupBy("employee_no", "pay_month", "project_code")
             .agg(exact_sum(F.col("hours")).alias("hours")))
    total = hours.groupBy("employee_no", "pay_month").agg(F.sum("hours").alias("all_hours"))
    month = ["employee_no", "pay_month"]
    share = F.coalesce(F.col("hours").cast("double") / F.col("all_hours").cast("double"), F.lit(1.0))
    return (pay.join(total, month, "left").join(hours, month, "left").groupBy("pay_month", "project_code").agg(
        F.coalesce(F.sum("hours").cast("double"), F.lit(0.0)).alias("hours"),
        F.sum(F.col("pay").cast("double") * share).alias("labour_cost")))


def late_arrival_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return late_arrival_trend(t.attendance, t.employees)


def leave_balance_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return leave_balance_by_year(t.leaves, t.employees, t.leave_entitlements)


def unexplained_absences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unexplained_absences(t.attendance, t.leaves, t.holidays, t.employees)


def pay_attendance_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pay_attendance_gaps(t.salary, t.attendance, t.employees)


def project_labour_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return project_labour_cost(t.salary, t.attendance, t.employees)
