"""Attendance: valid rows, per-row punctuality and the per-employee summary.

A record is kept when its employee is on the staff master and its hours, read
from text, lie in 0 to 24.  Zero hours mean an absent day; every other kept
row is a worked row.  Late arrival is clock-in minus shift start and early
leave is shift end minus clock-out, as times of day in hours, so both are
negative for an early clock-in or a late clock-out and an 01:30 clock-out on
a 17:00 shift end counts as 15.5 hours early.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.parsing import parse_hours, signed_hours_between
from staffline.functions.rounding import exact_sum, rounded_mean
from staffline.operators.keys import keep_known_employees
from staffline.plans import sql_helpers as q
from staffline.sources.tables import Tables

MIN_HOURS = 0.0
MAX_HOURS = 24.0


def with_hours(attendance: DataFrame) -> DataFrame:
    """Adds ``hours``: the hours text as a number, null when unreadable."""
    return attendance.withColumn("hours", parse_hours(F.col("hourly_time")))


def kept_rows(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Attendance rows of known employees with readable hours in 0 to 24."""
    rows = with_hours(attendance).where(F.col("hours").between(MIN_HOURS, MAX_HOURS))
    return keep_known_employees(rows, employees)


def with_punctuality(rows: DataFrame) -> DataFrame:
    """Adds the signed ``late_hours`` and ``leave_early_hours`` of each row."""
    return rows.withColumns({
        "late_hours": signed_hours_between(F.col("in_time"), F.col("shift_start")),
        "leave_early_hours": signed_hours_between(F.col("shift_end"), F.col("out_time")),
    })


def attendance_row_hours(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per worked record: hours and signed late and early-leave hours."""
    worked = kept_rows(attendance, employees).where(F.col("hours") != 0)
    return with_punctuality(worked).select(
        "id", "employee_no", "hours", "late_hours", "leave_early_hours")


def _summary_aggregates(rows: DataFrame) -> DataFrame:
    """One grouped pass over valid rows that yields every per-employee figure.

    Project sets, absence counts and the three means come from the same
    aggregate, so the attendance table is shuffled once.  The sums are exact
    decimals and partial aggregates combine on the map side, so a hot badge
    number shrinks to one row per task before the shuffle."""
    worked = F.col("hours") != 0
    punctual = with_punctuality(rows)
    late = F.when(worked, F.col("late_hours"))
    early = F.when(worked, F.col("leave_early_hours"))
    hours = F.when(worked, F.col("hours"))
    return punctual.groupBy("employee_no").agg(
        F.sort_array(F.collect_set("project_code")).alias("project_codes"),
        F.count_if(F.col("hours") == 0).alias("absent_count"),
        F.count_if(worked).alias("worked_rows"),
        exact_sum(hours).alias("hours_total"), F.count(hours).alias("hours_n"),
        exact_sum(late).alias("late_total"), F.count(late).alias("late_n"),
        exact_sum(early).alias("early_total"), F.count(early).alias("early_n"),
    )


def summary_totals(rows: DataFrame) -> DataFrame:
    """What ``_summary_aggregates`` yields, for stored tables: two groupings that a stream can't hold.

    Rows are first added up per employee and project, by hashing alone; only those few
    sums then meet in the project sets, for which Spark would else sort every record.
    Hours of valid rows stay below 100, so their six decimals fit a short decimal, and
    late and early hours are whole hundredths: both add up exactly as plain longs."""
    worked = F.col("hours") != 0
    late, early = (F.when(worked, F.rint(F.col(c) * 100).cast("long")) for c in ("late_hours", "leave_early_hours"))
    by_project = with_punctuality(rows).groupBy("employee_no", "project_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(worked).alias("worked_rows"),
        F.sum(F.when(worked, F.col("hours").cast("decimal(8,6)"))).alias("hours"),
        F.sum(late).alias("late"), F.count(late).alias("late_n"),
        F.sum(early).alias("early"), F.count(early).alias("early_n"))

    def total(hundredths: str):
        return (F.sum(hundredths).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,6)")

    return by_project.groupBy("employee_no").agg(
        F.sort_array(F.collect_set("project_code")).alias("project_codes"),
        F.sum(F.col("n") - F.col("worked_rows")).alias("absent_count"), F.sum("worked_rows").alias("worked_rows"),
        exact_sum(F.col("hours")).alias("hours_total"), F.sum("worked_rows").alias("hours_n"),
        total("late").alias("late_total"), F.sum("late_n").alias("late_n"),
        total("early").alias("early_total"), F.sum("early_n").alias("early_n"))


def attendance_figures(attendance: DataFrame, keep_absent_only: bool = False) -> DataFrame:
    """The summary figures for every employee number in ``attendance``, known
    to the staff master or not (see ``attendance_summary``)."""
    valid = with_hours(attendance).where(F.col("hours").between(MIN_HOURS, MAX_HOURS))
    agg = summary_totals(valid)
    if not keep_absent_only:
        agg = agg.where(F.col("worked_rows") > 0)
    return agg.select(
        "employee_no",
        rounded_mean(F.col("hours_total"), F.col("hours_n"), 2).alias("average_work_time"),
        rounded_mean(F.col("late_total"), F.col("late_n"), 2).alias("average_late_hours"),
        rounded_mean(F.col("early_total"), F.col("early_n"), 2).alias("average_leave_early_hours"),
        "project_codes",
        F.col("absent_count").cast("long").alias("absent_count"),
    )


def attendance_summary(attendance: DataFrame, employees: DataFrame,
                       keep_absent_only: bool = False) -> DataFrame:
    """Per employee with a worked row: mean hours, mean late and early-leave
    hours (exact means rounded half to even to two decimals), the sorted set of
    project codes (absent days included) and the number of absent days.

    Rows are aggregated first and matched to the staff master afterwards:
    filtering on the grouping key commutes with the grouping, and the join
    then sees one row per employee instead of one per record.

    Employees who were only ever absent get no row, as the figures are means
    over worked rows; ``keep_absent_only=True`` keeps them with null means."""
    return keep_known_employees(attendance_figures(attendance, keep_absent_only), employees)


def employee_project_sets(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee with a valid row: sorted distinct project codes, compared exactly."""
    valid = with_hours(attendance).where(F.col("hours").between(MIN_HOURS, MAX_HOURS))
    agg = valid.groupBy("employee_no").agg(
        F.sort_array(F.collect_set("project_code")).alias("project_codes"))
    return keep_known_employees(agg, employees)


def employee_absence_counts(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee with an absent day: the number of valid zero-hour rows."""
    absent = with_hours(attendance).where(F.col("hours") == 0)
    agg = absent.groupBy("employee_no").agg(F.count(F.lit(1)).alias("absent_count"))
    return keep_known_employees(agg, employees)


def attendance_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return attendance_summary(t.attendance, t.employees)


def employee_project_sets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return employee_project_sets(t.attendance, t.employees)


def employee_absence_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return employee_absence_counts(t.attendance, t.employees)


def attendance_row_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return attendance_row_hours(t.attendance, t.employees)


KEPT = q.kept_attendance_sql()
LATE = q.hours_between_sql("in_time", "shift_start")
EARLY = q.hours_between_sql("shift_end", "out_time")

ATTENDANCE_ROW_HOURS_SQL = f"""
SELECT id, employee_no, hours, {LATE} AS late_hours, {EARLY} AS leave_early_hours
FROM {KEPT} WHERE hours <> 0
"""

EMPLOYEE_PROJECT_SETS_SQL = f"""
SELECT employee_no,
       COALESCE(list_sort(list_distinct(list(project_code) FILTER (WHERE project_code IS NOT NULL))),
                []::VARCHAR[]) AS project_codes
FROM {KEPT} GROUP BY employee_no
"""

EMPLOYEE_ABSENCE_COUNTS_SQL = f"""
SELECT employee_no, count(*) AS absent_count FROM {KEPT} WHERE hours = 0 GROUP BY employee_no
"""

ATTENDANCE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT employee_no, project_code, hours,
         CASE WHEN hours <> 0 THEN {LATE} END AS late,
         CASE WHEN hours <> 0 THEN {EARLY} END AS early
  FROM {KEPT}),
g AS (
  SELECT employee_no,
         list_sort(list_distinct(list(project_code) FILTER (WHERE project_code IS NOT NULL))) AS pc,
         count(*) FILTER (WHERE hours = 0) AS absent_count,
         count(*) FILTER (WHERE hours <> 0) AS worked,
         sum({q.units_sql('hours')}) FILTER (WHERE hours <> 0) AS h_t,
         count(hours) FILTER (WHERE hours <> 0) AS h_n,
         sum({q.units_sql('late')}) AS l_t, count(late) AS l_n,
         sum({q.units_sql('early')}) AS e_t, count(early) AS e_n
  FROM r GROUP BY employee_no)
SELECT employee_no,
       {q.round_mean_sql('h_t', 'h_n', 2)} AS average_work_time,
       {q.round_mean_sql('l_t', 'l_n', 2)} AS average_late_hours,
       {q.round_mean_sql('e_t', 'e_n', 2)} AS average_leave_early_hours,
       COALESCE(pc, []::VARCHAR[]) AS project_codes,
       absent_count
FROM g WHERE worked > 0
"""
