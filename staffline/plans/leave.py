"""Leave requests: notice days, the counted window, reason flags, yearly leave
days and the clashes of leave with worked days and holidays.

Only leave applied for after the leave day, within 1 to 600 days, is counted
in the leave summary; advance and same-day applications fall outside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.leave import applied_day, leave_day, notice_days, reason_flag
from staffline.functions.parsing import parse_iso_date
from staffline.functions.rounding import exact_sum
from staffline.operators.keys import keep_known_employees
from staffline.plans import sql_helpers as q
from staffline.plans.attendance import with_hours
from staffline.sources.holidays import holiday_dates
from staffline.sources.tables import Tables

MIN_NOTICE, MAX_NOTICE = 1, 600


def with_notice(leaves: DataFrame) -> DataFrame:
    return leaves.withColumn(
        "days_between",
        notice_days(applied_day(F.col("applied_date")), leave_day(F.col("leave_date"))))


def leave_notice_days(leaves: DataFrame, employees: DataFrame,
                      min_days: int = MIN_NOTICE, max_days: int = MAX_NOTICE) -> DataFrame:
    rows = with_notice(keep_known_employees(leaves, employees))
    in_window = F.coalesce(F.col("days_between").between(min_days, max_days), F.lit(False))
    return rows.select("leave_id", "employee_no", F.col("days_between").cast("int"),
                       in_window.alias("in_window"))


def leave_figures(leaves: DataFrame, min_days: int = MIN_NOTICE, max_days: int = MAX_NOTICE,
                  half_day: str = "Half Day", full_day: str = "Full Day",
                  annual: str = "Anual", casual: str = "Casual") -> DataFrame:
    """Leave counts for every employee number in ``leaves``, known to the
    staff master or not (see ``leave_summary``)."""
    counted = with_notice(leaves).where(F.col("days_between").between(min_days, max_days))
    return counted.groupBy("employee_no").agg(
        F.count_if(F.col("leave_type") == half_day).alias("half_day_count"),
        F.count_if(F.col("leave_type") == full_day).alias("full_day_count"),
        F.count_if(F.col("apply_type") == annual).alias("anual_count"),
        F.count_if(F.col("apply_type") == casual).alias("casual_count"))


def leave_summary(leaves: DataFrame, employees: DataFrame, min_days: int = MIN_NOTICE,
                  max_days: int = MAX_NOTICE, half_day: str = "Half Day", full_day: str = "Full Day",
                  annual: str = "Anual", casual: str = "Casual") -> DataFrame:
    """Per employee with a counted request: exact-text counts of half-day,
    full-day, annual (keyed as 'Anual') and casual leave."""
    return keep_known_employees(
        leave_figures(leaves, min_days, max_days, half_day, full_day, annual, casual), employees)


def leave_reason_flags(leaves: DataFrame, employees: DataFrame,
                       known_reasons: list[str] | None = None) -> DataFrame:
    return keep_known_employees(leaves, employees).select(
        "leave_id", reason_flag(F.col("remarks"), known_reasons).alias("reason_provided"))


def leave_days_by_year(leaves: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee, year and apply type: requests and leave days (a half day is 0.5)."""
    rows = (leaves.withColumn("day", leave_day(F.col("leave_date")))
            .where(F.col("day").isNotNull()).dropDuplicates(["leave_id"]))
    agg = rows.groupBy("employee_no", F.year("day").alias("year"), "apply_type").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_if(F.col("leave_type") == "Full Day")
         + F.count_if(F.col("leave_type") == "Half Day") * 0.5).alias("days"))
    return keep_known_employees(agg, employees)


def leaves_on_holidays(leaves: DataFrame, employees: DataFrame, holidays: DataFrame) -> DataFrame:
    days = holiday_dates(holidays).withColumnRenamed("holiday_date", "leave_day")
    rows = (leaves.select("leave_id", "employee_no", leave_day(F.col("leave_date")).alias("leave_day"))
            .join(days, "leave_day", "left_semi").dropDuplicates(["leave_id"]))
    return keep_known_employees(rows, employees).select("leave_id", "employee_no", "leave_day")


def leave_attendance_conflicts(leaves: DataFrame, attendance: DataFrame,
                               employees: DataFrame) -> DataFrame:
    """Full-day leave on a day the same employee logged worked hours.

    Worked hours are summed per employee and day before the join, so the join
    sees one attendance row per employee-day."""
    full = (leaves.where(F.col("leave_type") == "Full Day")
            .select("leave_id", "employee_no", leave_day(F.col("leave_date")).alias("leave_day"))
            .where(F.col("leave_day").isNotNull()).dropDuplicates(["leave_id"]))
    worked = (with_hours(attendance).where(F.col("hours").between(0, 24) & (F.col("hours") != 0))
              .withColumn("leave_day", parse_iso_date(F.col("date")))
              .groupBy("employee_no", "leave_day")
              .agg(exact_sum(F.col("hours")).cast("double").alias("worked_hours")))
    return (keep_known_employees(full, employees).join(worked, ["employee_no", "leave_day"])
            .select("leave_id", "employee_no", "leave_day", "worked_hours"))


def work_on_holidays(attendance: DataFrame, employees: DataFrame, holidays: DataFrame) -> DataFrame:
    days = holiday_dates(holidays).withColumnRenamed("holiday_date", "work_date")
    worked = (with_hours(attendance).where(F.col("hours").between(0, 24) & (F.col("hours") != 0))
              .withColumn("work_date", parse_iso_date(F.col("date")))
              .join(days, "work_date", "left_semi"))
    agg = worked.groupBy("employee_no").agg(
        F.count(F.lit(1)).alias("holiday_rows"),
        exact_sum(F.col("hours")).cast("double").alias("holiday_hours"),
        F.count_distinct("work_date").alias("holiday_days"))
    return keep_known_employees(agg, employees)


def _t(spark, base_dir):
    return Tables(spark, base_dir)


def leave_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return leave_summary(t.leaves, t.employees)


def leave_notice_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return leave_notice_days(t.leaves, t.employees)


def leave_reason_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return leave_reason_flags(t.leaves, t.employees)


def leave_days_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return leave_days_by_year(t.leaves, t.employees)


def leaves_on_holidays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return leaves_on_holidays(t.leaves, t.employees, t.holidays)


def leave_attendance_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return leave_attendance_conflicts(t.leaves, t.attendance, t.employees)


def work_on_holidays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return work_on_holidays(t.attendance, t.employees, t.holidays)


def holiday_calendar_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return holiday_dates(_t(spark, base_dir).holidays)


LEAVE_DAY = q.iso_date_sql("leave_date")
APPLIED_DAY = q.iso_date_sql(q.first_token_sql("applied_date"))
KNOWN_LEAVES = "(SELECT * FROM leaves WHERE employee_no IN (SELECT employee_no FROM employees))"
NOTICE = f"(SELECT *, date_diff('day', {LEAVE_DAY}, {APPLIED_DAY}) AS days_between FROM {KNOWN_LEAVES})"
KEPT_WORK = f"(SELECT *, {q.iso_date_sql('date')} AS work_date FROM {q.kept_attendance_sql()} WHERE hours <> 0)"

LEAVE_SUMMARY_SQL = f"""
SELECT employee_no,
       count(*) FILTER (WHERE leave_type = 'Half Day') AS half_day_count,
       count(*) FILTER (WHERE leave_type = 'Full Day') AS full_day_count,
       count(*) FILTER (WHERE apply_type = 'Anual') AS anual_count,
       count(*) FILTER (WHERE apply_type = 'Casual') AS casual_count
FROM {NOTICE} WHERE days_between BETWEEN 1 AND 600 GROUP BY employee_no
"""

LEAVE_NOTICE_DAYS_SQL = f"""
SELECT leave_id, employee_no, CAST(days_between AS INTEGER) AS days_between,
       COALESCE(days_between BETWEEN 1 AND 600, false) AS in_window FROM {NOTICE}
"""

LEAVE_REASON_FLAGS_SQL = f"""
SELECT leave_id,
       CASE WHEN remarks IN ('Personal', 'Sick', 'Fever', 'Wedding', 'Funeral', 'Emergency', '.') THEN '1'
            WHEN remarks IS NULL OR remarks IN (chr(92) || 'N', 'nan') THEN '0'
            ELSE remarks END AS reason_provided
FROM {KNOWN_LEAVES}
"""

LEAVE_DAYS_BY_YEAR_SQL = f"""
SELECT employee_no, CAST(year(d) AS INTEGER) AS year, apply_type, count(*) AS requests,
       count(*) FILTER (WHERE leave_type = 'Full Day') + 0.5 * count(*) FILTER (WHERE leave_type = 'Half Day') AS days
FROM (SELECT DISTINCT leave_id, employee_no, apply_type, leave_type, {LEAVE_DAY} AS d FROM {KNOWN_LEAVES})
WHERE d IS NOT NULL GROUP BY employee_no, year(d), apply_type
"""

LEAVES_ON_HOLIDAYS_SQL = f"""
SELECT DISTINCT leave_id, employee_no, {LEAVE_DAY} AS leave_day FROM {KNOWN_LEAVES}
WHERE {LEAVE_DAY} IN (SELECT holiday_date FROM holidays)
"""

LEAVE_ATTENDANCE_CONFLICTS_SQL = f"""
WITH l AS (SELECT DISTINCT leave_id, employee_no, {LEAVE_DAY} AS leave_day FROM {KNOWN_LEAVES}
           WHERE leave_type = 'Full Day' AND {LEAVE_DAY} IS NOT NULL)
SELECT leave_id, l.employee_no, leave_day, CAST(sum(CAST(hours AS DECIMAL(18,6))) AS DOUBLE) AS worked_hours
FROM l JOIN {KEPT_WORK} a ON a.employee_no = l.employee_no AND a.work_date = l.leave_day
GROUP BY leave_id, l.employee_no, leave_day
"""

WORK_ON_HOLIDAYS_SQL = f"""
SELECT employee_no, count(*) AS holiday_rows, CAST(sum(CAST(hours AS DECIMAL(18,6))) AS DOUBLE) AS holiday_hours,
       count(DISTINCT work_date) AS holiday_days
FROM {KEPT_WORK} WHERE work_date IN (SELECT holiday_date FROM holidays) GROUP BY employee_no
"""

HOLIDAY_CALENDAR_LOAD_SQL = "SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL"
