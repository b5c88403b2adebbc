"""Data-quality reports on the attendance feed: hour fences and outliers, a
breakdown of the hours field by cleaning rule, orphaned keys, repeated and
back-filled records, and double clocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.parsing import parse_hours, parse_iso_date
from staffline.operators.keys import keep_known_employees, keys_without_rows, orphan_key_counts
from staffline.operators.outliers import iqr_fences, outside_fences
from staffline.operators.running import max_before
from staffline.operators.spread import spread
from staffline.plans import sql_helpers as q
from staffline.sources.tables import Tables

FENCE_K = 3.0


def known_hours(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Readable hours of known employees' rows, negatives and values above 24 included."""
    rows = attendance.select("id", "employee_no", parse_hours(F.col("hourly_time")).alias("hours"))
    return keep_known_employees(rows.where(F.col("hours").isNotNull()), employees)


def hours_iqr_fences(attendance: DataFrame, employees: DataFrame, k: float = FENCE_K) -> DataFrame:
    return iqr_fences(known_hours(attendance, employees), "hours", k)


def hours_outlier_rows(attendance: DataFrame, employees: DataFrame, k: float = FENCE_K) -> DataFrame:
    """Rows strictly outside the fences.  The fence test runs first, so only
    the (few) outlying rows meet the staff master."""
    fences = hours_iqr_fences(attendance, employees, k)
    rows = attendance.select("id", "employee_no", parse_hours(F.col("hourly_time")).alias("hours"))
    return keep_known_employees(outside_fences(rows, "hours", fences), employees).select(
        "id", "employee_no", "hours")


def hours_outlier_count(attendance: DataFrame, employees: DataFrame, k: float = FENCE_K) -> DataFrame:
    return hours_outlier_rows(attendance, employees, k).agg(
        F.count(F.lit(1)).alias("outlier_count"))


def hourly_time_quality(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Rows per cleaning rule of the hours field, first rule that applies:
    orphan, not_numeric, negative, absent, over_24, exactly_24, worked.

    Rows are counted per (employee, rule) first; only those counts meet the
    staff master, which decides the orphan rule."""
    h = parse_hours(F.col("hourly_time"))
    rule = (F.when(h.isNull(), "not_numeric").when(h < 0, "negative").when(h == 0, "absent")
            .when(h > 24, "over_24").when(h == 24, "exactly_24").otherwise("worked"))
    per_key = attendance.groupBy("employee_no", rule.alias("rule")).agg(F.count(F.lit(1)).alias("n"))
    keys = employees.select("employee_no").distinct().withColumn("known", F.lit(True))
    flagged = per_key.join(keys, "employee_no", "left")
    category = F.when(F.col("known").isNull(), "orphan").otherwise(F.col("rule"))
    return flagged.groupBy(category.alias("category")).agg(F.sum("n").alias("row_count"))


def orphan_employee_keys(attendance: DataFrame, salary: DataFrame, leaves: DataFrame,
                         employees: DataFrame) -> DataFrame:
    return (orphan_key_counts(attendance, employees, "attendance")
            .unionByName(orphan_key_counts(salary, employees, "salary"))
            .unionByName(orphan_key_counts(leaves, employees, "leaves")))


def duplicate_attendance_rows(attendance: DataFrame) -> DataFrame:
    return (attendance.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def double_punch_days(attendance: DataFrame) -> DataFrame:
    """Days of an employee with several distinct records.

    Hardly any two rows share a day, so they are dealt by day before they are grouped."""
    rows = attendance.select("employee_no", F.col("date").alias("work_date"), "id")
    return (spread(rows, attendance.count(), "employee_no", "work_date").groupBy("employee_no", "work_date")
            .agg(F.count_distinct("id").alias("records"))
            .where(F.col("records") >= 2))


def employees_without_attendance(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    return keys_without_rows(employees, attendance)


def late_arriving_attendance(attendance: DataFrame, lag_days: int = 3,
                             block_width: int = 1 << 16) -> DataFrame:
    """Records whose work date lies more than ``lag_days`` before the latest
    work date of any record with a smaller id (the load-order high-water mark).

    Copies of an id are identical, so ids are made unique first; the running
    maximum in id order comes from ``max_before``, which never sorts the
    whole table in one task."""
    rows = (attendance.select("id", "employee_no", parse_iso_date(F.col("date")).alias("work_date"))
            .where(F.col("work_date").isNotNull())
            .dropDuplicates(["id"]))
    high = max_before(rows, "id", "work_date", "high_water", block_width, attendance.count())
    lag = F.datediff("high_water", "work_date")
    return (high.where(lag > lag_days)
            .select("id", "employee_no", "work_date", lag.cast("int").alias("lag_days")))


def _t(spark, base_dir):
    return Tables(spark, base_dir)


def hours_iqr_fences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return hours_iqr_fences(t.attendance, t.employees)


def hours_outlier_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return hours_outlier_rows(t.attendance, t.employees)


def hours_outlier_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return hours_outlier_count(t.attendance, t.employees)


def hourly_time_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return hourly_time_quality(t.attendance, t.employees)


def orphan_employee_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return orphan_employee_keys(t.attendance, t.salary, t.leaves, t.employees)


def duplicate_attendance_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_attendance_rows(_t(spark, base_dir).attendance)


def double_punch_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return double_punch_days(_t(spark, base_dir).attendance)


def employees_without_attendance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return employees_without_attendance(t.employees, t.attendance)


def late_arriving_attendance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arriving_attendance(_t(spark, base_dir).attendance)


HOURS = q.hours_sql()
KNOWN_HOURS = (f"(SELECT id, employee_no, {HOURS} AS hours FROM attendance WHERE employee_no IN "
               f"(SELECT employee_no FROM employees))")

HOURS_IQR_FENCES_SQL = f"""
WITH v AS (SELECT hours FROM {KNOWN_HOURS} WHERE hours IS NOT NULL),
p AS (SELECT quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.75) AS q3 FROM v)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence FROM p
"""

HOURS_OUTLIER_ROWS_SQL = f"""
WITH f AS ({HOURS_IQR_FENCES_SQL})
SELECT id, employee_no, hours FROM {KNOWN_HOURS}, f
WHERE hours < f.lower_fence OR hours > f.upper_fence
"""

HOURS_OUTLIER_COUNT_SQL = f"SELECT count(*) AS outlier_count FROM ({HOURS_OUTLIER_ROWS_SQL})"

HOURLY_TIME_QUALITY_SQL = f"""
SELECT category, count(*) AS row_count FROM (
  SELECT CASE WHEN employee_no NOT IN (SELECT employee_no FROM employees) THEN 'orphan'
              WHEN h IS NULL THEN 'not_numeric' WHEN h < 0 THEN 'negative' WHEN h = 0 THEN 'absent'
              WHEN h > 24 THEN 'over_24' WHEN h = 24 THEN 'exactly_24' ELSE 'worked' END AS category
  FROM (SELECT employee_no, {HOURS} AS h FROM attendance)) GROUP BY category
"""

ORPHAN_EMPLOYEE_KEYS_SQL = """
SELECT 'attendance' AS source, employee_no, count(*) AS row_count FROM attendance
WHERE employee_no NOT IN (SELECT employee_no FROM employees) GROUP BY employee_no
UNION ALL
SELECT 'salary', employee_no, count(*) FROM salary
WHERE employee_no NOT IN (SELECT employee_no FROM employees) GROUP BY employee_no
UNION ALL
SELECT 'leaves', employee_no, count(*) FROM leaves
WHERE employee_no NOT IN (SELECT employee_no FROM employees) GROUP BY employee_no
"""

DUPLICATE_ATTENDANCE_ROWS_SQL = """
SELECT id, count(*) AS copies FROM attendance GROUP BY id HAVING count(*) >= 2
"""

DOUBLE_PUNCH_DAYS_SQL = """
SELECT employee_no, date AS work_date, count(DISTINCT id) AS records FROM attendance
GROUP BY employee_no, date HAVING count(DISTINCT id) >= 2
"""

EMPLOYEES_WITHOUT_ATTENDANCE_SQL = """
SELECT DISTINCT employee_no FROM employees
WHERE employee_no NOT IN (SELECT employee_no FROM attendance)
"""

LATE_ARRIVING_ATTENDANCE_SQL = f"""
WITH d AS (SELECT DISTINCT id, employee_no, {q.iso_date_sql('date')} AS work_date FROM attendance),
v AS (SELECT * FROM d WHERE work_date IS NOT NULL),
h AS (SELECT *, max(work_date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM v)
SELECT id, employee_no, work_date, CAST(date_diff('day', work_date, hw) AS INTEGER) AS lag_days
FROM h WHERE date_diff('day', work_date, hw) > 3
"""
