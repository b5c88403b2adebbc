"""Attendance reports: monthly project hours and absence rates, overtime,
night-shift share, absence streaks and the punctuality ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.parsing import clock_seconds, parse_iso_date, year_month
from staffline.functions.rounding import exact_sum
from staffline.plans import sql_helpers as q
from staffline.operators.keys import keep_known_employees
from staffline.plans.attendance import attendance_summary, with_hours
from staffline.sources.tables import Tables

TOP_LATE = 20


def dated_valid_rows(attendance: DataFrame) -> DataFrame:
    """Rows with readable hours in 0 to 24 and a parsed ``work_date``, before
    the staff-master check.  The reports below group by employee first and
    check the staff master on the groups, which is the same result with a join
    of one row per employee group instead of one per record."""
    return (with_hours(attendance).where(F.col("hours").between(0, 24))
            .withColumn("work_date", parse_iso_date(F.col("date"))))


def monthly_project_hours(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    worked = dated_valid_rows(attendance).where(
        (F.col("hours") != 0) & F.col("work_date").isNotNull())
    per_person = worked.groupBy(year_month(F.col("work_date")).alias("month"), "project_code",
                                "employee_no").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum(F.col("hours")).alias("hours"))
    known = keep_known_employees(per_person, employees)
    return known.groupBy("month", "project_code").agg(
        F.sum("rows").alias("worked_rows"),
        F.sum("hours").cast("double").alias("total_hours"),
        F.count(F.lit(1)).alias("employees"))


def monthly_absence_rate(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    rows = dated_valid_rows(attendance).where(F.col("work_date").isNotNull())
    per_person = rows.groupBy("employee_no", year_month(F.col("work_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("hours") == 0).alias("absent"))
    return (keep_known_employees(per_person, employees).groupBy("month")
            .agg(F.sum("n").alias("kept_rows"), F.sum("absent").alias("absent_rows"))
            .withColumn("absence_rate", F.col("absent_rows") / F.col("kept_rows")))


def shift_hours(start: str = "shift_start", end: str = "shift_end"):
    """Scheduled shift length in hours; a shift ending before it starts crosses
    midnight, so the difference is taken modulo a day."""
    return F.pmod(clock_seconds(F.col(end)) - clock_seconds(F.col(start)), F.lit(86400)) / F.lit(3600.0)


def monthly_overtime(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Hours beyond the scheduled shift length per employee and month, over
    worked rows with readable shift times.  Each row's overtime is computed
    once; rows without a shift length have none and drop out of sum and count,
    so no filter makes Spark read the clock texts a second time."""
    over = F.col("hours") - F.col("shift")
    rows = (dated_valid_rows(attendance)
            .where((F.col("hours") != 0) & F.col("work_date").isNotNull())
            .withColumn("shift", shift_hours())
            .select("employee_no", year_month(F.col("work_date")).alias("month"),
                    F.when(over > 0, over).when(over <= 0, 0.0).alias("overtime")))
    agg = (rows.groupBy("employee_no", "month")
           .agg(exact_sum(F.col("overtime")).cast("double").alias("overtime_hours"),
                F.count("overtime").alias("worked_rows"))
           .where(F.col("worked_rows") > 0))
    return keep_known_employees(agg, employees)


def night_shift_share(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    night = F.coalesce(clock_seconds(F.col("shift_end")) < clock_seconds(F.col("shift_start")),
                       F.lit(False))
    valid = with_hours(attendance).where(F.col("hours").between(0, 24))
    agg = (valid.groupBy("employee_no")
           .agg(F.count(F.lit(1)).alias("kept_rows"), F.count_if(night).alias("night_rows"))
           .withColumn("night_share", F.col("night_rows") / F.col("kept_rows")))
    return keep_known_employees(agg, employees)


def absence_streaks(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Longest run of consecutive absent calendar days per employee.

    Absent days are first reduced to distinct (employee, day) pairs, so the
    window per employee holds at most one row per calendar day however many
    records a badge carries.  Consecutive days share ``day - rank``."""
    days = keep_known_employees(
        dated_valid_rows(attendance).where((F.col("hours") == 0) & F.col("work_date").isNotNull())
        .select("employee_no", "work_date").distinct(), employees)
    w = Window.partitionBy("employee_no").orderBy("work_date")
    runs = (days.withColumn("_grp", F.date_sub("work_date", F.row_number().over(w)))
            .groupBy("employee_no", "_grp")
            .agg(F.count(F.lit(1)).alias("len"), F.min("work_date").alias("start")))
    best = Window.partitionBy("employee_no").orderBy(F.col("len").desc(), F.col("start"))
    return (runs.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .select("employee_no", F.col("len").cast("int").alias("longest_streak"),
                    F.col("start").alias("streak_start")))


def punctuality_top_late(attendance: DataFrame, employees: DataFrame, n: int = TOP_LATE) -> DataFrame:
    """The ``n`` employees with the latest average arrival; a top-k, not a sort
    of every employee."""
    late = (attendance_summary(attendance, employees)
            .where(F.col("average_late_hours").isNotNull())
            .orderBy(F.col("average_late_hours").desc(), F.col("employee_no")).limit(n))
    w = Window.orderBy(F.col("average_late_hours").desc(), F.col("employee_no"))
    return late.select(F.row_number().over(w).cast("int").alias("rank"), "employee_no",
                       "average_late_hours")


def _t(spark, base_dir):
    return Tables(spark, base_dir)


def monthly_project_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return monthly_project_hours(t.attendance, t.employees)


def monthly_absence_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return monthly_absence_rate(t.attendance, t.employees)


def monthly_overtime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return monthly_overtime(t.attendance, t.employees)


def night_shift_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return night_shift_share(t.attendance, t.employees)


def absence_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return absence_streaks(t.attendance, t.employees)


def punctuality_top_late_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return punctuality_top_late(t.attendance, t.employees)


DATED = f"(SELECT *, {q.iso_date_sql('date')} AS work_date FROM {q.kept_attendance_sql()})"
SHIFT = (f"(({q.clock_sql('shift_end')} - {q.clock_sql('shift_start')}) / 3600.0)")
SHIFT_LEN = f"(CASE WHEN {SHIFT} < 0 THEN {SHIFT} + 24 ELSE {SHIFT} END)"

MONTHLY_PROJECT_HOURS_SQL = f"""
SELECT strftime(work_date, '%Y-%m') AS month, project_code, count(*) AS worked_rows,
       CAST(sum(CAST(hours AS DECIMAL(18,6))) AS DOUBLE) AS total_hours,
       count(DISTINCT employee_no) AS employees
FROM {DATED} WHERE hours <> 0 AND work_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_ABSENCE_RATE_SQL = f"""
SELECT strftime(work_date, '%Y-%m') AS month, count(*) AS kept_rows,
       count(*) FILTER (WHERE hours = 0) AS absent_rows,
       count(*) FILTER (WHERE hours = 0) / count(*) AS absence_rate
FROM {DATED} WHERE work_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_OVERTIME_SQL = f"""
SELECT employee_no, strftime(work_date, '%Y-%m') AS month,
       CAST(sum(CAST(greatest(hours - {SHIFT_LEN}, 0.0) AS DECIMAL(18,6))) AS DOUBLE) AS overtime_hours,
       count(*) AS worked_rows
FROM {DATED} WHERE hours <> 0 AND work_date IS NOT NULL AND {SHIFT_LEN} IS NOT NULL GROUP BY ALL
"""

NIGHT_SHIFT_SHARE_SQL = f"""
SELECT employee_no, count(*) AS kept_rows,
       count(*) FILTER (WHERE {q.clock_sql('shift_end')} < {q.clock_sql('shift_start')}) AS night_rows,
       count(*) FILTER (WHERE {q.clock_sql('shift_end')} < {q.clock_sql('shift_start')}) / count(*) AS night_share
FROM {DATED} GROUP BY employee_no
"""

ABSENCE_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT employee_no, work_date FROM {DATED} WHERE hours = 0 AND work_date IS NOT NULL),
g AS (SELECT employee_no, work_date,
             work_date - CAST(row_number() OVER (PARTITION BY employee_no ORDER BY work_date) AS INTEGER) AS grp FROM d),
r AS (SELECT employee_no, count(*) AS len, min(work_date) AS start FROM g GROUP BY employee_no, grp)
SELECT employee_no, CAST(len AS INTEGER) AS longest_streak, start AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_no ORDER BY len DESC, start) AS rn FROM r) WHERE rn = 1
"""

PUNCTUALITY_TOP_LATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY average_late_hours DESC, employee_no) AS INTEGER) AS rank,
       employee_no, average_late_hours
FROM ({summary}) WHERE average_late_hours IS NOT NULL
ORDER BY average_late_hours DESC, employee_no LIMIT 20
"""


def _punctuality_sql() -> str:
    from staffline.plans.attendance import ATTENDANCE_SUMMARY_SQL
    return PUNCTUALITY_TOP_LATE_SQL.format(summary=ATTENDANCE_SUMMARY_SQL)


PUNCTUALITY_TOP_LATE_SQL = _punctuality_sql()


def attendance_by_shift(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Per shift pattern (start and end as keyed): kept rows, absent rows,
    worked rows, and exact mean hours, late-arrival and early-leave hours over
    worked rows, rounded half to even to two decimals; for comparing
    punctuality across shifts.

    Rows are summed per employee and shift first; the staff-master check runs
    on those sums."""
    from staffline.functions.rounding import rounded_mean
    from staffline.plans.attendance import with_punctuality
    valid = with_hours(attendance).where(F.col("hours").between(0, 24))
    worked = F.col("hours") != 0
    rows = with_punctuality(valid)
    per_person = rows.groupBy("employee_no", "shift_start", "shift_end").agg(
        F.count(F.lit(1)).alias("kept"), F.count_if(F.col("hours") == 0).alias("absent"),
        F.count_if(worked).alias("worked"),
        exact_sum(F.when(worked, F.col("hours"))).alias("h"), F.count(F.when(worked, F.col("hours"))).alias("hn"),
        exact_sum(F.when(worked, F.col("late_hours"))).alias("l"),
        F.count(F.when(worked, F.col("late_hours"))).alias("ln"),
        exact_sum(F.when(worked, F.col("leave_early_hours"))).alias("e"),
        F.count(F.when(worked, F.col("leave_early_hours"))).alias("en"))
    shifts = keep_known_employees(per_person, employees).groupBy("shift_start", "shift_end").agg(
        *[F.sum(c).alias(c) for c in ["kept", "absent", "worked", "h", "hn", "l", "ln", "e", "en"]])
    return shifts.select(
        "shift_start", "shift_end", F.col("kept").alias("kept_rows"), F.col("absent").alias("absent_rows"),
        F.col("worked").alias("worked_rows"),
        rounded_mean(F.col("h"), F.col("hn"), 2).alias("mean_hours"),
        rounded_mean(F.col("l"), F.col("ln"), 2).alias("mean_late_hours"),
        rounded_mean(F.col("e"), F.col("en"), 2).alias("mean_leave_early_hours"))


def attendance_by_shift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return attendance_by_shift(t.attendance, t.employees)


def _by_shift_sql() -> str:
    late = q.hours_between_sql("in_time", "shift_start")
    early = q.hours_between_sql("shift_end", "out_time")
    return f"""
WITH r AS (SELECT shift_start, shift_end, hours,
                  CASE WHEN hours <> 0 THEN {late} END AS late,
                  CASE WHEN hours <> 0 THEN {early} END AS early
           FROM {q.kept_attendance_sql()}),
g AS (SELECT shift_start, shift_end, count(*) AS kept_rows,
             count(*) FILTER (WHERE hours = 0) AS absent_rows,
             count(*) FILTER (WHERE hours <> 0) AS worked_rows,
             sum({q.units_sql('hours')}) FILTER (WHERE hours <> 0) AS h_t,
             count(hours) FILTER (WHERE hours <> 0) AS h_n,
             sum({q.units_sql('late')}) AS l_t, count(late) AS l_n,
             sum({q.units_sql('early')}) AS e_t, count(early) AS e_n
      FROM r GROUP BY shift_start, shift_end)
SELECT shift_start, shift_end, kept_rows, absent_rows, worked_rows,
       {q.round_mean_sql('h_t', 'h_n', 2)} AS mean_hours,
       {q.round_mean_sql('l_t', 'l_n', 2)} AS mean_late_hours,
       {q.round_mean_sql('e_t', 'e_n', 2)} AS mean_leave_early_hours
FROM g
"""


ATTENDANCE_BY_SHIFT_SQL = _by_shift_sql()
