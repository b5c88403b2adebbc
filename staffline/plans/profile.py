"""The employee profile: one row per staff-master row with cleaned
demographics, attendance and punctuality figures, project codes, absences and
average pay; optionally the leave counts too.  This is the main output."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.plans import attendance as att
from staffline.plans import employees as emp
from staffline.plans import leave as lv
from staffline.plans import payroll as pay
from staffline.session import job_folder
from staffline.sources.csv_io import read_csv_text, read_table_csv, write_csv
from staffline.sources.tables import SCHEMAS, Tables

PROFILE_COLUMNS = ["employee_no", "title", "gender", "marital_status", "year_of_birth",
                   "date_joined", "date_resigned", "inactive_date", "status",
                   "average_work_time", "average_late_hours", "average_leave_early_hours",
                   "project_codes", "absent_count", "average_salary"]
LEAVE_COLUMNS = ["half_day_count", "full_day_count", "anual_count", "casual_count"]


def employee_profile(employees: DataFrame, attendance: DataFrame, salary: DataFrame,
                     leaves: DataFrame | None = None, married_threshold: float = 0.0) -> DataFrame:
    """Cleaned employees left-joined with the attendance and salary figures
    (and the leave summary when ``leaves`` is given).  Each has one row per
    employee number, so no join multiplies rows and every employee row stays;
    figures of numbers missing from the staff master find no row to join,
    which drops orphaned records without a separate staff-master join."""
    people = emp.clean_employees(employees, married_threshold)
    out = (people.join(att.attendance_figures(attendance), "employee_no", "left")
           .join(pay.salary_figures(salary), "employee_no", "left"))
    cols = list(PROFILE_COLUMNS)
    if leaves is not None:
        out = out.join(lv.leave_figures(leaves), "employee_no", "left")
        cols += LEAVE_COLUMNS
    return out.select(*cols)


def write_profile(profile: DataFrame, table_path: str, csv_path: str | None = None,
                  by_employee: bool = False) -> None:
    """Write the profile as a Parquet table and, if asked, a CSV copy with NA for
    nulls; ``by_employee`` sorts both by employee number."""
    (profile.orderBy("employee_no") if by_employee else profile).write.parquet(table_path)
    if csv_path is not None:
        table = profile.sparkSession.read.parquet(table_path)
        write_csv(table.orderBy("employee_no") if by_employee else table, csv_path, decimals=2)


def employee_profile_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Builds the profile, writes it as a table plus a CSV copy to the new folder
    ``output`` (by default in the shared work folder), and returns the table."""
    t = Tables(spark, base_dir)
    folder = output or job_folder(spark, "employee_profile")
    table, csv = f"{folder}/profile", f"{folder}/profile_csv"
    write_profile(employee_profile(t.employees, t.attendance, t.salary), table, csv)
    return spark.read.parquet(table)


def profile_with_leaves_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    folder = job_folder(spark, "profile_with_leaves")
    table = f"{folder}/profile"
    write_profile(employee_profile(t.employees, t.attendance, t.salary, t.leaves), table)
    return spark.read.parquet(table)


def profile_csv_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the profile as one headered CSV folder and returns it read back as text."""
    t = Tables(spark, base_dir)
    path = f"{job_folder(spark, 'profile_csv_export')}/profile_csv"
    write_csv(employee_profile(t.employees, t.attendance, t.salary), path, decimals=2)
    return read_csv_text(spark, path, PROFILE_COLUMNS)


def profile_from_csv(spark: SparkSession, exports: str, output: str, multi_line: bool = True) -> DataFrame:
    """The profile from CSV exports ``employees.csv``, ``attendance.csv`` and
    ``salary.csv`` in ``exports``, sorted by employee.

    Each run writes a new folder ``output/run=<time>`` with a ``table`` and a ``csv``
    copy and removes nothing; :func:`latest_profile` reads the newest complete run.
    Large files are searched for line breaks in fields first; ``multi_line=False`` says that there are none."""
    read = {name: read_table_csv(spark, f"{exports}/{name}.csv", SCHEMAS[name], multi_line)
            for name in ("employees", "attendance", "salary")}
    run = f"{output}/run={time.time_ns():020d}"
    write_profile(employee_profile(**read), f"{run}/table", f"{run}/csv", by_employee=True)
    return latest_profile(spark, output)


def latest_profile(spark: SparkSession, output: str) -> DataFrame:
    """The profile that the newest run wrote below ``output``, sorted by employee."""
    runs = spark.read.option("basePath", output).option("pathGlobFilter", "*.parquet").parquet(f"{output}/run=*/table")
    newest = runs.agg(F.max("run")).first()[0]
    return runs.where(F.col("run") == newest).select(*PROFILE_COLUMNS).orderBy("employee_no")


_FEATURE_LIST = ", ".join(emp.FEATURES)
_ON_B = " AND ".join(f"f.{x} IS NOT DISTINCT FROM b.{x}" for x in emp.FEATURES)
_ON_M = " AND ".join(f"f.{x} IS NOT DISTINCT FROM ms.{x}" for x in emp.FEATURES)
_CLEAN_SQL = f"""(SELECT f.employee_no, CASE WHEN gender = 'Male' THEN 'Mr'
            WHEN gender = 'Female' AND title = 'Single' THEN 'Miss'
            WHEN gender = 'Female' AND title = 'Married' THEN 'Ms' ELSE title END AS title,
       gender,
       CASE WHEN f.marital_code = 1 THEN 'Married' WHEN f.marital_code = 0 THEN 'Single'
            ELSE ms.marital_status END AS marital_status,
       COALESCE(CAST(f.birth_year AS BIGINT), b.imputed_birth_year) AS year_of_birth,
       date_joined, date_resigned, inactive_date, status
  FROM {emp.FEATURES_SQL} f
  LEFT JOIN (SELECT DISTINCT {_FEATURE_LIST}, imputed_birth_year
             FROM ({emp.BIRTH_YEAR_KNN_ANSWERS_SQL})) b ON {_ON_B}
  LEFT JOIN (SELECT DISTINCT {_FEATURE_LIST}, marital_status
             FROM ({emp.MARITAL_STATUS_KNN_ANSWERS_SQL})) ms ON {_ON_M})"""

EMPLOYEE_PROFILE_SQL = f"""
SELECT c.employee_no, title, gender, marital_status, year_of_birth, date_joined, date_resigned,
       inactive_date, status, a.average_work_time, a.average_late_hours, a.average_leave_early_hours,
       a.project_codes, a.absent_count, s.average_salary
FROM {_CLEAN_SQL} c
LEFT JOIN ({att.ATTENDANCE_SUMMARY_SQL}) a ON a.employee_no = c.employee_no
LEFT JOIN ({pay.SALARY_SUMMARY_SQL}) s ON s.employee_no = c.employee_no
"""

PROFILE_WITH_LEAVES_SQL = f"""
SELECT p.*, l.half_day_count, l.full_day_count, l.anual_count, l.casual_count
FROM ({EMPLOYEE_PROFILE_SQL}) p LEFT JOIN ({lv.LEAVE_SUMMARY_SQL}) l ON l.employee_no = p.employee_no
"""


def _text(col: str, kind: str) -> str:
    if kind == "double":
        value = f"CAST(CAST({col} AS DECIMAL(38,2)) AS VARCHAR)"
    elif kind == "list":
        value = f"array_to_string({col}, ';')"
    else:
        value = f"CAST({col} AS VARCHAR)"
    return f"COALESCE({value}, 'NA') AS {col}"


_KINDS = {"average_work_time": "double", "average_late_hours": "double",
          "average_leave_early_hours": "double", "project_codes": "list"}
PROFILE_CSV_EXPORT_SQL = ("SELECT " + ", ".join(_text(c, _KINDS.get(c, "text")) for c in PROFILE_COLUMNS)
                          + f" FROM ({EMPLOYEE_PROFILE_SQL})")
