"""Ingesting the raw feeds: declared schemas, typed fields and a quarantine.

Every row is kept and labelled: valid rows (no ``reject_reason``) go to a
typed table, rejected rows with their reason go to a quarantine folder, so
nothing is lost silently and the rejects can be inspected and replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.leave import applied_day, leave_day
from staffline.functions.parsing import parse_hours, parse_iso_date
from staffline.plans import sql_helpers as q
from staffline.session import job_folder
from staffline.sources.csv_io import found_types, read_csv_fields, with_types
from staffline.sources.tables import Tables


def _with_known_flag(fact: DataFrame, employees: DataFrame) -> DataFrame:
    keys = employees.select("employee_no").distinct().withColumn("_known", F.lit(True))
    return fact.join(keys, "employee_no", "left")


def attendance_ingest(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    rows = _with_known_flag(attendance, employees).withColumns({
        "work_date": parse_iso_date(F.col("date")),
        "hours": parse_hours(F.col("hourly_time"))})
    h = F.col("hours")
    reason = (F.when(F.col("_known").isNull(), "unknown_employee")
              .when(h.isNull(), "bad_hours")
              .when((h < 0) | (h > 24), "hours_out_of_range"))
    return rows.select("id", "employee_no", "work_date", "project_code", "hours",
                       reason.alias("reject_reason"))


def salary_ingest(salary: DataFrame, employees: DataFrame) -> DataFrame:
    missing = (F.col("total_earnings").isNull() | F.col("total_deduction").isNull()
               | F.col("net_salary").isNull())
    reason = (F.when(F.col("_known").isNull(), "unknown_employee")
              .when(missing, "missing_amount"))
    return _with_known_flag(salary, employees).select(
        "payslip_id", "employee_no", "total_earnings", "total_deduction", "net_salary",
        reason.alias("reject_reason"))


def leaves_ingest(leaves: DataFrame, employees: DataFrame) -> DataFrame:
    rows = _with_known_flag(leaves, employees).withColumns({
        "leave_day": leave_day(F.col("leave_date")),
        "applied_day": applied_day(F.col("applied_date"))})
    reason = (F.when(F.col("_known").isNull(), "unknown_employee")
              .when(F.col("leave_day").isNull() | F.col("applied_day").isNull(), "bad_date"))
    return rows.select("leave_id", "employee_no", "leave_day", "applied_day", "leave_type",
                       "apply_type", "remarks", reason.alias("reject_reason"))


def write_split(labelled: DataFrame, path: str) -> None:
    """Rows under ``path``, typed, in one pass: valid ones in the folder
    ``accepted=true``, rejected ones with their reason in ``accepted=false``."""
    labelled.withColumn("accepted", F.col("reject_reason").isNull()).write.partitionBy("accepted").parquet(path)


def load_exports(spark: SparkSession, exports: dict[str, str], output: str, multi_line: bool = True) -> DataFrame:
    """Stores CSV exports whose columns nobody declared as typed tables.

    ``exports`` names the CSV file or folder of each table, which becomes
    ``<output>/<table>.parquet``.  Returns the types found: ``table_name, column_name,
    data_type, null_count`` (see ``column_types``)."""
    report = []
    for table, path in exports.items():
        raw = read_csv_fields(spark, path, multi_line)
        found = found_types(raw)
        with_types(raw, found).write.parquet(f"{output}/{table}.parquet")
        report += [(table, *r) for r in found]
    return spark.createDataFrame(report, "table_name string, column_name string, data_type string, null_count long")


def _ingest_job(spark: SparkSession, name: str, labelled: DataFrame, output: str | None = None) -> DataFrame:
    path = output or job_folder(spark, name)
    write_split(labelled, path)
    return spark.read.schema(labelled.schema).parquet(path).select(*labelled.columns)


def attendance_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return _ingest_job(spark, "attendance_ingest", attendance_ingest(t.attendance, t.employees))


def salary_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return _ingest_job(spark, "salary_ingest", salary_ingest(t.salary, t.employees))


def leaves_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return _ingest_job(spark, "leaves_ingest", leaves_ingest(t.leaves, t.employees))


_UNKNOWN = "employee_no NOT IN (SELECT employee_no FROM employees)"

ATTENDANCE_INGEST_SQL = f"""
SELECT id, employee_no, work_date, project_code, hours,
       CASE WHEN {_UNKNOWN} THEN 'unknown_employee' WHEN hours IS NULL THEN 'bad_hours'
            WHEN hours < 0 OR hours > 24 THEN 'hours_out_of_range' END AS reject_reason
FROM (SELECT *, {q.iso_date_sql('date')} AS work_date, {q.hours_sql()} AS hours FROM attendance)
"""

SALARY_INGEST_SQL = f"""
SELECT payslip_id, employee_no, total_earnings, total_deduction, net_salary,
       CASE WHEN {_UNKNOWN} THEN 'unknown_employee'
            WHEN total_earnings IS NULL OR total_deduction IS NULL OR net_salary IS NULL
            THEN 'missing_amount' END AS reject_reason
FROM salary
"""

LEAVES_INGEST_SQL = f"""
SELECT leave_id, employee_no, leave_day, applied_day, leave_type, apply_type, remarks,
       CASE WHEN {_UNKNOWN} THEN 'unknown_employee'
            WHEN leave_day IS NULL OR applied_day IS NULL THEN 'bad_date' END AS reject_reason
FROM (SELECT *, {q.iso_date_sql('leave_date')} AS leave_day,
             {q.iso_date_sql(q.first_token_sql('applied_date'))} AS applied_day FROM leaves)
"""
