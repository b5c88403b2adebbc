"""The employee-month panel: hours, absences, leave and pay side by side, quiet
months included, as a base table for trends and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.parsing import parse_hours, parse_iso_date
from staffline.functions.payroll import repair_net
from staffline.functions.rounding import exact_sum
from staffline.operators.keys import keep_known_employees
from staffline.operators.spread import spread
from staffline.plans import sql_helpers as q
from staffline.plans.attendance import MAX_HOURS
from staffline.session import job_folder
from staffline.sources.tables import Tables

_MONTH = ["employee_no", "month"]


def _attendance_days(attendance: DataFrame) -> DataFrame:
    """``employee_no, month, worked, absent``, a row per employee and day.

    Records are spread by employee and day once; copies are dropped and days
    added up where they then lie, so a badge that many share is no hot key."""
    # The texts are read once: Spark doesn't repeat a generator's input in what follows.
    read = F.inline(F.array(F.struct(parse_iso_date(F.col("date")).alias("day"), parse_hours(F.col("hourly_time")).alias("hours"))))
    hours = F.col("hours")
    dated = attendance.select("employee_no", "id", read).where(F.col("day").isNotNull())
    return (spread(dated, attendance.count(), "employee_no", "day").distinct().groupBy("employee_no", "day")
            .agg(exact_sum(F.when((hours > 0) & (hours <= MAX_HOURS), hours)).alias("worked"), F.bool_or(hours == 0).alias("zero"))
            .select("employee_no", F.trunc("day", "month").alias("month"), "worked",
                    F.when(F.col("zero") & F.col("worked").isNull(), 1).alias("absent")))


def _leave_days(leaves: DataFrame) -> DataFrame:
    days = F.when(F.col("leave_type") == "Full Day", 1.0).when(F.col("leave_type") == "Half Day", 0.5)
    return (leaves.select("employee_no", "leave_id", F.trunc(parse_iso_date(F.col("leave_date")), "month").alias("month"),
                          days.alias("leave")).distinct().drop("leave_id"))


def _payslips(salary: DataFrame) -> DataFrame:
    net = repair_net(F.col("net_salary"), F.col("total_earnings"))
    return (salary.select("employee_no", "payslip_id", parse_iso_date(F.concat("pay_month", F.lit("-01"))).alias("month"),
                          F.when(net != 0, net).cast("decimal(28,6)").alias("net")).distinct().drop("payslip_id"))


def employee_month_panel(employees: DataFrame, attendance: DataFrame, leaves: DataFrame, salary: DataFrame) -> DataFrame:
    """One row per known employee and month from their first record to their last.

    A record is a clock record, a leave or a payslip with a readable date; copies
    count once.  ``worked_hours``, ``absent_days`` (absent and not worked) and
    ``leave_days`` are 0 in a month without any, ``net_pay`` is null if not paid."""
    records = (_attendance_days(attendance).unionByName(_leave_days(leaves), allowMissingColumns=True)
               .unionByName(_payslips(salary), allowMissingColumns=True).groupBy(*_MONTH)
               .agg(*[F.sum(c).alias(c) for c in ("worked", "absent", "leave", "net")]).where(F.col("month").isNotNull()))
    # Each month with records also gives the quiet ones up to the next.
    following = F.lead("month").over(Window.partitionBy("employee_no").orderBy("month"))
    last = F.coalesce(F.add_months(following, -1), F.col("month"))
    spread = keep_known_employees(records, employees).withColumn("last", last).select(
        "*", F.explode(F.sequence("month", "last", F.expr("interval 1 month"))).alias("at"))

    def here(column: str, kind: str):
        return F.when(F.col("at") == F.col("month"), F.col(column)).cast(kind)

    return spread.select(
        "employee_no", F.date_format("at", "yyyy-MM").alias("month"),
        F.coalesce(here("worked", "double"), F.lit(0.0)).alias("worked_hours"),
        F.coalesce(here("absent", "long"), F.lit(0).cast("long")).alias("absent_days"),
        F.coalesce(here("leave", "double"), F.lit(0.0)).alias("leave_days"), here("net", "double").alias("net_pay"))


def write_month_panel(panel: DataFrame, path: str) -> DataFrame:
    """Writes ``panel`` to the new folder ``path``, split by year and sorted by
    employee in each file, so that readers of some years or people open few files;
    returns it as read back."""
    (panel.withColumn("year", F.substring("month", 1, 4)).repartitionByRange("year", "employee_no")
     .sortWithinPartitions("year", "employee_no", "month").write.partitionBy("year").parquet(path))
    return panel.sparkSession.read.schema(panel.schema).parquet(path).select(panel.columns)


def employee_month_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return write_month_panel(employee_month_panel(t.employees, t.attendance, t.leaves, t.salary),
                             job_folder(spark, "employee_month_panel"))


_PAY_MONTH = q.iso_date_sql("(pay_month || '-01')")
EMPLOYEE_MONTH_PANEL_SQL = f"""
WITH a AS (SELECT DISTINCT employee_no, id, {q.iso_date_sql('date')} AS d, {q.hours_sql()} AS h FROM attendance),
days AS (SELECT employee_no, d, sum(h) FILTER (h > 0 AND h <= 24) AS w, count(*) FILTER (h = 0) AS z
         FROM a WHERE d IS NOT NULL GROUP BY employee_no, d),
l AS (SELECT DISTINCT employee_no, leave_id, leave_type, {q.iso_date_sql('leave_date')} AS d FROM leaves),
p AS (SELECT DISTINCT employee_no, payslip_id, {_PAY_MONTH} AS d,
             CASE WHEN net_salary = 0 THEN total_earnings ELSE net_salary END AS net FROM salary),
span AS (SELECT employee_no, date_trunc('month', min(d)) AS first, date_trunc('month', max(d)) AS last
         FROM (SELECT employee_no, d FROM days UNION ALL SELECT employee_no, d FROM l UNION ALL SELECT employee_no, d FROM p)
         WHERE d IS NOT NULL AND employee_no IN (SELECT employee_no FROM employees) GROUP BY employee_no),
m AS (SELECT employee_no, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS m FROM span),
dm AS (SELECT employee_no, CAST(date_trunc('month', d) AS DATE) AS m, sum(w) AS w, count(*) FILTER (z > 0 AND w IS NULL) AS z
       FROM days GROUP BY ALL),
lm AS (SELECT employee_no, CAST(date_trunc('month', d) AS DATE) AS m,
              sum(CASE leave_type WHEN 'Full Day' THEN 1.0 WHEN 'Half Day' THEN 0.5 ELSE 0 END) AS n FROM l GROUP BY ALL),
pm AS (SELECT employee_no, d AS m, sum(net) AS net FROM p WHERE net <> 0 GROUP BY ALL)
SELECT employee_no, strftime(m, '%Y-%m') AS month, CAST(COALESCE(w, 0) AS DOUBLE) AS worked_hours, COALESCE(z, 0) AS absent_days,
       CAST(COALESCE(n, 0) AS DOUBLE) AS leave_days, CAST(net AS DOUBLE) AS net_pay
FROM m LEFT JOIN dm USING (employee_no, m) LEFT JOIN lm USING (employee_no, m) LEFT JOIN pm USING (employee_no, m)
"""
