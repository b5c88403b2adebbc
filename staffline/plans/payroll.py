"""Payroll: reconciliation audits, cleaned payslips and average pay.

A payslip reconciles when net pay equals gross minus deductions.  One that
misses by 1000 or more, with both net and gross recorded, is an anomaly and is
left out of average pay.  A zero net means it was not recorded and is replaced
by the gross pay; payslips whose net is still zero or missing are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.payroll import is_anomaly, is_mismatch, payslip_gap, repair_net
from staffline.functions.rounding import exact_sum, truncated_mean
from staffline.operators.keys import keep_known_employees, keys_without_rows
from staffline.operators.percentiles import exact_group_percentiles
from staffline.plans import sql_helpers as q
from staffline.sources.tables import Tables
from staffline.session import job_folder



def _ngd():
    """The net, gross and deduction columns."""
    return F.col("net_salary"), F.col("total_earnings"), F.col("total_deduction")

AMOUNT_COLUMNS = ["basic_salary", "fixed_allowance", "overtime_pay", "total_earnings",
                  "epf_employee", "income_tax", "loan_recovery", "total_deduction", "net_salary"]


def payslip_mismatches(salary: DataFrame) -> DataFrame:
    """Payslips whose net differs from gross minus deductions, largest gap first."""
    return (salary.where(is_mismatch(*_ngd()))
            .select("payslip_id", "employee_no", "net_salary", "total_earnings", "total_deduction",
                    payslip_gap(*_ngd()).alias("difference"))
            .orderBy(F.col("difference").desc()))


def payslip_anomalies(salary: DataFrame) -> DataFrame:
    return (salary.where(is_anomaly(*_ngd()))
            .select("payslip_id", "employee_no", payslip_gap(*_ngd()).alias("difference")))


def repaired_payslips(salary: DataFrame) -> DataFrame:
    """Payslips that feed average pay, before the staff-master check: anomalies
    (judged on the original amounts) removed, zero nets repaired, zero pay dropped."""
    net = repair_net(*_ngd()[:2])
    return (salary.where(~is_anomaly(*_ngd()))
            .withColumn("net_salary", net)
            .where(F.col("net_salary").isNotNull() & (F.col("net_salary") != 0)))


def clean_payslips(salary: DataFrame, employees: DataFrame) -> DataFrame:
    return keep_known_employees(repaired_payslips(salary), employees).select(
        "payslip_id", "employee_no", "pay_month", "net_salary")


def salary_figures(salary: DataFrame) -> DataFrame:
    """Average pay for every employee number in ``salary``, known to the staff
    master or not (see ``salary_summary``)."""
    agg = repaired_payslips(salary).groupBy("employee_no").agg(
        exact_sum(F.col("net_salary")).alias("net_total"), F.count("net_salary").alias("n"))
    return agg.select("employee_no",
                      truncated_mean(F.col("net_total"), F.col("n")).alias("average_salary"))


def salary_summary(salary: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee with a remaining payslip: the exact mean net pay truncated
    toward zero.  Payslips are summed per employee first; the staff-master
    check then runs on one row per employee."""
    return keep_known_employees(salary_figures(salary), employees)


def employees_without_payslip(employees: DataFrame, salary: DataFrame) -> DataFrame:
    return keys_without_rows(employees, salary)


def distinct_payslips(salary: DataFrame) -> DataFrame:
    """One row per payslip id (rows sharing an id are copies)."""
    return salary.dropDuplicates(["payslip_id"])


def multi_payslip_months(salary: DataFrame) -> DataFrame:
    """Employee-months paid by two or more distinct payslips, with their total net."""
    per_slip = (salary.groupBy("employee_no", "pay_month", "payslip_id")
                .agg(F.first("net_salary", ignorenulls=True).alias("net")))
    return (per_slip.groupBy("employee_no", "pay_month")
            .agg(F.count(F.lit(1)).alias("payslips"),
                 exact_sum(F.col("net")).cast("double").alias("total_net"))
            .where(F.col("payslips") >= 2))


def payroll_monthly_totals(salary: DataFrame, employees: DataFrame) -> DataFrame:
    slips = keep_known_employees(distinct_payslips(salary), employees)
    return slips.groupBy("pay_month").agg(
        F.count(F.lit(1)).alias("payslips"),
        exact_sum(F.col("total_earnings")).cast("double").alias("gross_total"),
        exact_sum(F.col("total_deduction")).cast("double").alias("deduction_total"),
        exact_sum(F.col("net_salary")).cast("double").alias("net_total"))


def salary_month_over_month(salary: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee and month: net pay and the change from the previous paid
    month.  The window is partitioned by employee and holds one row per month."""
    slips = distinct_payslips(clean_payslips(salary, employees))
    monthly = slips.groupBy("employee_no", "pay_month").agg(
        exact_sum(F.col("net_salary")).cast("double").alias("monthly_net"))
    w = Window.partitionBy("employee_no").orderBy("pay_month")
    prev = F.lag("monthly_net").over(w)
    return monthly.select("employee_no", "pay_month", "monthly_net", prev.alias("prev_net"),
                          (F.col("monthly_net") - prev).alias("change"))


def monthly_mismatch_rate(salary: DataFrame) -> DataFrame:
    return (salary.groupBy("pay_month")
            .agg(F.count(F.lit(1)).alias("payslips"),
                 F.count_if(is_mismatch(*_ngd())).alias("mismatches"),
                 F.count_if(is_anomaly(*_ngd())).alias("anomalies"))
            .withColumn("mismatch_rate", F.col("mismatches") / F.col("payslips")))


def _salaried_employees(salary: DataFrame, employees: DataFrame, cols: list[str]) -> DataFrame:
    people = employees.select("employee_no", *cols).distinct()
    return people.join(salary_summary(salary, employees), "employee_no")


def salary_by_designation(salary: DataFrame, employees: DataFrame) -> DataFrame:
    """Per designation: employees with an average salary and its exact median
    and 90th percentile.  Designations are skewed, so the percentiles come from
    a distributed two-pass selection rather than one sorted group per task."""
    pairs = _salaried_employees(salary, employees, ["designation_id"]).withColumn(
        "average_salary", F.col("average_salary").cast("double"))
    pct = exact_group_percentiles(pairs, ["designation_id"], "average_salary", [0.5, 0.9])
    return pct.select("designation_id", F.col("n").alias("employees"),
                      F.col("p_0").alias("p50"), F.col("p_1").alias("p90"))


def pay_by_designation_gender(salary: DataFrame, employees: DataFrame) -> DataFrame:
    people = _salaried_employees(salary, employees, ["designation_id", "gender"])
    return people.groupBy("designation_id", "gender").agg(
        F.count(F.lit(1)).alias("employees"),
        (F.sum(F.col("average_salary").cast("decimal(38,0)")).cast("double")
         / F.count(F.lit(1))).alias("mean_salary"))


def salary_long_format(salary: DataFrame, pay_components: DataFrame) -> DataFrame:
    """One row per payslip and glossary component carried by a salary column.

    Payslips are unpivoted over their amount columns and matched to the
    glossary by column name.  The glossary is broadcast after a row-count
    check; a larger one is shuffle-joined."""
    long = salary.unpivot(["payslip_id", "employee_no", "pay_month"], AMOUNT_COLUMNS,
                          "column_name", "amount")
    glossary = pay_components.where(F.col("column_name").isin(AMOUNT_COLUMNS)).select(
        "category", "component_name", "column_name")
    return long.join(glossary, "column_name").select(
        "payslip_id", "employee_no", "pay_month", "category", "component_name",
        F.col("amount").cast("double").alias("amount"))


def write_clean_payslips(salary: DataFrame, employees: DataFrame, path: str) -> None:
    """Write the cleaned payslips as a Parquet table partitioned by pay month."""
    clean_payslips(salary, employees).write.partitionBy("pay_month").parquet(path)


def _t(spark, base_dir):
    return Tables(spark, base_dir)


def payslip_mismatches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payslip_mismatches(_t(spark, base_dir).salary)


def payslip_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payslip_anomalies(_t(spark, base_dir).salary)


def clean_payslips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the cleaned payslips as a table and returns the table as read back."""
    t = _t(spark, base_dir)
    path = job_folder(spark, "clean_payslips")
    write_clean_payslips(t.salary, t.employees, path)
    return spark.read.parquet(path).select("payslip_id", "employee_no", "pay_month", "net_salary")


def salary_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return salary_summary(t.salary, t.employees)


def employees_without_payslip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return employees_without_payslip(t.employees, t.salary)


def multi_payslip_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return multi_payslip_months(_t(spark, base_dir).salary)


def payroll_monthly_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return payroll_monthly_totals(t.salary, t.employees)


def salary_month_over_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return salary_month_over_month(t.salary, t.employees)


def monthly_mismatch_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_mismatch_rate(_t(spark, base_dir).salary)


def salary_by_designation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return salary_by_designation(t.salary, t.employees)


def pay_by_designation_gender_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return pay_by_designation_gender(t.salary, t.employees)


def salary_long_format_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return salary_long_format(t.salary, t.pay_components)


PRESENT = "net_salary IS NOT NULL AND total_earnings IS NOT NULL AND total_deduction IS NOT NULL"
GAP = "CAST(trunc(abs(net_salary - (total_earnings - total_deduction))) AS BIGINT)"
MISMATCH = f"({PRESENT} AND net_salary <> total_earnings - total_deduction)"
ANOMALY = f"({PRESENT} AND net_salary <> 0 AND total_earnings <> 0 AND {GAP} >= 1000)"
KNOWN = "employee_no IN (SELECT employee_no FROM employees)"
CLEAN = f"""(SELECT payslip_id, employee_no, pay_month,
       CASE WHEN net_salary = 0 THEN total_earnings ELSE net_salary END AS net_salary
  FROM salary WHERE {KNOWN} AND NOT COALESCE({ANOMALY}, false))"""
CLEAN_NONZERO = f"(SELECT * FROM {CLEAN} WHERE net_salary IS NOT NULL AND net_salary <> 0)"
SUMMARY = f"""(SELECT employee_no, {q.trunc_mean_sql('sum(' + q.units_sql('net_salary') + ')', 'count(*)')} AS average_salary
  FROM {CLEAN_NONZERO} GROUP BY employee_no)"""


def _dsum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(18,6))) AS DOUBLE)"


PAYSLIP_MISMATCHES_SQL = f"""
SELECT payslip_id, employee_no, net_salary, total_earnings, total_deduction, {GAP} AS difference
FROM salary WHERE {MISMATCH} ORDER BY difference DESC
"""

PAYSLIP_ANOMALIES_SQL = f"SELECT payslip_id, employee_no, {GAP} AS difference FROM salary WHERE {ANOMALY}"

CLEAN_PAYSLIPS_SQL = f"SELECT * FROM {CLEAN_NONZERO}"

SALARY_SUMMARY_SQL = f"SELECT * FROM {SUMMARY}"

EMPLOYEES_WITHOUT_PAYSLIP_SQL = """
SELECT DISTINCT employee_no FROM employees WHERE employee_no NOT IN (SELECT employee_no FROM salary)
"""

MULTI_PAYSLIP_MONTHS_SQL = f"""
SELECT employee_no, pay_month, count(*) AS payslips, {_dsum('net_salary')} AS total_net
FROM (SELECT DISTINCT payslip_id, employee_no, pay_month, net_salary FROM salary)
GROUP BY employee_no, pay_month HAVING count(*) >= 2
"""

PAYROLL_MONTHLY_TOTALS_SQL = f"""
SELECT pay_month, count(*) AS payslips, {_dsum('total_earnings')} AS gross_total,
       {_dsum('total_deduction')} AS deduction_total, {_dsum('net_salary')} AS net_total
FROM (SELECT DISTINCT * FROM salary WHERE {KNOWN}) GROUP BY pay_month
"""

SALARY_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT employee_no, pay_month, {_dsum('net_salary')} AS monthly_net
           FROM (SELECT DISTINCT * FROM {CLEAN_NONZERO}) GROUP BY employee_no, pay_month)
SELECT employee_no, pay_month, monthly_net,
       lag(monthly_net) OVER (PARTITION BY employee_no ORDER BY pay_month) AS prev_net,
       monthly_net - lag(monthly_net) OVER (PARTITION BY employee_no ORDER BY pay_month) AS change
FROM m
"""

MONTHLY_MISMATCH_RATE_SQL = f"""
SELECT pay_month, count(*) AS payslips,
       count(*) FILTER (WHERE COALESCE({MISMATCH}, false)) AS mismatches,
       count(*) FILTER (WHERE COALESCE({ANOMALY}, false)) AS anomalies,
       count(*) FILTER (WHERE COALESCE({MISMATCH}, false)) / count(*) AS mismatch_rate
FROM salary GROUP BY pay_month
"""

SALARY_BY_DESIGNATION_SQL = f"""
SELECT designation_id, count(*) AS employees,
       quantile_cont(average_salary, 0.5) AS p50, quantile_cont(average_salary, 0.9) AS p90
FROM (SELECT DISTINCT e.employee_no, e.designation_id, s.average_salary
      FROM employees e JOIN {SUMMARY} s USING (employee_no))
GROUP BY designation_id
"""

PAY_BY_DESIGNATION_GENDER_SQL = f"""
SELECT designation_id, gender, count(*) AS employees,
       CAST(sum(average_salary) AS DOUBLE) / count(*) AS mean_salary
FROM (SELECT DISTINCT e.employee_no, e.designation_id, e.gender, s.average_salary
      FROM employees e JOIN {SUMMARY} s USING (employee_no))
GROUP BY designation_id, gender
"""

SALARY_LONG_FORMAT_SQL = "SELECT payslip_id, employee_no, pay_month, p.category, p.component_name, amount FROM (" + \
    " UNION ALL ".join(f"SELECT payslip_id, employee_no, pay_month, '{c}' AS column_name, "
                       f"CAST({c} AS DOUBLE) AS amount FROM salary" for c in AMOUNT_COLUMNS) + \
    ") l JOIN pay_components p USING (column_name)"


def payslip_component_gaps(salary: DataFrame, pay_components: DataFrame) -> DataFrame:
    """Payslips whose earning or deduction components do not add up to the
    recorded total of their category.

    The glossary decides which salary columns are components and which is the
    category's total (its name begins with 'Total'), so a new pay column only
    needs a glossary row.  Payslip copies count once; a missing component
    counts as 0; a payslip with no recorded total for a category is skipped.
    Sums are exact decimals."""
    long = salary_long_format(distinct_payslips(salary), pay_components).where(
        F.col("category").isin(0, 1))
    is_total = F.col("component_name").startswith("Total")
    amount = F.coalesce(F.col("amount"), F.lit(0.0)).cast("decimal(18,6)")
    per_slip = long.groupBy("payslip_id", "employee_no", "pay_month", "category").agg(
        F.sum(F.when(~is_total, amount)).alias("components"),
        F.max(F.when(is_total, F.col("amount"))).cast("decimal(18,6)").alias("recorded"))
    gap = F.col("recorded") - F.coalesce(F.col("components"), F.lit(0).cast("decimal(18,6)"))
    return (per_slip.where(F.col("recorded").isNotNull() & (gap != 0))
            .select("payslip_id", "employee_no", "pay_month", "category",
                    F.coalesce(F.col("components"), F.lit(0)).cast("double").alias("components_total"),
                    F.col("recorded").cast("double").alias("recorded_total"),
                    gap.cast("double").alias("gap")))


def payslip_component_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return payslip_component_gaps(t.salary, t.pay_components)


PAYSLIP_COMPONENT_GAPS_SQL = f"""
WITH l AS ({SALARY_LONG_FORMAT_SQL.replace('FROM salary', 'FROM (SELECT DISTINCT ON (payslip_id) * FROM salary)')}),
g AS (SELECT payslip_id, employee_no, pay_month, category,
             sum(CAST(COALESCE(amount, 0) AS DECIMAL(18,6))) FILTER (WHERE NOT starts_with(component_name, 'Total')) AS c,
             CAST(max(amount) FILTER (WHERE starts_with(component_name, 'Total')) AS DECIMAL(18,6)) AS r
      FROM l WHERE category IN (0, 1) GROUP BY ALL)
SELECT payslip_id, employee_no, pay_month, category, CAST(COALESCE(c, 0) AS DOUBLE) AS components_total,
       CAST(r AS DOUBLE) AS recorded_total, CAST(r - COALESCE(c, 0) AS DOUBLE) AS gap
FROM g WHERE r IS NOT NULL AND r - COALESCE(c, 0) <> 0
"""
