"""Pay review: each employee's average pay against the most similar colleagues'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.employees import birth_year, year_joined
from staffline.operators.peers import nearest_totals
from staffline.plans.attendance import attendance_figures
from staffline.plans.attendance import ATTENDANCE_SUMMARY_SQL
from staffline.plans.employees import EMPLOYEE_IMPUTE_FEATURES_SQL
from staffline.plans.payroll import SUMMARY, salary_figures
from staffline.session import stored
from staffline.sources.tables import Tables

PEERS = 10
FEATURES = ["birth_year", "year_joined", "average_work_time", "average_late_hours"]


def pay_against_peers(employees: DataFrame, attendance: DataFrame, salary: DataFrame, peers: int = PEERS) -> DataFrame:
    """Per employee with average pay: ``peer_pay``, the mean of the ``peers`` colleagues in
    the same designation nearest by birth year, joining year, mean hours and mean
    late arrival, and the ``pay_gap`` to it.

    Of an employee's records the smallest designation and years count.  Features
    are whole hundredths and not scaled, so distances compare exactly."""
    hundredths = lambda c: F.round(F.col(c) * 100).cast("long").alias(c)
    staff = employees.groupBy("employee_no").agg(
        F.min("designation_id").alias("designation_id"), F.min(birth_year(F.col("year_of_birth"))).alias("birth_year"),
        F.min(year_joined(F.col("date_joined"))).alias("year_joined"))
    paid = stored(staff.join(salary_figures(salary), "employee_no").join(attendance_figures(attendance), "employee_no", "left")
                  .select("employee_no", "designation_id", "average_salary", *[hundredths(c) for c in FEATURES]), "paid_staff")
    near = nearest_totals(paid.select(F.col("employee_no").alias("id"), F.col("designation_id").alias("peer_group"),
                                      F.col("average_salary").alias("amount"), *FEATURES), FEATURES, peers)
    mean = F.col("peer_total") / F.when(F.col("peers") > 0, F.col("peers"))
    return (paid.join(near.withColumnRenamed("id", "employee_no"), "employee_no")
            .select("employee_no", "designation_id", "average_salary", F.col("peers").cast("int").alias("peers"),
                    mean.alias("peer_pay"), (F.col("average_salary") - mean).alias("pay_gap")))


def pay_against_peers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pay_against_peers(t.employees, t.attendance, t.salary)


_GAP = " + ".join(f"coalesce((a.{f} - b.{f}) * (a.{f} - b.{f}), 0)" for f in FEATURES)
_SHARED = " + ".join(f"CAST(a.{f} - b.{f} IS NOT NULL AS INTEGER)" for f in FEATURES)
PAY_AGAINST_PEERS_SQL = f"""
WITH d AS (SELECT employee_no, min(designation_id) AS designation_id FROM employees GROUP BY employee_no),
y AS (SELECT employee_no, min(birth_year) * 100::BIGINT AS birth_year, min(year_joined) * 100::BIGINT AS year_joined
      FROM ({EMPLOYEE_IMPUTE_FEATURES_SQL}) GROUP BY employee_no),
p AS (SELECT employee_no, designation_id, average_salary, birth_year, year_joined,
             CAST(round(average_work_time * 100) AS BIGINT) AS average_work_time,
             CAST(round(average_late_hours * 100) AS BIGINT) AS average_late_hours
      FROM {SUMMARY} s JOIN d USING (employee_no) JOIN y USING (employee_no)
      LEFT JOIN ({ATTENDANCE_SUMMARY_SQL}) a USING (employee_no)),
n AS (SELECT a.employee_no, b.average_salary, row_number() OVER (PARTITION BY a.employee_no ORDER BY
             ({_GAP}) * 12 // ({_SHARED}), b.employee_no) AS place
      FROM p a JOIN p b ON a.designation_id = b.designation_id AND a.employee_no <> b.employee_no AND {_SHARED} > 0),
m AS (SELECT employee_no, count(*) AS peers, avg(average_salary) AS peer_pay FROM n WHERE place <= {PEERS} GROUP BY employee_no)
SELECT employee_no, designation_id, average_salary, CAST(coalesce(peers, 0) AS INTEGER) AS peers, peer_pay,
       average_salary - peer_pay AS pay_gap
FROM p LEFT JOIN m USING (employee_no)
"""
