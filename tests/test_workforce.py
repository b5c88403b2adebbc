"""Hand-worked cases for reports over several tables; all rows are made up."""

from datetime import date
from fractions import Fraction

from pyspark.sql import functions as F

from staffline.functions.parsing import signed_hours_between
from staffline.functions.rounding import exact_sum, rounded_mean
from staffline.plans import attendance_reports as ar
from staffline.plans import refresh, workforce
from staffline.sources.tables import SCHEMAS


def table(spark, name, *rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def clock(i, who, day, hours, **more):
    return {"id": i, "employee_no": who, "date": day, "hourly_time": hours, "shift_start": "08:00:00",
            "shift_end": "17:00:00", "in_time": "08:00:00", "out_time": "17:00:00"} | more


def staff(spark, *numbers):
    return table(spark, "employees", *({"employee_no": n, "designation_id": n // 10} for n in numbers))


def test_clock_differences_round_every_tie_to_even(spark):
    def clock_text(c):
        return F.format_string("%d:%02d:%02d", F.expr(f"{c} div 3600"), F.expr(f"{c} div 60 % 60"), F.expr(f"{c} % 60"))
    # A tie is an odd multiple of 18 seconds, forwards or backwards.
    got = spark.range(0, 86400, 18).select("id", signed_hours_between(clock_text("id"), F.lit("0:00")).alias("on"),
                                           signed_hours_between(F.lit("0:00"), clock_text("id")).alias("back")).collect()
    for r in got:
        want = round(Fraction(r.id, 36)) / 100
        assert (r.on, r.back) == (want, -want if want else 0.0)


def test_sums_hold_large_and_fine_amounts(spark):
    df = spark.createDataFrame([(1e12,), (2.5e15,), (0.000001,)], "x double")
    row = df.agg(exact_sum(F.col("x")).alias("s"), rounded_mean(exact_sum(F.col("x")), F.lit(1), 2).alias("m")).first()
    assert str(row.s) == "2501000000000000.000001" and row.m == 2501e12


def test_overtime_leaves_out_unreadable_shifts(spark):
    rows = table(spark, "attendance", clock(1, 10, "2021-01-04", "10.5"),
                 clock(2, 10, "2021-01-05", "12", shift_end="late"), clock(3, 20, "2021-01-05", "12", shift_start="?"))
    got = [tuple(r) for r in ar.monthly_overtime(rows, staff(spark, 10, 20)).collect()]
    assert got == [(10, "2021-01", 1.5, 1)]


def test_late_arrival_trend(spark):
    rows = table(spark, "attendance", clock(1, 10, "2021-01-04", "8", in_time="08:30:00"),
                 clock(2, 11, "2021-01-05", "8", in_time="07:45:00"), clock(3, 11, "2021-01-05", "0"),
                 clock(4, 99, "2021-01-05", "8"), clock(5, 10, "2021-02-30", "8"), clock(6, 10, "2021-01-06", "8", in_time=None))
    got = [tuple(r) for r in workforce.late_arrival_trend(rows, staff(spark, 10, 10, 11)).collect()]
    assert got == [(1, "2021-01", 2, 0.12)]  # (0.5 - 0.25) / 2 = 0.125, half to even


def test_leave_balance(spark):
    ask = lambda i, kind, size, day="2021-03-01": {"leave_id": i, "employee_no": 10, "leave_date": day, "leave_type": size, "apply_type": kind}
    leaves = table(spark, "leaves", ask(1, "Anual", "Full Day"), ask(1, "Anual", "Full Day"), ask(2, "Anual", "Half Day"),
                   ask(3, "Casual", "Full Day"), ask(4, "Annual", "Full Day"), ask(5, "Casual", "Short Leave", "2022-01-01"))
    granted = table(spark, "leave_entitlements", {"designation_id": 1, "leave_year": "2021", "annual_days": 1.0})
    got = sorted(tuple(r) for r in workforce.leave_balance_by_year(leaves, staff(spark, 10), granted).collect())
    assert got == [(10, 1, 2021, 1.5, 1.0, 1.0, None, -0.5, None), (10, 1, 2022, 0.0, 0.0, None, None, None, None)]


def test_unexplained_absences(spark):
    rows = table(spark, "attendance", *(clock(d, 10, f"2021-01-0{d}", "0") for d in range(1, 6)),
                 clock(6, 10, "2021-01-01", "4"), clock(7, 99, "2021-01-04", "0"), clock(8, 10, "2021-01-05", "30"))
    leaves = table(spark, "leaves", {"leave_id": 1, "employee_no": 10, "leave_date": "2021-01-02"})
    holidays = table(spark, "holidays", {"holiday_date": date(2021, 1, 3), "holiday_kind": "x"})
    got = sorted(tuple(r) for r in workforce.unexplained_absences(rows, leaves, holidays, staff(spark, 10)).collect())
    assert got == [(10, date(2021, 1, 4)), (10, date(2021, 1, 5))]


def slip(i, who, month, net, gross=0.0):
    return {"payslip_id": i, "employee_no": who, "pay_month": month, "net_salary": net, "total_earnings": gross, "total_deduction": gross - (net or gross)}


def test_pay_attendance_gaps(spark):
    salary = table(spark, "salary", slip(1, 10, "2021-01", 50.0), slip(1, 10, "2021-01", 50.0), slip(2, 10, "2021-02", 0.0, 70.0),
                   slip(3, 10, "2021-03", 0.0), slip(4, 99, "2021-01", 5.0))
    rows = table(spark, "attendance", clock(1, 10, "2021-02-01", "8"), clock(2, 10, "2021-03-01", "8"), clock(2, 10, "2021-03-01", "8"))
    got = sorted(tuple(r) for r in workforce.pay_attendance_gaps(salary, rows, staff(spark, 10)).collect())
    assert got == [(10, "2021-01", "paid_not_worked", 50.0, None), (10, "2021-03", "worked_not_paid", None, 8.0)]


def test_project_labour_cost(spark):
    salary = table(spark, "salary", slip(1, 10, "2021-01", 90.0, 90.0), slip(2, 11, "2021-01", 40.0, 40.0), slip(3, 99, "2021-01", 9.0, 9.0))
    rows = table(spark, "attendance", clock(1, 10, "2021-01-04", "2", project_code="A"), clock(2, 10, "2021-01-05", "4", project_code="B"),
                 clock(3, 10, "2021-01-06", "3"), clock(4, 10, "2021-02-06", "3", project_code="A"))
    got = {r.project_code: (r.hours, round(r.labour_cost, 9)) for r in workforce.project_labour_cost(salary, rows, staff(spark, 10, 11)).collect()}
    assert got == {"A": (2.0, 20.0), "B": (4.0, 40.0), None: (3.0, 70.0)}


def test_refresh_over_many_batches_equals_a_full_build(spark, tmp_path):
    # A batch that leaves the mean as it was, an absentee who later works, a new hire, and a rerun.
    path = str(tmp_path / "profile")
    batches = [([clock(1, 10, "2021-01-01", "8"), clock(2, 20, "2021-01-01", "0")], [10, 20]),
               ([clock(3, 10, "2021-01-02", "8"), clock(4, 10, "2021-01-03", "8")], [10, 20]),
               ([clock(5, 20, "2021-01-02", "6"), clock(6, 30, "2021-01-02", "7")], [10, 20, 30, 40]),
               ([clock(7, 10, "2021-01-04", "4")], [10, 20, 30, 40])]
    for k, (rows, known) in enumerate(batches):
        for _ in range(2 if k == 2 else 1):
            refresh.apply_batch(path, k, staff(spark, *known), table(spark, "attendance", *rows), table(spark, "salary", slip(k, 10, "2021-01", 10.0 + k, 10.0 + k)))
    got = {r.employee_no: (r.average_work_time, r.absent_count, r.average_salary) for r in refresh.read_profile(spark, path).collect()}
    assert got == {10: (7.0, 0, 11), 20: (6.0, 1, None), 30: (7.0, 0, None), 40: (None, None, None)}
