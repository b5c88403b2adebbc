"""Properties: partitioning never changes a result; the fused summary equals
its separate parts."""

import pytest

from staffline.plans import attendance as att
from staffline.plans import employees as emp
from staffline.plans import leave as lv
from staffline.plans import payroll as pay
from staffline.sources.tables import Tables
from tests.helpers import data_dir, rows_of_spark

CASES = [
    ("attendance_summary", lambda t, a, e, s, l: att.attendance_summary(a, e)),
    ("salary_summary", lambda t, a, e, s, l: pay.salary_summary(s, e)),
    ("salary_by_designation", lambda t, a, e, s, l: pay.salary_by_designation(s, e)),
    ("leave_summary", lambda t, a, e, s, l: lv.leave_summary(l, e)),
    ("headcount_by_month", lambda t, a, e, s, l: emp.headcount_by_month(e)),
    ("clean_employees", lambda t, a, e, s, l: emp.clean_employees(e)),
]


@pytest.mark.parametrize("name,build", CASES, ids=[c[0] for c in CASES])
def test_repartitioning_changes_nothing(spark, name, build):
    t = Tables(spark, data_dir("odd"))
    plain = build(t, t.attendance, t.employees, t.salary, t.leaves)
    shuffled = build(t, t.attendance.repartition(13, "hourly_time"), t.employees.repartition(3, "name"),
                     t.salary.repartition(5), t.leaves.repartition(7, "remarks"))
    assert sorted(rows_of_spark(plain), key=repr) == sorted(rows_of_spark(shuffled), key=repr)


def test_fused_summary_equals_its_parts(spark):
    t = Tables(spark, data_dir("odd"))
    summary = {r.employee_no: r for r in att.attendance_summary(t.attendance, t.employees).collect()}
    sets = {r.employee_no: r.project_codes for r in att.employee_project_sets(t.attendance, t.employees).collect()}
    absences = {r.employee_no: r.absent_count
                for r in att.employee_absence_counts(t.attendance, t.employees).collect()}
    worked = {r.employee_no for r in att.attendance_row_hours(t.attendance, t.employees).collect()}
    assert set(summary) == worked
    for k, r in summary.items():
        assert r.project_codes == sets[k]
        assert r.absent_count == absences.get(k, 0)
