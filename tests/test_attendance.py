import pytest

from staffline.plans import attendance as att
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (att.attendance_summary_job, att.ATTENDANCE_SUMMARY_SQL),
    (att.employee_project_sets_job, att.EMPLOYEE_PROJECT_SETS_SQL),
    (att.employee_absence_counts_job, att.EMPLOYEE_ABSENCE_COUNTS_SQL),
    (att.attendance_row_hours_job, att.ATTENDANCE_ROW_HOURS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_summary_groups_records_by_hashing(spark):
    """Sets and long totals kept per record would make Spark sort all records; the totals stay exact."""
    rows = spark.createDataFrame(
        [(1, "A", 8.123457, "08:00:00", "9:12", "17:00", "16:30:36"), (1, "B", 0.1, "08:00", "07:30", "17:00", "17:00"),
         (1, None, 0.2, "08:00", "24:00", "17:00", None), (1, "A", 0.0, "08:00", "09:00", "17:00", "17:00"),
         (2, None, 0.0, None, None, None, None)],
        "employee_no long, project_code string, hours double, shift_start string, in_time string, shift_end string, out_time string")
    totals = att.summary_totals(rows)
    assert totals.schema["late_total"].dataType == att._summary_aggregates(rows).schema["late_total"].dataType
    assert sorted(totals.collect()) == sorted(att._summary_aggregates(rows).collect())
    plan = totals._jdf.queryExecution().sparkPlan().toString()
    first = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate(" in first and "ObjectHashAggregate(" not in first
