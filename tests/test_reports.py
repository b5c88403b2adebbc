import pytest

from staffline.plans import attendance_reports as ar
from staffline.plans import employees as emp
from staffline.plans import feed_quality as fq
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (ar.monthly_project_hours_job, ar.MONTHLY_PROJECT_HOURS_SQL),
    (ar.monthly_absence_rate_job, ar.MONTHLY_ABSENCE_RATE_SQL),
    (ar.monthly_overtime_job, ar.MONTHLY_OVERTIME_SQL),
    (ar.night_shift_share_job, ar.NIGHT_SHIFT_SHARE_SQL),
    (ar.absence_streaks_job, ar.ABSENCE_STREAKS_SQL),
    (ar.punctuality_top_late_job, ar.PUNCTUALITY_TOP_LATE_SQL),
    (emp.reporting_chain_depth_job, emp.REPORTING_CHAIN_DEPTH_SQL),
    (fq.data_quality_report_job, fq.DATA_QUALITY_REPORT_SQL),
    (ar.attendance_by_shift_job, ar.ATTENDANCE_BY_SHIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)
