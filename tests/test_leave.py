import pytest

from staffline.plans import leave as lv
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (lv.leave_summary_job, lv.LEAVE_SUMMARY_SQL),
    (lv.leave_notice_days_job, lv.LEAVE_NOTICE_DAYS_SQL),
    (lv.leave_reason_flags_job, lv.LEAVE_REASON_FLAGS_SQL),
    (lv.leave_days_by_year_job, lv.LEAVE_DAYS_BY_YEAR_SQL),
    (lv.leaves_on_holidays_job, lv.LEAVES_ON_HOLIDAYS_SQL),
    (lv.leave_attendance_conflicts_job, lv.LEAVE_ATTENDANCE_CONFLICTS_SQL),
    (lv.work_on_holidays_job, lv.WORK_ON_HOLIDAYS_SQL),
    (lv.holiday_calendar_load_job, lv.HOLIDAY_CALENDAR_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)
