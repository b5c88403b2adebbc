import pytest

from staffline.plans import attendance_quality as aq
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (aq.hours_iqr_fences_job, aq.HOURS_IQR_FENCES_SQL),
    (aq.hours_outlier_rows_job, aq.HOURS_OUTLIER_ROWS_SQL),
    (aq.hours_outlier_count_job, aq.HOURS_OUTLIER_COUNT_SQL),
    (aq.hourly_time_quality_job, aq.HOURLY_TIME_QUALITY_SQL),
    (aq.orphan_employee_keys_job, aq.ORPHAN_EMPLOYEE_KEYS_SQL),
    (aq.duplicate_attendance_rows_job, aq.DUPLICATE_ATTENDANCE_ROWS_SQL),
    (aq.double_punch_days_job, aq.DOUBLE_PUNCH_DAYS_SQL),
    (aq.employees_without_attendance_job, aq.EMPLOYEES_WITHOUT_ATTENDANCE_SQL),
    (aq.late_arriving_attendance_job, aq.LATE_ARRIVING_ATTENDANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_late_arrivals_do_not_depend_on_block_width(spark):
    t = aq.Tables(spark, data_dir("sf0.01"))
    wide = aq.late_arriving_attendance(t.attendance, block_width=1 << 40)
    narrow = aq.late_arriving_attendance(t.attendance, block_width=97)
    assert sorted(wide.collect()) == sorted(narrow.collect())
