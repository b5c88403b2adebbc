import pytest

from staffline.plans import profile as pf
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (pf.employee_profile_job, pf.EMPLOYEE_PROFILE_SQL),
    (pf.profile_with_leaves_job, pf.PROFILE_WITH_LEAVES_SQL),
    (pf.profile_csv_export_job, pf.PROFILE_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_profile_keeps_every_employee_row(spark):
    base = data_dir("odd")
    t = pf.Tables(spark, base)
    assert pf.employee_profile_job(spark, base).count() == t.employees.count()
