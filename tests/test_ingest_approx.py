import math

import pytest

from staffline.plans import approx as ap
from staffline.plans import ingest as ing
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (ing.attendance_ingest_job, ing.ATTENDANCE_INGEST_SQL),
    (ing.salary_ingest_job, ing.SALARY_INGEST_SQL),
    (ing.leaves_ingest_job, ing.LEAVES_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_sql_statement(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


def _rank_bounds(sorted_values, p, slack):
    n = len(sorted_values)
    lo = min(max(math.floor((p - slack) * n), 0), n - 1)
    hi = min(math.ceil((p + slack) * n), n - 1)
    return sorted_values[lo], sorted_values[hi]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_fences_within_rank_bounds(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    from staffline.plans.attendance_quality import KNOWN_HOURS
    values = sorted(r[0] for r in con.sql(
        f"SELECT hours FROM {KNOWN_HOURS} WHERE hours IS NOT NULL").fetchall())
    row = ap.hours_approx_fences_job(spark, base).first()
    for p, got in ((0.25, row.q1), (0.75, row.q3)):
        lo, hi = _rank_bounds(values, p, 0.01)
        assert lo <= got <= hi
    assert row.lower_fence == pytest.approx(row.q1 - 3 * (row.q3 - row.q1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_projects_close_to_exact(spark, folder):
    base = data_dir(folder)
    from staffline.plans.attendance import EMPLOYEE_PROJECT_SETS_SQL
    exact = {r[0]: len(r[1]) for r in duck(base).sql(EMPLOYEE_PROJECT_SETS_SQL).fetchall()}
    got = {r.employee_no: r.projects for r in ap.approx_distinct_projects_job(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_percentiles_within_rank_bounds(spark, folder):
    base = data_dir(folder)
    from staffline.plans.payroll import CLEAN_NONZERO
    rows = duck(base).sql(f"SELECT DISTINCT payslip_id, pay_month, net_salary FROM {CLEAN_NONZERO}").fetchall()
    by_month = {}
    for _, m, v in rows:
        by_month.setdefault(m, []).append(v)
    got = {r.pay_month: r for r in ap.salary_approx_percentiles_job(spark, base).collect()}
    assert set(got) == set(by_month)
    for m, vals in by_month.items():
        vals.sort()
        assert got[m].payslips == len(vals)
        for p, value in ((0.5, got[m].p50), (0.9, got[m].p90)):
            lo, hi = _rank_bounds(vals, p, 0.01)
            assert lo <= value <= hi
