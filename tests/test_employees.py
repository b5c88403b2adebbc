import pytest

from staffline.plans import employees as emp
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (emp.employee_title_fix_job, emp.EMPLOYEE_TITLE_FIX_SQL),
    (emp.employee_exit_reconcile_job, emp.EMPLOYEE_EXIT_RECONCILE_SQL),
    (emp.employee_impute_features_job, emp.EMPLOYEE_IMPUTE_FEATURES_SQL),
    (emp.birth_year_knn_impute_job, emp.BIRTH_YEAR_KNN_IMPUTE_SQL),
    (emp.marital_status_knn_impute_job, emp.MARITAL_STATUS_KNN_IMPUTE_SQL),
    (emp.employees_deduplicated_job, emp.EMPLOYEES_DEDUPLICATED_SQL),
    (emp.duplicate_employee_rows_job, emp.DUPLICATE_EMPLOYEE_ROWS_SQL),
    (emp.conflicting_employee_records_job, emp.CONFLICTING_EMPLOYEE_RECORDS_SQL),
    (emp.manager_span_job, emp.MANAGER_SPAN_SQL),
    (emp.headcount_by_month_job, emp.HEADCOUNT_BY_MONTH_SQL),
    (emp.attrition_by_year_job, emp.ATTRITION_BY_YEAR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approximate_imputation_agrees_with_exact(spark, folder):
    e = emp.Tables(spark, data_dir(folder)).employees
    exact = sorted((r.employee_no, r.imputed_birth_year) for r in emp.birth_year_knn_impute(e).collect())
    approx = sorted((r.employee_no, r.imputed_birth_year)
                    for r in emp.birth_year_knn_impute(e, exact=False).collect())
    assert [k for k, _ in exact] == [k for k, _ in approx]
    same = sum(a == b for (_, a), (_, b) in zip(exact, approx))
    assert same >= 0.8 * len(exact)
    rows = emp.approx_knn_impute_job(spark, data_dir(folder)).groupBy("target").count().collect()
    assert {r.target for r in rows} == {"birth_year", "marital_status"}
