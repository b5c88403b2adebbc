import pytest

from staffline.plans import payroll as pay
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (pay.payslip_mismatches_job, pay.PAYSLIP_MISMATCHES_SQL),
    (pay.payslip_anomalies_job, pay.PAYSLIP_ANOMALIES_SQL),
    (pay.clean_payslips_job, pay.CLEAN_PAYSLIPS_SQL),
    (pay.salary_summary_job, pay.SALARY_SUMMARY_SQL),
    (pay.employees_without_payslip_job, pay.EMPLOYEES_WITHOUT_PAYSLIP_SQL),
    (pay.multi_payslip_months_job, pay.MULTI_PAYSLIP_MONTHS_SQL),
    (pay.payroll_monthly_totals_job, pay.PAYROLL_MONTHLY_TOTALS_SQL),
    (pay.salary_month_over_month_job, pay.SALARY_MONTH_OVER_MONTH_SQL),
    (pay.monthly_mismatch_rate_job, pay.MONTHLY_MISMATCH_RATE_SQL),
    (pay.salary_by_designation_job, pay.SALARY_BY_DESIGNATION_SQL),
    (pay.pay_by_designation_gender_job, pay.PAY_BY_DESIGNATION_GENDER_SQL),
    (pay.salary_long_format_job, pay.SALARY_LONG_FORMAT_SQL),
    (pay.payslip_component_gaps_job, pay.PAYSLIP_COMPONENT_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_mismatches_are_ordered_by_gap(spark):
    gaps = [r.difference for r in pay.payslip_mismatches_job(spark, data_dir("sf0.01")).collect()]
    assert gaps == sorted(gaps, reverse=True)
