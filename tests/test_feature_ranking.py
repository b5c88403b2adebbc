import pytest

from staffline.plans import feature_ranking as fr
from tests.helpers import data_dir


def test_ranking_covers_every_pay_field(spark):
    rows = fr.net_salary_feature_ranking_job(spark, data_dir("sf0.01")).collect()
    assert sorted(r.feature for r in rows) == sorted(fr.PAY_FIELDS)
    assert [r.rank for r in rows] == list(range(1, len(fr.PAY_FIELDS) + 1))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    weights = [r.importance for r in rows]
    assert weights == sorted(weights, reverse=True)


def test_gross_pay_outranks_noise(spark):
    """Net pay is gross minus deductions, so a gross or deduction field should
    lead the ranking rather than a small component."""
    top = fr.net_salary_feature_ranking_job(spark, data_dir("sf0.01")).first()
    assert top.feature in {"total_earnings", "basic_salary", "total_deduction", "income_tax",
                           "epf_employee", "fixed_allowance"}
