"""Plan checks: the jobs stay inside the JVM and read only what they need."""

import pathlib
import re

import pytest

from staffline.plans import attendance as att
from staffline.plans import attendance_quality as aq
from staffline.plans import employees as emp
from staffline.plans import leave as lv
from staffline.plans import payroll as pay
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
JOBS = [att.attendance_summary_job, att.attendance_row_hours_job, aq.hours_outlier_rows_job,
        aq.late_arriving_attendance_job, pay.salary_summary_job, pay.salary_by_designation_job,
        lv.leave_summary_job, emp.headcount_by_month_job, emp.birth_year_knn_impute_job]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_salary_scan_reads_only_needed_columns(spark):
    plan = _plan(pay.salary_summary_job(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    salary_scan = [s for s in schemas if "net_salary" in s][0]
    assert "basic_salary" not in salary_scan and "pay_mode" not in salary_scan


def test_workforce_jobs_never_collect_rows():
    root = pathlib.Path(__file__).resolve().parents[1] / "staffline"
    packages = ("functions", "operators", "plans", "sources", "streaming")
    for path in (p for package in packages for p in (root / package).rglob("*.py")):
        text = path.read_text()
        assert ".toPandas(" not in text and ".collect(" not in text, path
