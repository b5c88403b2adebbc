"""Attrition risk: learned from others only, and better than guessing."""

import math
import random

import pytest

from staffline.plans import attrition
from staffline.plans.attrition import FEATURES, attrition_risk_job, out_of_fold_risk
from staffline.sources.tables import Tables
from tests.helpers import data_dir

SCHEMA = "employee_no long, left_company boolean, " + ", ".join(f"{c} double" for c in FEATURES)


def made_up_staff(n, leaves):
    """Staff who joined late leave more often, made up for the test."""
    r = random.Random(5)
    rows = []
    for k in range(n):
        joined = r.randint(2000, 2020)
        values = {"joined": float(joined), "hours": r.choice([None, r.gauss(8, 1)]), "pay": 10.0}
        rows.append((k, leaves(r, joined), *[values.get(c) for c in FEATURES]))
    return rows


def log_loss(rows, risk):
    return sum(-math.log(risk(r) if r.left_company else 1 - risk(r)) for r in rows) / len(rows)


def test_finds_what_makes_people_leave(spark):
    staff = made_up_staff(1500, lambda r, joined: r.random() < (joined - 1999) / 30)
    rows = out_of_fold_risk(spark.createDataFrame(staff, SCHEMA)).collect()
    share = sum(r.left_company for r in rows) / len(rows)
    assert len(rows) == 1500 and all(0 < r.risk < 1 for r in rows)
    assert log_loss(rows, lambda r: r.risk) < 0.95 * log_loss(rows, lambda r: share)


def test_own_exit_never_counts(spark):
    staff = made_up_staff(200, lambda r, joined: r.random() < 0.4)
    before = {r.employee_no: r.risk for r in out_of_fold_risk(spark.createDataFrame(staff, SCHEMA)).collect()}
    staff[17] = (17, not staff[17][1], *staff[17][2:])
    after = {r.employee_no: r.risk for r in out_of_fold_risk(spark.createDataFrame(staff, SCHEMA)).collect()}
    assert after[17] == pytest.approx(before[17], abs=1e-12)
    assert sum(abs(after[k] - before[k]) > 1e-9 for k in before) > 100


@pytest.mark.parametrize("staff", [[], [(1, True) + (None,) * len(FEATURES)], made_up_staff(12, lambda r, j: False)])
def test_too_little_to_learn_from(spark, staff):
    rows = out_of_fold_risk(spark.createDataFrame(staff, SCHEMA)).collect()
    assert len(rows) == len(staff) and all(0 < r.risk < 1 for r in rows)


def test_job_over_the_staff_master(spark):
    base = data_dir("odd")
    rows = attrition_risk_job(spark, base).collect()
    staff = Tables(spark, base).employees
    active = {r.employee_no for r in attrition.reconcile_exit(staff).where("status = 'Active'").collect()}
    assert {r.employee_no: r.left_company for r in rows} == {
        r.employee_no: r.employee_no not in active for r in staff.select("employee_no").distinct().collect()}
    assert len({r.employee_no for r in rows}) == len(rows) and all(0 < r.risk < 1 for r in rows)
