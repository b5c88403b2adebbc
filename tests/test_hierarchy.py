"""Reporting lines against a plain walk: chains, trees, loops and random links."""

import random

import pytest

from staffline.operators import hierarchy
from staffline.plans import employees as emp
from staffline.plans import organisation
from tests.helpers import assert_same_rows, data_dir, duck


def walk(links, start):
    """The managers met from ``start`` on, and whether one would come twice."""
    seen, at = [start], links.get(start)
    while at is not None and at not in seen:
        seen.append(at)
        at = links.get(at)
    return seen[1:], at is not None


def made_up_links(kind):
    r = random.Random(kind)
    if kind == "tree":
        return {k: (r.randrange(k) if k else None) for k in range(300)}
    if kind == "loops":
        return {k: (k + 1 if k % 7 else k - 6) if k < 70 and k else r.randrange(1, 200) for k in range(1, 200)} | {500: 500, 501: 500}
    return {k: r.choice([None, r.randrange(260), r.randrange(260)]) for k in range(250)}


@pytest.mark.parametrize("kind", ["tree", "loops", "random"])
def test_chains_and_totals_equal_a_plain_walk(spark, kind):
    links = made_up_links(kind)
    rows = [(e, m) for e, m in links.items()] + [(3, links[3])] * 2
    staff = spark.createDataFrame(rows, "employee_no long, reporting_emp_1 long")
    got = {r.employee_no: tuple(r)[1:] for r in hierarchy.reporting_chains(staff).collect()}
    met = {e: walk(links, e) for e in links}
    assert got == {e: (len(up), up[-1] if up else None, loop) for e, (up, loop) in met.items()}

    pay = {e: 100 + e for e in links if e % 3}
    below = {}
    for e, (up, _) in met.items():
        for m in up:
            below.setdefault(m, []).append(e)
    totals = hierarchy.people_below(staff, spark.createDataFrame(list(pay.items()), "employee_no long, average_salary long"))
    assert {tuple(r) for r in totals.collect()} == {
        (m, len(es), sum(pay[e] for e in es if e in pay) if any(e in pay for e in es) else None) for m, es in below.items()}


def test_chain_of_ten_thousand_levels(spark):
    staff = spark.range(10_000).selectExpr("id as employee_no", "nullif(id, 0) - 1 as reporting_emp_1")
    top = hierarchy.reporting_chains(staff).orderBy("depth", ascending=False).first()
    assert tuple(top) == (9999, 9999, 0, False)
    pay = spark.range(10_000).selectExpr("id as employee_no", "2L as average_salary")
    rows = {r.manager_no: (r.all_reports, r.pay_total) for r in hierarchy.people_below(staff, pay).collect()}
    assert rows == {k: (9999 - k, 2 * (9999 - k)) for k in range(9999)}


def test_no_employees(spark):
    none = spark.createDataFrame([], "employee_no long, reporting_emp_1 long")
    pay = spark.createDataFrame([], "employee_no long, average_salary long")
    assert hierarchy.reporting_chains(none).count() == hierarchy.people_below(none, pay).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(organisation.org_rollup_job, organisation.ORG_ROLLUP_SQL),
                                     (emp.reporting_chain_depth_job, emp.REPORTING_CHAIN_DEPTH_SQL)])
def test_matches_sql_statement(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base), sql)
