"""The anonymous pay release, held against the people it is made from."""

import random

import pytest

from staffline.operators.anonymity import similar_groups
from staffline.plans import pay_release
from staffline.plans.attendance import attendance_summary
from staffline.plans.payroll import salary_summary
from staffline.sources.tables import Tables
from tests.helpers import data_dir


def can_be_cut(people, least):
    """Whether some trait has a value with ``least`` people at or below it and above it."""
    return any(least <= sum(p[k] <= cut for p in people) <= len(people) - least
               for k in range(3) for cut in {p[k] for p in people})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_everyone_is_in_one_group_that_cannot_be_cut(spark, folder):
    t = Tables(spark, data_dir(folder))
    people = [tuple(r)[1:] for r in pay_release.release_people(t.employees, t.attendance, t.salary).collect()]
    both = salary_summary(t.salary, t.employees).join(attendance_summary(t.attendance, t.employees), "employee_no")
    assert len(people) == both.count()
    rows = pay_release.anonymous_pay_release_job(spark, data_dir(folder)).collect()
    assert sum(r.employees for r in rows) == (len(people) if len(people) >= 10 else 0)
    for r in rows:
        inside = [p for p in people if all(r[2 * k] <= p[k] <= r[2 * k + 1] for k in range(3))]
        assert len(inside) == r.employees >= 10 and not can_be_cut(inside, 10)
        assert r.mean_salary == pytest.approx(sum(p[3] for p in inside) / len(inside))
        assert r.mean_hours == pytest.approx(sum(p[4] for p in inside) / len(inside))


def test_uneven_and_few_people(spark):
    rng = random.Random(3)
    # Made up: most people share one combination, the others are spread thinly.
    cells = [(1, 2010, 1980, 500)] + [(g, 2000 + y, 1960 + y * 2, rng.randint(1, 6)) for g in (-1, 0, 1) for y in range(8)]
    schema = "a int, b int, c int, people long"
    got = similar_groups(spark.createDataFrame(cells, schema), ["a", "b", "c"], 10).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(cells)
    groups = {}
    for r in got:
        groups.setdefault(r.group, []).extend([(r.a, r.b, r.c)] * r.people)
    assert len(groups) > 3 and all(len(p) >= 10 and not can_be_cut(p, 10) for p in groups.values())
    few = similar_groups(spark.createDataFrame(cells[1:2], schema), ["a", "b", "c"], 10).collect()
    assert [r.group for r in few] == [""]
    assert similar_groups(spark.createDataFrame([], schema), ["a", "b", "c"], 10).isEmpty()
