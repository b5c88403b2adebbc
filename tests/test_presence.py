"""Presence by the clock and drifting hours; rows are made up."""

from datetime import date

import pytest

from staffline.operators.sketches import summarise
from staffline.plans import hours_drift, presence
from staffline.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir, duck
from tests.test_workforce import clock, staff, table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_presence_matches_sql_statement(spark, folder):
    base = data_dir(folder)
    assert_same_rows(presence.presence_hours_job(spark, base), duck(base), presence.PRESENCE_HOURS_SQL)


def stay(i, who, day, start, out_day, stop):
    return clock(i, who, day, "x", in_time=start, out_time=stop, out_date=out_day)


def test_overlaps_nights_and_copies(spark):
    rows = table(spark, "attendance",
                 stay(1, 1, "2021-01-04", "8:00", "2021-01-04", "12:00"), stay(1, 1, "2021-01-04", "8:00", "2021-01-04", "12:00"),
                 stay(2, 1, "2021-01-04", "8:00", "2021-01-04", "12:00"), stay(3, 1, "2021-01-04", "9:00", "2021-01-04", "10:00"),
                 stay(4, 1, "2021-01-04", "11:00", "2021-01-04", "13:30"), stay(5, 1, "2021-01-04", "13:30", "2021-01-04", "14:00"),
                 stay(6, 2, "2021-02-28", "20:00", "2021-03-01", "5:00:36"), stay(7, 2, "2021-03-02", "6:00", "2021-03-03", "6:00"),
                 stay(8, 2, "2021-03-04", "0:00", "2021-03-05", "0:00"), stay(9, 2, "2021-03-08", "8:00", "2021-03-09", "8:01"),
                 stay(10, 2, "2021-03-10", "8:00", "2021-03-10", "8:00"), stay(11, 2, "2021-03-10", "9:00", "2021-03-10", "8:00"),
                 stay(12, 2, "2021-03-10", "9:00", None, "10:00"), stay(13, 2, "10/3/2021", "9:00", "2021-03-10", "10:00"),
                 stay(14, 3, "2021-03-10", "9:00", "2021-03-10", "10:00"))
    got = {(r.employee_no, r.day): (r.present_hours, r.clocked_hours)
           for r in presence.presence_hours(rows.repartition(3), staff(spark, 1, 1, 2)).collect()}
    assert got == {(1, date(2021, 1, 4)): (6, 12), (2, date(2021, 2, 28)): (4, 4), (2, date(2021, 3, 1)): (5.01, 5.01),
                   (2, date(2021, 3, 2)): (18, 18), (2, date(2021, 3, 3)): (6, 6), (2, date(2021, 3, 4)): (24, 24)}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_each_month_against_the_year_before(spark, folder):
    t = Tables(spark, data_dir(folder))
    by_month = {}
    for r in hours_drift.dated_hours(t.attendance, t.employees).collect():
        by_month.setdefault(r.day.year * 12 + r.day.month - 1, []).append(r.hours)
    rows = hours_drift.hours_drift_by_month_job(spark, data_dir(folder)).collect()
    assert len(rows) == len(by_month)
    for r in rows:
        month = int(r.month[:4]) * 12 + int(r.month[5:]) - 1
        now, before = by_month[month], sorted(h for m in range(month - 12, month) for h in by_month.get(m, []))
        assert r.value_rows == len(now)
        if not before:
            assert r[2:] == (None,) * 5
            continue
        for value, low, high in ((r.q1, .24, .26), (r.q3, .74, .76)):
            assert before[int(low * len(before))] <= value <= before[min(len(before) - 1, -int(-high * len(before) // 1))]
        assert r.lower_fence == r.q1 - 3 * (r.q3 - r.q1) and r.upper_fence == r.q3 + 3 * (r.q3 - r.q1)
        assert r.outlier_rows == sum(h < r.lower_fence or h > r.upper_fence for h in now)


def test_fences_of_any_range_from_summaries(spark):
    values = spark.range(1000).selectExpr("date_add(date'2021-01-01', int(id % 10)) as day", "double(id div 10) as hours")
    summaries = summarise(values, "hours", ["day"])
    assert summaries.count() == 10
    row = hours_drift.fences_between(summaries, "2021-01-03", "2021-01-04").first()
    assert abs(row.q1 - 24.5) <= 1 and abs(row.q3 - 74.5) <= 1 and row.upper_fence == row.q3 + 3 * (row.q3 - row.q1)
    assert hours_drift.fences_between(summaries, "2022-01-01", "2022-01-02").first().q1 is None
