"""Large tables are dealt to tasks of bounded size; rows are made up."""
from staffline.plans import attendance_quality as aq
from staffline.plans import month_panel, presence
from tests.test_workforce import clock, staff, table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_double_punches_are_dealt_by_day_before_grouping(spark):
    rows = table(spark, "attendance", clock(1, 1, "2021-01-04", "8"), clock(1, 1, "2021-01-04", "8"),
                 clock(2, 1, "2021-01-04", "8"), clock(3, 2, "2021-01-04", "8"))
    days = aq.double_punch_days(rows)
    assert "REPARTITION_BY_NUM" in plan(days) and "ENSURE_REQUIREMENTS" not in plan(days)
    assert list(map(tuple, days.collect())) == [(1, "2021-01-04", 2)]


def test_panel_deals_records_by_day_to_bounded_tasks(spark):
    rows = table(spark, "attendance", clock(1, 1, "2021-01-04", "8"))
    assert "REPARTITION_BY_NUM" in plan(month_panel._attendance_days(rows))


def test_presence_deals_stays_by_day_to_bounded_tasks(spark):
    rows = table(spark, "attendance", clock(1, 1, "2021-01-04", "8"))
    assert "REPARTITION_BY_NUM" in plan(presence.presence_hours(rows, staff(spark, 1)))
