"""The employee-month panel; rows are made up."""

import pytest

from staffline.plans import month_panel
from tests.helpers import assert_same_rows, data_dir, duck
from tests.test_workforce import clock, staff, table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_panel_matches_sql_statement(spark, folder):
    base = data_dir(folder)
    assert_same_rows(month_panel.employee_month_panel_job(spark, base), duck(base), month_panel.EMPLOYEE_MONTH_PANEL_SQL)


def test_quiet_months_copies_and_half_absences(spark):
    rows = table(spark, "attendance", clock(1, 1, "2020-11-02", "8.5"), clock(1, 1, "2020-11-02", "8.5"),
                 clock(2, 1, "2020-11-02", "0"), clock(3, 1, "2020-11-03", "0"), clock(4, 1, "2020-11-03", " 0.0"),
                 clock(5, 1, "2020-11-04", "25"), clock(6, 1, "4/11/2020", "8"), clock(7, 2, "2021-05-31", "N/A"),
                 clock(8, 9, "2021-01-04", "8"))
    off = table(spark, "leaves", *({"leave_id": k, "employee_no": 1, "leave_date": day, "leave_type": kind} for k, day, kind in (
        (1, "2021-02-01", "Half Day"), (1, "2021-02-01", "Half Day"), (2, "2021-02-28", "Full Day"), (3, "2021-02-30", "Full Day"))))
    pay = table(spark, "salary", *({"payslip_id": k, "employee_no": who, "pay_month": month, "net_salary": net, "total_earnings": 70.0}
                                   for k, who, month, net in ((1, 1, "2021-02", 0.0), (2, 1, "2021-02", 5.5), (3, 1, "2021-13", 1.0),
                                                              (4, 2, "2021-04", None), (5, 3, None, 9.0))))
    got = month_panel.employee_month_panel(staff(spark, 1, 1, 2, 3), rows.repartition(3), off, pay).collect()
    assert sorted(map(tuple, got)) == [
        (1, "2020-11", 8.5, 1, 0.0, None), (1, "2020-12", 0.0, 0, 0.0, None), (1, "2021-01", 0.0, 0, 0.0, None),
        (1, "2021-02", 0.0, 0, 1.5, 75.5), (2, "2021-04", 0.0, 0, 0.0, None), (2, "2021-05", 0.0, 0, 0.0, None)]


def test_stored_panel_is_split_by_year(spark, tmp_path):
    panel = spark.createDataFrame([(k, f"{2019 + k % 3}-05", 1.0, 0, 0.0, None) for k in range(30)],
                                  "employee_no long, month string, worked_hours double, absent_days long, leave_days double, net_pay double")
    back = month_panel.write_month_panel(panel, str(tmp_path / "panel"))
    assert back.schema == panel.schema and sorted(back.collect()) == sorted(panel.collect())
    assert sorted(p.name for p in (tmp_path / "panel").glob("year=*")) == ["year=2019", "year=2020", "year=2021"]
