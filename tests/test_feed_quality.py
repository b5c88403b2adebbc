"""The feed report notices rows that share an id but are no copies."""

from staffline.plans.feed_quality import table_checks
from tests.test_workforce import staff, table


def test_only_whole_rows_repeat(spark):
    rows = table(spark, "leaves", {"leave_id": 1, "employee_no": 1, "leave_type": "x"}, {"leave_id": 1, "employee_no": 1, "apply_type": "x"},
                 {"leave_id": 2, "employee_no": 9}, {"leave_id": 2, "employee_no": 9})
    got = {r.check_name: r.row_count for r in table_checks("leaves", rows, staff(spark, 1)).collect()}
    assert got == {"rows": 4, "repeated_rows": 1, "orphan_rows": 2}
