"""Hand-worked cases on small rows built here, odd ones included."""


from staffline.plans import attendance as att
from staffline.plans import employees as emp
from staffline.plans import leave as lv
from staffline.plans import payroll as pay
from staffline.sources.tables import (ATTENDANCE_SCHEMA, EMPLOYEES_SCHEMA, LEAVES_SCHEMA,
                                      SALARY_SCHEMA)


def _employees(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(EMPLOYEES_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[f] for f in EMPLOYEES_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, EMPLOYEES_SCHEMA)


def _staff(spark):
    return _employees(spark, [{"employee_no": n, "employee_code": f"E{n}", "name": "x",
                               "designation_id": 1} for n in (1, 2, 3)])


def test_attendance_case(spark):
    shift = ("08:00:00", "17:00:00")
    rows = [
        (1, 1, "A", "8.5", "08:15:00", "16:45:00"),
        (2, 1, "B", "9", "07:51:00", "17:45:00"),
        (3, 1, "C", "0", "00:00:00", "00:00:00"),
        (4, 1, "D", "30", "08:00:00", "17:00:00"),
        (5, 1, "E", "\\N", "08:00:00", "17:00:00"),
        (6, 2, "A", "0", "00:00:00", "00:00:00"),
        (7, 3, "A", "24", "08:00:00", "01:30:00"),
        (8, 99, "A", "8", "08:00:00", "17:00:00"),
    ]
    df = spark.createDataFrame(
        [(i, e, "2021-01-04", "2021-01-04", p, h, a, b, *shift) for i, e, p, h, a, b in rows],
        ATTENDANCE_SCHEMA)
    got = {r.employee_no: r for r in att.attendance_summary(df, _staff(spark)).collect()}
    assert set(got) == {1, 3}
    one, three = got[1], got[3]
    assert (one.average_work_time, one.average_late_hours, one.average_leave_early_hours) == (8.75, 0.05, -0.25)
    assert one.project_codes == ["A", "B", "C"] and one.absent_count == 1
    assert (three.average_work_time, three.average_late_hours, three.average_leave_early_hours) == (24.0, 0.0, 15.5)
    assert three.project_codes == ["A"] and three.absent_count == 0
    sets = {r.employee_no: r.project_codes for r in att.employee_project_sets(df, _staff(spark)).collect()}
    assert sets[2] == ["A"]


def test_odd_hours_and_clock_texts(spark):
    # Made-up junk of the kind keyed into hours and clock fields.
    rows = [(1, " 8.50\t", "8:05", "17:00"), (2, "1e1", "8:5", "17:00:00"), (3, "+7", "24:00", "17:00"),
            (4, "8h", "08:00:00", "17:00"), (5, "-0", "08:00:00", "17:00"), (6, "NaN", "x", "y")]
    df = spark.createDataFrame(
        [(i, 1, "2021-01-04", None, "A", h, a, b, "08:00:00", "17:00:00") for i, h, a, b in rows],
        ATTENDANCE_SCHEMA)
    out = {r.id: r for r in att.with_punctuality(att.with_hours(df)).collect()}
    assert [out[i].hours for i in range(1, 7)] == [8.5, 10.0, 7.0, None, 0.0, None]
    assert out[1].late_hours == 0.08 and out[1].leave_early_hours == 0.0
    assert out[2].late_hours is None and out[3].late_hours is None and out[6].leave_early_hours is None


def test_salary_case(spark):
    amounts = [(50000, 5000, 45000), (50000, 5000, 45999.5), (50000, 5000, 46000),
               (50000, 5000, 0), (0, 5000, 20000), (0, 0, 0)]
    cols = SALARY_SCHEMA.fieldNames()
    rows = []
    for i, (g, d, n) in enumerate(amounts):
        r = dict.fromkeys(cols)
        r.update(payslip_id=i, employee_no=1, pay_month="2021-01", total_earnings=float(g),
                 total_deduction=float(d), net_salary=float(n))
        rows.append(tuple(r[c] for c in cols))
    df = spark.createDataFrame(rows, SALARY_SCHEMA)
    assert [r.average_salary for r in pay.salary_summary(df, _staff(spark)).collect()] == [40249]
    assert [r.payslip_id for r in pay.payslip_anomalies(df).collect()] == [2]


def test_leave_case(spark):
    rows = [("2021-01-09 08:00", "Full Day", "Anual", "Personal"),
            ("2021-01-10 23:59", "Full Day", "Casual", "\\N"),
            ("2021-01-11 08:00", "Half Day", "Anual", None),
            ("2022-09-02 08:00", "Full Day", "Annual", "Dentist"),
            ("2022-09-03 08:00", "Full Day", "Casual", ".")]
    df = spark.createDataFrame([(i, 1, "2021-01-10", a, t, k, m) for i, (a, t, k, m) in enumerate(rows)],
                               LEAVES_SCHEMA)
    s = lv.leave_summary(df, _staff(spark)).collect()
    assert [(r.half_day_count, r.full_day_count, r.anual_count, r.casual_count) for r in s] == [(1, 1, 1, 0)]
    days = {r.leave_id: r.days_between for r in lv.leave_notice_days(df, _staff(spark)).collect()}
    assert days == {0: -1, 1: 0, 2: 1, 3: 600, 4: 601}
    flags = {r.leave_id: r.reason_provided for r in lv.leave_reason_flags(df, _staff(spark)).collect()}
    assert flags == {0: "1", 1: "0", 2: "0", 3: "Dentist", 4: "1"}


def test_title_and_exit_cases(spark):
    rows = [
        {"employee_no": 1, "gender": "Male", "title": "Ms", "status": "Active",
         "date_resigned": "6/30/2021", "inactive_date": "0000-00-00"},
        {"employee_no": 2, "gender": "Female", "title": "Single", "status": "Inactive",
         "date_resigned": "0000-00-00", "inactive_date": "7/15/2021"},
        {"employee_no": 3, "gender": "Female", "title": "Married", "status": "Inactive",
         "date_resigned": "6/30/2021", "inactive_date": "0000-00-00"},
        {"employee_no": 4, "gender": None, "title": "Ms", "status": "Inactive",
         "date_resigned": "0000-00-00", "inactive_date": "0000-00-00"},
        {"employee_no": 5, "gender": "male", "title": None, "status": "Inactive",
         "date_resigned": "\\N", "inactive_date": "0000-00-00"},
        {"employee_no": 6, "gender": "Male", "title": None, "status": None,
         "date_resigned": "6/30/2021", "inactive_date": "7/15/2021"},
    ]
    df = _employees(spark, rows)
    titles = {r.employee_no: r.title for r in emp.employee_title_fix(df).collect()}
    assert titles == {1: "Mr", 2: "Miss", 3: "Ms", 4: "Ms", 5: None, 6: "Mr"}
    ex = {r.employee_no: (r.status, r.date_resigned, r.inactive_date)
          for r in emp.employee_exit_reconcile(df).collect()}
    assert ex[1] == ("Active", "\\N", "\\N")
    assert ex[2] == ("Inactive", "7/15/2021", "7/15/2021")
    assert ex[3] == ("Inactive", "6/30/2021", "6/30/2021")
    assert ex[4] == ("Active", "\\N", "\\N")
    assert ex[5] == ("Inactive", "\\N", "\\N")
    assert ex[6] == (None, "6/30/2021", "7/15/2021")


def test_imputation_case(spark):
    donors = [{"employee_no": 10 + i, "gender": "Male", "status": "Active",
               "marital_status": "Married" if i == 0 else "Single",
               "year_of_birth": str(1980 + i), "date_joined": "1/1/2010",
               "date_resigned": "0000-00-00", "inactive_date": "0000-00-00"} for i in range(10)]
    resigned = [{"employee_no": 30 + i, "gender": "Male", "status": "Inactive", "marital_status": "Married",
                 "year_of_birth": "1950", "date_joined": "1/1/2015", "date_resigned": "6/30/2021",
                 "inactive_date": "7/15/2021"} for i in range(2)]
    receiver = [{"employee_no": 99, "gender": "Male", "status": "Active", "marital_status": None,
                 "year_of_birth": "'0000'", "date_joined": "1/1/2015",
                 "date_resigned": "0000-00-00", "inactive_date": "0000-00-00"}]
    df = _employees(spark, donors + resigned + receiver)
    by = emp.birth_year_knn_impute(df).collect()
    assert [(r.employee_no, r.imputed_birth_year) for r in by] == [(99, 1984)]
    ms = emp.marital_status_knn_impute(df).collect()
    assert [(r.employee_no, r.marital_score, r.marital_status) for r in ms] == [(99, 0.1, "Married")]
    strict = emp.marital_status_knn_impute(df, married_threshold=0.5).collect()
    assert strict[0].marital_status == "Single"
    clean = {r.employee_no: r for r in emp.clean_employees(df).collect()}
    assert clean[99].year_of_birth == 1984 and clean[99].marital_status == "Married"
    assert clean[10].year_of_birth == 1980 and clean[10].marital_status == "Married"
    assert "name" not in emp.clean_employees(df).columns


def test_imputation_matches_brute_force_on_repartitioned_input(spark):
    from tests.helpers import data_dir
    from staffline.sources.tables import Tables
    e = Tables(spark, data_dir("sf0.01")).employees
    a = sorted(emp.birth_year_knn_impute(e).collect())
    b = sorted(emp.birth_year_knn_impute(e.repartition(7, "name")).collect())
    assert a == b


def test_optional_switches(spark):
    rows = [{"employee_no": 1, "gender": "Female", "title": "Mr", "marital_status": "Single",
             "year_of_birth": "1980", "date_joined": "1/1/2010", "status": "Active"},
            {"employee_no": 1, "gender": "Female", "title": "Mr", "marital_status": "Single",
             "year_of_birth": "1980", "date_joined": "1/1/2010", "status": "Active"},
            {"employee_no": 2, "gender": "Female", "title": "Miss", "marital_status": "Married",
             "year_of_birth": "1981", "date_joined": "1/1/2011", "status": "Active"}]
    df = _employees(spark, rows)
    plain = emp.clean_employees(df)
    assert plain.count() == 3
    assert sorted(r.title for r in plain.collect()) == ["Miss", "Mr", "Mr"]
    fixed = emp.clean_employees(df, dedupe=True, title_from_marital_status=True)
    assert sorted((r.employee_no, r.title) for r in fixed.collect()) == [(1, "Miss"), (2, "Ms")]
    att_rows = spark.createDataFrame(
        [(1, 2, "2021-01-04", None, "A", "0", None, None, "08:00:00", "17:00:00")], ATTENDANCE_SCHEMA)
    assert att.attendance_summary(att_rows, _staff(spark)).count() == 0
    kept = att.attendance_summary(att_rows, _staff(spark), keep_absent_only=True).collect()
    assert [(r.employee_no, r.absent_count, r.average_work_time) for r in kept] == [(2, 1, None)]


def test_reporting_chains(spark):
    # 1 -> 2 -> 3 -> 2 loops; 4 -> 5 and 5 is not on the staff master;
    # 6 has two rows with different managers (the smaller, 1, counts); 7 has none.
    links = [(1, 2), (2, 3), (3, 2), (4, 5), (6, 9), (6, 1), (7, None)]
    df = _employees(spark, [{"employee_no": e, "reporting_emp_1": m, "employee_code": "E",
                             "name": "x", "designation_id": 1} for e, m in links])
    got = {r.employee_no: (r.depth, r.top_manager, r.in_cycle)
           for r in emp.reporting_chain_depth(df).collect()}
    assert got == {1: (2, 3, True), 2: (1, 3, True), 3: (1, 2, True), 4: (1, 5, False),
                   6: (3, 3, True), 7: (0, None, False)}
