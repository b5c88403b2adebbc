"""The staff master: title and exit-date repair, imputation features,
nearest-neighbour imputation of birth year and marital status, repeated and
conflicting records, the reporting hierarchy, headcount and attrition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.employees import impute_features, normalize_title, reconcile_exit
from staffline.functions.parsing import parse_mdy_date
from staffline.functions.rounding import half_even_whole
from staffline.operators.knn import neighbour_totals
from staffline.plans import sql_helpers as q
from staffline.sources.tables import Tables

FEATURES = ["gender_code", "marital_code", "year_joined", "year_resigned", "birth_year"]
NEIGHBOURS = 10
DROPPED_COLUMNS = ["employee_code", "name", "religion_id", "designation_id",
                   "reporting_emp_1", "reporting_emp_2"]


def employee_title_fix(employees: DataFrame) -> DataFrame:
    return employees.select("employee_no", F.col("title").alias("title_before"),
                            normalize_title(F.col("gender"), F.col("title")).alias("title"))


def employee_exit_reconcile(employees: DataFrame) -> DataFrame:
    return reconcile_exit(employees).select("employee_no", "status", "date_resigned", "inactive_date")


def employee_impute_features(employees: DataFrame) -> DataFrame:
    return impute_features(reconcile_exit(employees)).select("employee_no", *FEATURES)


def _neighbours(employees: DataFrame, target: str, exact: bool = True) -> DataFrame:
    rows = employee_impute_features(employees)
    return neighbour_totals(rows, target, FEATURES, "employee_no", k=NEIGHBOURS, exact=exact)


def birth_year_knn_impute(employees: DataFrame, exact: bool = True) -> DataFrame:
    """Per row without a birth year: the mean birth year of its ten nearest
    employees, rounded half to even to a whole year."""
    nb = _neighbours(employees, "birth_year", exact)
    return nb.select("employee_no",
                     half_even_whole(F.col("nb_total"), F.col("nb_n")).alias("imputed_birth_year"))


def marital_status_knn_impute(employees: DataFrame, married_threshold: float = 0.0,
                              exact: bool = True) -> DataFrame:
    """Per row without a mapped marital status: the mean marital code of its ten
    nearest employees, and 'Married' when that score exceeds the threshold
    (by default any married neighbour makes the result 'Married')."""
    nb = _neighbours(employees, "marital_code", exact)
    score = F.col("nb_total").cast("double") / F.col("nb_n")
    return nb.select("employee_no", score.alias("marital_score"),
                     F.when(score > married_threshold, "Married").otherwise("Single")
                     .alias("marital_status"))


def clean_employees(employees: DataFrame, married_threshold: float = 0.0,
                    exact: bool = True, dedupe: bool = False,
                    title_from_marital_status: bool = False) -> DataFrame:
    """The cleaned staff master, one row per input row: identifying columns
    dropped, title repaired, status and exit dates reconciled, birth year and
    marital status filled by nearest-neighbour imputation.

    Known birth years and mapped marital statuses are kept; the imputed ones
    come from matching each row's own features, so repeated rows stay
    repeated.  ``dedupe=True`` removes exact repeated rows first, and
    ``title_from_marital_status=True`` applies the female title rules to the
    marital status instead of the title field."""
    if dedupe:
        employees = employees.distinct()
    basis = F.col("marital_status") if title_from_marital_status else None
    rows = impute_features(reconcile_exit(employees)).withColumn(
        "title", normalize_title(F.col("gender"), F.col("title"), basis))
    by = neighbour_totals(rows.select("employee_no", *FEATURES), "birth_year", FEATURES,
                          "employee_no", k=NEIGHBOURS, exact=exact)
    ms = neighbour_totals(rows.select("employee_no", *FEATURES), "marital_code", FEATURES,
                          "employee_no", k=NEIGHBOURS, exact=exact)
    by_answers = by.select(*FEATURES, half_even_whole(F.col("nb_total"), F.col("nb_n"))
                           .alias("_by")).dropDuplicates(FEATURES)
    ms_answers = ms.select(*FEATURES, (F.col("nb_total").cast("double") / F.col("nb_n"))
                           .alias("_ms")).dropDuplicates(FEATURES)

    def attach(df: DataFrame, answers: DataFrame) -> DataFrame:
        cond = None
        for f in FEATURES:
            c = df[f].eqNullSafe(answers[f])
            cond = c if cond is None else cond & c
        return df.join(answers, cond, "left").select(df["*"], *[c for c in answers.columns
                                                                 if c.startswith("_")])

    out = attach(attach(rows, by_answers), ms_answers)
    year = F.coalesce(F.col("birth_year").cast("long"), F.col("_by"))
    marital = (F.when(F.col("marital_code") == 1, "Married")
               .when(F.col("marital_code") == 0, "Single")
               .when(F.col("_ms") > married_threshold, "Married")
               .when(F.col("_ms").isNotNull(), "Single"))
    keep = [c for c in employees.columns if c not in DROPPED_COLUMNS]
    return out.withColumns({"year_of_birth": year, "marital_status": marital}).select(*keep)


def employees_deduplicated(employees: DataFrame) -> DataFrame:
    return employees.distinct()


def duplicate_employee_rows(employees: DataFrame) -> DataFrame:
    return (employees.groupBy(*employees.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("employee_no", "copies"))


def conflicting_employee_records(employees: DataFrame) -> DataFrame:
    return (employees.distinct().groupBy("employee_no").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


def manager_span(employees: DataFrame) -> DataFrame:
    """Per first-line manager: distinct direct reports and whether the manager
    is on the staff master."""
    spans = (employees.where(F.col("reporting_emp_1").isNotNull())
             .groupBy(F.col("reporting_emp_1").alias("manager_no"))
             .agg(F.count_distinct("employee_no").alias("direct_reports")))
    staff = employees.select(F.col("employee_no").alias("manager_no")).distinct().withColumn(
        "_known", F.lit(True))
    return spans.join(staff, "manager_no", "left").select(
        "manager_no", "direct_reports", F.coalesce("_known", F.lit(False)).alias("manager_known"))


def headcount_by_month(employees: DataFrame, first_month: str = "2019-01",
                       last_month: str = "2023-06") -> DataFrame:
    """Distinct employees on the books at each month end.

    A row is on the books at a month end when it joined on or before that day
    and its exit day is none or after it, i.e. from its joining month to the
    month before its exit month.  Each row expands to those months (at most
    the length of the reporting period), so no employee-by-month product is
    formed."""
    rows = reconcile_exit(employees).select(
        "employee_no", parse_mdy_date(F.col("date_joined")).alias("joined"),
        F.when(F.col("date_resigned") == "\\N", F.lit(None).cast("date"))
        .otherwise(parse_mdy_date(F.col("date_resigned"))).alias("exit"),
        (F.col("date_resigned") == "\\N").alias("_open"))
    rows = rows.where(F.col("joined").isNotNull() & (F.col("_open") | F.col("exit").isNotNull()))
    start = F.to_date(F.lit(first_month + "-01"))
    end = F.to_date(F.lit(last_month + "-01"))
    first = F.greatest(F.trunc("joined", "month"), start)
    last = F.least(F.when(F.col("_open"), end).otherwise(F.add_months(F.trunc("exit", "month"), -1)), end)
    months = rows.where(first <= last).select(
        "employee_no", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    counts = months.groupBy("m").agg(F.count_distinct("employee_no").alias("headcount"))
    spine = employees.sparkSession.range(1).select(
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return spine.join(counts, "m", "left").select(
        F.date_format("m", "yyyy-MM").alias("month"),
        F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"))


def attrition_by_year(employees: DataFrame) -> DataFrame:
    rows = reconcile_exit(employees).where(~F.col("status").eqNullSafe("Active")).withColumn(
        "exit", parse_mdy_date(F.col("date_resigned"))).where(F.col("exit").isNotNull())
    return rows.groupBy(F.year("exit").alias("year")).agg(
        F.count_distinct("employee_no").alias("leavers"))


def _e(spark, base_dir):
    return Tables(spark, base_dir).employees


def employee_title_fix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_title_fix(_e(spark, base_dir))


def employee_exit_reconcile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_exit_reconcile(_e(spark, base_dir))


def employee_impute_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_impute_features(_e(spark, base_dir))


def birth_year_knn_impute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return birth_year_knn_impute(_e(spark, base_dir))


def marital_status_knn_impute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return marital_status_knn_impute(_e(spark, base_dir))


def clean_employees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_employees(_e(spark, base_dir))


def approx_knn_impute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth year and marital status from a single-round grid search."""
    emp = _e(spark, base_dir)
    by = birth_year_knn_impute(emp, exact=False).withColumn("target", F.lit("birth_year"))
    ms = marital_status_knn_impute(emp, exact=False).withColumn("target", F.lit("marital_status"))
    return by.select("employee_no", "target", F.col("imputed_birth_year").cast("double").alias("value"),
                     F.lit(None).cast("string").alias("label")).unionByName(
        ms.select("employee_no", "target", F.col("marital_score").alias("value"),
                  F.col("marital_status").alias("label")))


def employees_deduplicated_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return employees_deduplicated(_e(spark, base_dir))


def duplicate_employee_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_employee_rows(_e(spark, base_dir))


def conflicting_employee_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conflicting_employee_records(_e(spark, base_dir))


def manager_span_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return manager_span(_e(spark, base_dir))


def headcount_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return headcount_by_month(_e(spark, base_dir))


def attrition_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrition_by_year(_e(spark, base_dir))


Z = "'0000-00-00'"
N = "chr(92) || 'N'"
RECONCILED = f"""(SELECT * REPLACE (
    CASE WHEN status IS NOT DISTINCT FROM 'Active' THEN status
         WHEN date_resigned IS NOT DISTINCT FROM {Z} AND inactive_date IS NOT DISTINCT FROM {Z} THEN 'Active'
         ELSE status END AS status,
    CASE WHEN status IS NOT DISTINCT FROM 'Active' THEN {N}
         WHEN date_resigned IS NOT DISTINCT FROM {Z} AND inactive_date IS DISTINCT FROM {Z} THEN inactive_date
         WHEN inactive_date IS NOT DISTINCT FROM {Z} AND date_resigned IS DISTINCT FROM {Z} THEN date_resigned
         WHEN date_resigned IS NOT DISTINCT FROM {Z} AND inactive_date IS NOT DISTINCT FROM {Z} THEN {N}
         ELSE date_resigned END AS date_resigned,
    CASE WHEN status IS NOT DISTINCT FROM 'Active' THEN {N}
         WHEN date_resigned IS NOT DISTINCT FROM {Z} AND inactive_date IS DISTINCT FROM {Z} THEN inactive_date
         WHEN inactive_date IS NOT DISTINCT FROM {Z} AND date_resigned IS DISTINCT FROM {Z} THEN date_resigned
         WHEN date_resigned IS NOT DISTINCT FROM {Z} AND inactive_date IS NOT DISTINCT FROM {Z} THEN {N}
         ELSE inactive_date END AS inactive_date)
  FROM employees)"""


def _int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '^[+-]?[0-9]+$') THEN TRY_CAST({expr} AS INTEGER) END)"


FEATURES_SQL = f"""(SELECT *,
    CASE gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 END AS gender_code,
    CASE marital_status WHEN 'Single' THEN 0 WHEN 'Married' THEN 1 END AS marital_code,
    {_int_sql('right(date_joined, 4)')} AS year_joined,
    CASE WHEN date_resigned = {N} THEN 0 ELSE {_int_sql('right(date_resigned, 4)')} END AS year_resigned,
    CASE WHEN year_of_birth <> chr(39) || '0000' || chr(39) THEN {_int_sql('year_of_birth')} END AS birth_year
  FROM {RECONCILED})"""

EMPLOYEE_TITLE_FIX_SQL = """
SELECT employee_no, title AS title_before,
       CASE WHEN gender = 'Male' THEN 'Mr'
            WHEN gender = 'Female' AND title = 'Single' THEN 'Miss'
            WHEN gender = 'Female' AND title = 'Married' THEN 'Ms' ELSE title END AS title
FROM employees
"""

EMPLOYEE_EXIT_RECONCILE_SQL = f"SELECT employee_no, status, date_resigned, inactive_date FROM {RECONCILED}"

EMPLOYEE_IMPUTE_FEATURES_SQL = f"""
SELECT employee_no, gender_code, marital_code, year_joined, year_resigned, birth_year FROM {FEATURES_SQL}
"""


def _brute_force_knn_sql(target: str, source: str | None = None) -> str:
    """All receiver-donor pairs ranked; fine as a check on small tables."""
    source = FEATURES_SQL if source is None else source
    others = [f for f in FEATURES if f != target]
    shared = " + ".join(f"(CASE WHEN r.{f} IS NOT NULL AND d.{f} IS NOT NULL THEN 1 ELSE 0 END)"
                        for f in others)
    sq = " + ".join(f"COALESCE((r.{f} - d.{f}) * (r.{f} - d.{f}), 0)" for f in others)
    return f"""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM {source}),
r AS (SELECT * FROM f WHERE {target} IS NULL),
d AS (SELECT * FROM f WHERE {target} IS NOT NULL),
p AS (SELECT r.rid, r.employee_no, d.employee_no AS d_no, d.{target} AS t,
             CAST(({sq}) AS DOUBLE) * 5 / ({shared}) AS dist
      FROM r JOIN d ON ({shared}) > 0),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY dist, d_no, t) AS rn FROM p)
      WHERE rn <= 10),
a AS (SELECT rid, sum(t) AS tot, count(*) AS n FROM k GROUP BY rid),
g AS (SELECT sum({target}) AS tot, count({target}) AS n FROM d)
SELECT r.employee_no, {", ".join("r." + f for f in FEATURES)},
       COALESCE(a.tot, g.tot) AS tot, COALESCE(a.n, g.n) AS n
FROM r LEFT JOIN a USING (rid), g"""


BIRTH_YEAR_KNN_ANSWERS_SQL = f"""
SELECT employee_no, {", ".join(FEATURES)}, CAST(round_even(CAST(tot AS DOUBLE) / n, 0) AS BIGINT) AS imputed_birth_year
FROM ({_brute_force_knn_sql('birth_year')})
"""

MARITAL_STATUS_KNN_ANSWERS_SQL = f"""
SELECT employee_no, {", ".join(FEATURES)}, CAST(tot AS DOUBLE) / n AS marital_score,
       CASE WHEN CAST(tot AS DOUBLE) / n > 0 THEN 'Married' ELSE 'Single' END AS marital_status
FROM ({_brute_force_knn_sql('marital_code')})
"""

BIRTH_YEAR_KNN_IMPUTE_SQL = f"SELECT employee_no, imputed_birth_year FROM ({BIRTH_YEAR_KNN_ANSWERS_SQL})"

MARITAL_STATUS_KNN_IMPUTE_SQL = (f"SELECT employee_no, marital_score, marital_status "
                                 f"FROM ({MARITAL_STATUS_KNN_ANSWERS_SQL})")

EMPLOYEES_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM employees"

_EMPLOYEE_COLUMNS = ", ".join(["employee_no", "employee_code", "name", "religion_id", "designation_id",
                               "reporting_emp_1", "reporting_emp_2", "title", "gender",
                               "marital_status", "year_of_birth", "date_joined", "date_resigned",
                               "inactive_date", "status"])
DUPLICATE_EMPLOYEE_ROWS_SQL = f"""
SELECT employee_no, count(*) AS copies FROM employees GROUP BY {_EMPLOYEE_COLUMNS} HAVING count(*) >= 2
"""

CONFLICTING_EMPLOYEE_RECORDS_SQL = """
SELECT employee_no, count(*) AS versions FROM (SELECT DISTINCT * FROM employees)
GROUP BY employee_no HAVING count(*) >= 2
"""

MANAGER_SPAN_SQL = """
SELECT reporting_emp_1 AS manager_no, count(DISTINCT employee_no) AS direct_reports,
       reporting_emp_1 IN (SELECT employee_no FROM employees) AS manager_known
FROM employees WHERE reporting_emp_1 IS NOT NULL GROUP BY reporting_emp_1
"""

HEADCOUNT_BY_MONTH_SQL = f"""
WITH r AS (SELECT employee_no, {q.mdy_date_sql('date_joined')} AS j,
                  CASE WHEN date_resigned = {N} THEN NULL ELSE {q.mdy_date_sql('date_resigned')} END AS x,
                  date_resigned = {N} AS open FROM {RECONCILED}),
v AS (SELECT * FROM r WHERE j IS NOT NULL AND (open OR x IS NOT NULL)),
m AS (SELECT CAST(d AS DATE) AS month_start, CAST(last_day(d) AS DATE) AS month_end
      FROM range(DATE '2019-01-01', DATE '2023-07-01', INTERVAL 1 MONTH) t(d))
SELECT strftime(month_start, '%Y-%m') AS month,
       count(DISTINCT v.employee_no) AS headcount
FROM m LEFT JOIN v ON v.j <= m.month_end AND (v.open OR v.x > m.month_end)
GROUP BY month_start
"""

ATTRITION_BY_YEAR_SQL = f"""
SELECT CAST(year(x) AS INTEGER) AS year, count(DISTINCT employee_no) AS leavers
FROM (SELECT employee_no, {q.mdy_date_sql('date_resigned')} AS x FROM {RECONCILED}
      WHERE status IS DISTINCT FROM 'Active')
WHERE x IS NOT NULL GROUP BY year(x)
"""


def reporting_chain_depth(employees: DataFrame) -> DataFrame:
    from staffline.operators.hierarchy import reporting_chains
    return reporting_chains(employees)


def reporting_chain_depth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reporting_chain_depth(_e(spark, base_dir))


REPORTING_CHAIN_DEPTH_SQL = """
WITH RECURSIVE links AS (SELECT employee_no AS node, min(reporting_emp_1) AS nxt FROM employees GROUP BY employee_no),
walk(employee_no, cur, depth, top_manager, path) AS (
  SELECT node, node, 0, CAST(NULL AS BIGINT), [node] FROM links
  UNION ALL
  SELECT w.employee_no, l.nxt, w.depth + 1, l.nxt, list_append(w.path, l.nxt)
  FROM walk w JOIN links l ON l.node = w.cur
  WHERE l.nxt IS NOT NULL AND NOT list_contains(w.path, l.nxt)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_no ORDER BY depth DESC) AS rn
                        FROM walk) WHERE rn = 1)
SELECT last.employee_no, CAST(depth AS INTEGER) AS depth, top_manager,
       COALESCE(list_contains(path, l.nxt), false) AS in_cycle
FROM last LEFT JOIN links l ON l.node = last.cur
"""


def knn_holdout_eval(rows: DataFrame, held_out: str = "held_out") -> DataFrame:
    """How well nearest-neighbour imputation recovers known birth years.

    ``rows`` are imputation-feature rows (see ``employee_impute_features``)
    with a boolean column ``held_out`` marking rows whose known birth year is
    hidden.  Hidden rows are imputed by the usual rules from every row that
    still has a birth year; the result is one row with the number of hidden
    rows, the mean absolute error and the share imputed exactly."""
    others = [f for f in FEATURES if f != "birth_year"]
    hidden_flag = F.coalesce(F.col(held_out), F.lit(False)) & F.col("birth_year").isNotNull()
    masked = rows.withColumns({
        "_true": F.when(hidden_flag, F.col("birth_year")),
        "birth_year": F.when(hidden_flag, F.lit(None).cast("int")).otherwise(F.col("birth_year"))})
    nb = neighbour_totals(masked.select("employee_no", *FEATURES), "birth_year", FEATURES,
                          "employee_no", k=NEIGHBOURS)
    answers = (nb.select(*others, half_even_whole(F.col("nb_total"), F.col("nb_n")).alias("_imputed"))
               .dropDuplicates(others))
    hidden = masked.where(F.col("_true").isNotNull())
    cond = None
    for f in others:
        c = hidden[f].eqNullSafe(answers[f])
        cond = c if cond is None else cond & c
    scored = hidden.join(answers, cond, "left").select("_true", "_imputed")
    err = F.abs(F.col("_imputed") - F.col("_true"))
    return scored.agg(F.count(F.lit(1)).alias("held_out"),
                      (F.sum(err).cast("double") / F.count(F.lit(1))).alias("mae"),
                      (F.count_if(err == 0).cast("double") / F.count(F.lit(1))).alias("exact_share"))
