"""SQL text shared by the DuckDB statements that state each job's result.

Each job keeps a DuckDB statement beside its code that states its result
independently of the Spark plan; tests run both and compare.  These helpers
spell the exact-arithmetic pieces once: hours and amounts become integers of
one millionth, means are rounded with integer division.
"""

from __future__ import annotations

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def hours_sql(col: str = "hourly_time") -> str:
    """Hours from text: trimmed, and only if a plain decimal number."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '{PLAIN_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def clock_sql(col: str) -> str:
    """Seconds since midnight of an H:mm or H:mm:ss text, else null."""
    pat = "^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"
    h = f"CAST(regexp_extract({col}, '{pat}', 1) AS INTEGER)"
    m = f"CAST(regexp_extract({col}, '{pat}', 2) AS INTEGER)"
    s = f"COALESCE(TRY_CAST(NULLIF(regexp_extract({col}, '{pat}', 4), '') AS INTEGER), 0)"
    return (f"(CASE WHEN regexp_full_match({col}, '{pat}') AND {h} <= 23 AND {m} <= 59 "
            f"AND {s} <= 59 THEN {h} * 3600 + {m} * 60 + {s} END)")


def round2_sql(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


def hours_between_sql(later: str, earlier: str) -> str:
    return f"(round_even(({clock_sql(later)} - {clock_sql(earlier)}) / 36.0, 0) / 100 + 0.0)"


def units_sql(expr: str) -> str:
    """A double as an integer count of millionths."""
    return f"CAST(round(({expr}) * 1000000) AS HUGEINT)"


def round_mean_sql(units_total: str, n: str, digits: int) -> str:
    """Exact ``total / n`` rounded half to even, from a total in millionths."""
    t = f"(abs({units_total}) * {10 ** digits})"
    d = f"(CAST({n} AS HUGEINT) * 1000000)"
    q = f"({t} // {d})"
    r = f"({t} % {d})"
    bump = f"(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN {n} > 0 THEN CAST(sign({units_total}) * ({q} + {bump}) AS DOUBLE)"
            f" / {float(10 ** digits)} + 0.0 END)")


def trunc_mean_sql(units_total: str, n: str) -> str:
    """Exact ``total / n`` truncated toward zero, from a total in millionths."""
    return (f"(CASE WHEN {n} > 0 THEN CAST(sign({units_total}) * (abs({units_total}) // "
            f"(CAST({n} AS HUGEINT) * 1000000)) AS BIGINT) END)")


def iso_date_sql(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(TRY_STRPTIME({col}, '%Y-%m-%d') AS DATE) END)"


def first_token_sql(col: str) -> str:
    return f"NULLIF(regexp_extract({col}, '^\\s*(\\S+)', 1), '')"


def mdy_date_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN TRY_CAST(TRY_STRPTIME({col}, '%m/%d/%Y') AS DATE) END)")


def kept_attendance_sql() -> str:
    """Attendance rows of known employees with 0 <= hours <= 24, with ``hours``."""
    return (f"(SELECT * FROM (SELECT *, {hours_sql()} AS hours FROM attendance WHERE "
            f"employee_no IN (SELECT employee_no FROM employees)) WHERE hours BETWEEN 0 AND 24)")
