"""The hand-built Column rules against plain Python versions, on generated values."""

import random
import re
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from staffline.functions.parsing import clock_seconds, parse_hours
from staffline.functions.rounding import exact_sum, rounded_mean, truncated_mean


def _python_clock(text):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?", text or "")
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    return h * 3600 + mi * 60 + s if h <= 23 and mi <= 59 and s <= 59 else None


def _python_hours(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def _half_even(fr: Fraction, digits: int) -> float:
    scaled = fr * 10 ** digits
    q, r = divmod(abs(scaled.numerator), scaled.denominator)
    if 2 * r > scaled.denominator or (2 * r == scaled.denominator and q % 2 == 1):
        q += 1
    return (q if scaled >= 0 else -q) / 10 ** digits


def test_clock_parser_matches_python(spark):
    rng = random.Random(7)
    pieces = ["0", "1", "7", "08", "12", "23", "24", "99", ":", "::", "5", "59", "60", " ", "a", "-", "+", "123"]
    texts = ["8:05", "08:05:09", "23:59:59", "24:00", "7:5", "07:60", "1:00:60", "12:34:5", "", ":00", "8:00:"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r.t: r.s for r in df.select("t", clock_seconds(F.col("t")).alias("s")).collect()}
    for t, s in got.items():
        assert s == _python_clock(t), t


def test_hours_parser_matches_python(spark):
    rng = random.Random(11)
    pieces = ["8", "0", "24", ".", "5", "e", "E", "-", "+", " ", "\t", "h", "NaN", "1e1", ",", "00"]
    texts = [" 8.50", "1e1", "-0", "8.", ".5", "8h", "N/A", "\\N", "", "NaN", "+7", "1e400"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    for r in df.select("t", parse_hours(F.col("t")).alias("h")).collect():
        assert r.h == _python_hours(r.t), r.t


def test_exact_means_match_fractions(spark):
    rng = random.Random(3)
    rows = []
    for g in range(300):
        n = rng.randint(1, 40)
        # Values in hundredths, chosen so many group means land exactly on a tie.
        base = rng.randint(-2400, 2400)
        rows += [(g, (base + rng.choice([0, 1, -1, 50, -50])) / 100) for _ in range(n)]
    df = spark.createDataFrame(rows, "g long, x double")
    out = df.groupBy("g").agg(exact_sum(F.col("x")).alias("t"), F.count("x").alias("n")).select(
        "g", rounded_mean(F.col("t"), F.col("n"), 2).alias("m2"),
        rounded_mean(F.col("t"), F.col("n"), 0).alias("m0"), truncated_mean(F.col("t"), F.col("n")).alias("tr"))
    by_group = {}
    for g, x in rows:
        by_group.setdefault(g, []).append(Fraction(Decimal(str(x))))
    for r in out.collect():
        vals = by_group[r.g]
        mean = sum(vals) / len(vals)
        assert r.m2 == _half_even(mean, 2)
        assert r.m0 == _half_even(mean, 0)
        assert r.tr == int(mean)


def test_iso_dates_are_exact(spark):
    from staffline.functions.parsing import parse_iso_date
    texts = ["2020-02-29", "2021-02-29", "0000-01-01", "0001-01-01", "2021-1-4", " 2021-01-04", "2021-01-04T", "2021-13-01", "2021-00-10", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_iso_date(F.col("t")).cast("string").alias("d"))
    assert {r.t for r in rows.collect() if r.d} == {"2020-02-29", "0001-01-01"}
