"""Watching recorded hours change: each month against the year before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.parsing import parse_hours, parse_iso_date, year_month
from staffline.operators.keys import keep_known_employees
from staffline.operators.sketches import merged_fences, summarise
from staffline.session import stored
from staffline.sources.tables import Tables

MONTHS_BEFORE = 12


def dated_hours(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """``day, hours`` of known employees' records with both readable, whatever the
    hours are; repeated records count each time."""
    rows = attendance.select("employee_no", parse_iso_date(F.col("date")).alias("day"),
                             parse_hours(F.col("hourly_time")).alias("hours"))
    return keep_known_employees(rows.where("day is not null and hours is not null"), employees).select("day", "hours")


def fences_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Quartiles and fences of the hours of all days in a range, from the days' summaries."""
    return merged_fences(summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))), [])


def hours_drift_by_month(values: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per month with values: their number, the quartiles and fences of the twelve
    months before it, null if these had none, and how many values lie outside.

    ``values`` has ``day, hours``; ``summaries`` a sketch of the hours of each ``day``."""
    later = F.explode(F.sequence(F.lit(1), F.lit(MONTHS_BEFORE)))
    fences = merged_fences(
        summaries.select("day", "sketch", later.alias("ahead"))
        .select(year_month(F.add_months("day", F.col("ahead"))).alias("month"), "sketch"), ["month"])
    hours = F.col("hours")
    outside = (hours < F.col("lower_fence")) | (hours > F.col("upper_fence"))
    return (values.select(year_month(F.col("day")).alias("month"), "hours").join(fences, "month", "left")
            .groupBy("month", "q1", "q3", "lower_fence", "upper_fence")
            .agg(F.count(F.lit(1)).alias("value_rows"), F.count_if(outside).alias("outside"))
            .select("month", "value_rows", "q1", "q3", "lower_fence", "upper_fence",
                    F.when(F.col("q1").isNotNull(), F.col("outside")).alias("outlier_rows")))


def hours_drift_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    values = dated_hours(t.attendance, t.employees)
    return hours_drift_by_month(values, stored(summarise(values, "hours", ["day"]), "daily_hours_summaries"))
