"""The holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct non-null holiday dates; a date listed twice, with any kinds, is one row."""
    return holidays.where(F.col("holiday_date").isNotNull()).select("holiday_date").distinct()


def read_holidays_csv(spark: SparkSession, path: str) -> DataFrame:
    """A holiday calendar exported as a one-column CSV of dates without a header.

    The file has no header line, so it is read with ``header=False``: the first
    date is data, not a column name."""
    return (spark.read.schema("holiday_date string").option("header", "false").csv(path)
            .select(F.try_to_date(F.col("holiday_date"), "yyyy-MM-dd").alias("holiday_date"),
                    F.lit(None).cast("string").alias("holiday_kind")))
