"""Key checks between the fact tables and the staff master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "employee_no"


def keep_known_employees(fact: DataFrame, employees: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``fact`` whose key is in the staff master (a semi join).

    Spark broadcasts the staff master when its size estimate is under the
    broadcast threshold and sort-merges otherwise; adaptive execution splits a
    hot key such as a shared badge number."""
    return fact.join(employees.select(key), on=key, how="left_semi")


def drop_known_employees(fact: DataFrame, employees: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``fact`` whose key the staff master lacks (an anti join)."""
    return fact.join(employees.select(key), on=key, how="left_anti")


def orphan_key_counts(fact: DataFrame, employees: DataFrame, source: str,
                      key: str = KEY) -> DataFrame:
    """Per key missing from the staff master: how many rows of ``fact`` carry it.

    The fact table is counted per key first (map-side partial counts), so the
    anti join sees one row per key instead of one per record."""
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return (drop_known_employees(counts, employees, key)
            .select(F.lit(source).alias("source"), F.col(key).alias("employee_no"), "row_count"))


def keys_without_rows(employees: DataFrame, fact: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct staff keys that occur in no row of ``fact``.  The keys of
    ``fact`` are made distinct first, so a key with many rows counts once."""
    return (employees.select(key).distinct()
            .join(fact.select(key).distinct(), on=key, how="left_anti"))
