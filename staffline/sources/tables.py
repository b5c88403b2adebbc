"""Declared schemas of the HR tables and a reader that applies them.

Every table is read with its declared schema rather than an inferred one, so
a feed that changes type fails loudly instead of silently changing results.
Text fields stay text: raw exports mix numbers, sentinels and junk in them and
the cleaning rules in ``staffline.functions`` decide what they mean.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EMPLOYEES_SCHEMA = _schema(
    ("employee_no", LongType()), ("employee_code", StringType()), ("name", StringType()),
    ("religion_id", LongType()), ("designation_id", LongType()),
    ("reporting_emp_1", LongType()), ("reporting_emp_2", LongType()),
    ("title", StringType()), ("gender", StringType()), ("marital_status", StringType()),
    ("year_of_birth", StringType()), ("date_joined", StringType()),
    ("date_resigned", StringType()), ("inactive_date", StringType()), ("status", StringType()),
)

ATTENDANCE_SCHEMA = _schema(
    ("id", LongType()), ("employee_no", LongType()), ("date", StringType()),
    ("out_date", StringType()), ("project_code", StringType()), ("hourly_time", StringType()),
    ("in_time", StringType()), ("out_time", StringType()),
    ("shift_start", StringType()), ("shift_end", StringType()),
)

SALARY_SCHEMA = _schema(
    ("payslip_id", LongType()), ("employee_no", LongType()), ("pay_month", StringType()),
    ("basic_salary", DoubleType()), ("fixed_allowance", DoubleType()),
    ("overtime_pay", DoubleType()), ("total_earnings", DoubleType()),
    ("epf_employee", DoubleType()), ("income_tax", DoubleType()),
    ("loan_recovery", DoubleType()), ("total_deduction", DoubleType()),
    ("net_salary", DoubleType()), ("pay_mode", StringType()),
)

LEAVES_SCHEMA = _schema(
    ("leave_id", LongType()), ("employee_no", LongType()), ("leave_date", StringType()),
    ("applied_date", StringType()), ("leave_type", StringType()),
    ("apply_type", StringType()), ("remarks", StringType()),
)

HOLIDAYS_SCHEMA = _schema(("holiday_date", DateType()), ("holiday_kind", StringType()))

PAY_COMPONENTS_SCHEMA = _schema(
    ("category", LongType()), ("component_name", StringType()), ("column_name", StringType()),
)

LEAVE_ENTITLEMENTS_SCHEMA = _schema(
    ("designation_id", LongType()), ("leave_year", StringType()),
    ("annual_days", DoubleType()), ("casual_days", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "employees": EMPLOYEES_SCHEMA,
    "attendance": ATTENDANCE_SCHEMA,
    "salary": SALARY_SCHEMA,
    "leaves": LEAVES_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "pay_components": PAY_COMPONENTS_SCHEMA,
    "leave_entitlements": LEAVE_ENTITLEMENTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one HR table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the HR tables of one folder: ``Tables(spark, d).attendance``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
