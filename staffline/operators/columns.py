"""Column selection helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric-typed columns of ``df``, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def select_numeric(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Only the numeric-typed columns of ``df`` (minus ``exclude``)."""
    return df.select(*numeric_columns(df, exclude))
