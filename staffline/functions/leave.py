"""Leave request rules: dates, notice days and the reason flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.functions.parsing import first_token, parse_iso_date

# Remarks recognised as a stated reason by default.
DEFAULT_KNOWN_REASONS = ["Personal", "Sick", "Fever", "Wedding", "Funeral", "Emergency", "."]
# Remarks that mean no reason was keyed in.
BLANK_REMARKS = ["\\N", "nan"]


def leave_day(leave_date: Column) -> Column:
    return parse_iso_date(leave_date)


def applied_day(applied_date: Column) -> Column:
    """The date part (first token) of an application timestamp."""
    return parse_iso_date(first_token(applied_date))


def notice_days(applied: Column, leave: Column) -> Column:
    """Applied day minus leave day; positive when applied for afterwards."""
    return F.datediff(applied, leave)


def reason_flag(remarks: Column, known_reasons: list[str] | None = None) -> Column:
    """'1' for a recognised reason, '0' for a blank-like remark, else the text."""
    known = DEFAULT_KNOWN_REASONS if known_reasons is None else known_reasons
    return (F.when(remarks.isin(known), F.lit("1"))
            .when(remarks.isNull() | remarks.isin(BLANK_REMARKS), F.lit("0"))
            .otherwise(remarks))
