"""Payslip rules: reconciliation gap, mismatches, anomalies and net-pay repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANOMALY_GAP = 1000


def _amounts_present(net: Column, gross: Column, ded: Column) -> Column:
    return net.isNotNull() & gross.isNotNull() & ded.isNotNull()


def payslip_gap(net: Column, gross: Column, ded: Column) -> Column:
    """|net - (gross - deductions)| truncated toward zero to a whole number."""
    return F.abs(net - (gross - ded)).cast("long")


def is_mismatch(net: Column, gross: Column, ded: Column) -> Column:
    """Net differs from gross minus deductions, compared exactly as doubles."""
    return F.coalesce(_amounts_present(net, gross, ded) & (net != gross - ded), F.lit(False))


def is_anomaly(net: Column, gross: Column, ded: Column, tolerance: int = ANOMALY_GAP) -> Column:
    """A recorded net and gross that miss by at least ``tolerance`` whole units.
    A zero net (not recorded) or zero gross is never an anomaly."""
    return F.coalesce(
        _amounts_present(net, gross, ded) & (net != 0) & (gross != 0)
        & (payslip_gap(net, gross, ded) >= tolerance),
        F.lit(False))


def repair_net(net: Column, gross: Column) -> Column:
    """An unrecorded (zero) net takes the gross pay; deductions are not subtracted."""
    return F.when(net == 0, gross).otherwise(net)
