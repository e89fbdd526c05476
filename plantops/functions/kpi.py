"""KPI formulas as column expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def availability_pct(downtime_min: Column, total_min: Column) -> Column:
    """``100 - 100 * downtime / max(total, 1)`` clamped to 0..100; 0 when downtime is null.

    ``greatest`` skips nulls, so a null total divides by 1 and a null result
    clamps to 0.
    """
    raw = F.lit(100.0) - F.lit(100.0) * downtime_min / F.greatest(total_min, F.lit(1))
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))


def on_time_rate_pct(on_time_count: Column, total: Column) -> Column:
    """``100 * on_time / total``; 0 for an empty group (never a division by zero)."""
    return F.when(total > 0, F.lit(100.0) * on_time_count / total).otherwise(F.lit(0.0))


def capacity_utilization_pct(planned_hrs: Column, capacity_hrs: Column) -> Column:
    """Gold utilization: ``100 * planned / capacity`` for positive capacity, else 0."""
    return F.when(capacity_hrs > 0, F.lit(100.0) * planned_hrs / capacity_hrs).otherwise(F.lit(0.0))


def feature_utilization_pct(planned_hrs: Column, capacity_hrs: Column) -> Column:
    """Model-feature utilization: a zero capacity divides by one (capacity 0, planned 5 give 500)."""
    denominator = F.when(capacity_hrs == 0, F.lit(1.0)).otherwise(capacity_hrs)
    return F.lit(100.0) * planned_hrs / denominator


def shipment_transit_days(date: Column, delivered_date: Column) -> Column:
    """Days from ship date to delivery (may be negative); null when either date is null."""
    return F.datediff(delivered_date, date).cast("int")


def shipment_on_time(promised_date: Column, delivered_date: Column) -> Column:
    """1 when delivered on or before the promised date, else 0 (undelivered is 0)."""
    on_time = delivered_date.isNotNull() & promised_date.isNotNull() & (delivered_date <= promised_date)
    return F.when(on_time, F.lit(1)).otherwise(F.lit(0)).cast("int")


def row_margin_pct(revenue: Column, cost: Column) -> Column:
    """``(revenue - cost) / revenue * 100`` rounded half-to-even to 2 places; 0 at zero revenue."""
    margin = (revenue - cost) / revenue * F.lit(100.0)
    return (F.when(revenue.isNull() | cost.isNull(), F.lit(None).cast("double"))
             .when(revenue == 0, F.lit(0.0))
             .otherwise(F.bround(margin, 2)))


def percent_text(value: Column, decimals: int = 1) -> Column:
    """``94.25`` -> ``'94.3%'``: rounded half-up, then a percent sign."""
    return F.concat(F.round(value, decimals).try_cast(f"decimal(38,{decimals})").cast("string"), F.lit("%"))


def money_text(value: Column) -> Column:
    """``1234.5`` -> ``'$1,234.50'``; negative amounts read ``'$-1,234.50'``."""
    return F.concat(F.lit("$"), F.format_number(F.round(value, 2), 2))


def mean(column) -> Column:
    """A plain mean without the last digits, which depend on the order of the rows.

    So a mean of exactly a threshold is never past it, and equal means rank as ties.
    """
    return F.round(F.avg(column), 9)
