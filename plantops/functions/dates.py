"""Date windows of the reports.

"Last N days" is ``date >= as_of - N days`` with no upper bound, so rows
dated after ``as_of`` (late corrections, forward-dated plans) stay in. Period
windows start at the first day of ``as_of``'s month or quarter. Bounds are
literals, so Spark folds them and pushes them to the scan where the plan
allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_start(as_of, days: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def period_start(as_of, unit: str) -> dt.date:
    day = as_date(as_of)
    if unit == "month":
        return day.replace(day=1)
    if unit == "quarter":
        return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)
    if unit == "year":
        return dt.date(day.year, 1, 1)
    raise ValueError(f"unknown period {unit!r}")


def trailing_days(df: DataFrame, days: int, as_of, column: str = "date") -> DataFrame:
    """Rows with ``column >= as_of - days``."""
    return df.filter(F.col(column) >= F.lit(window_start(as_of, days)))


def since_period_start(df: DataFrame, unit: str, as_of, column: str = "date") -> DataFrame:
    """Rows from the first day of ``as_of``'s month or quarter on."""
    return df.filter(F.col(column) >= F.lit(period_start(as_of, unit)))


def date_range(df: DataFrame, start=None, end=None, column: str = "date") -> DataFrame:
    """Rows between two inclusive bounds, each optional."""
    if start is not None:
        df = df.filter(F.col(column) >= F.lit(as_date(start)))
    if end is not None:
        df = df.filter(F.col(column) <= F.lit(as_date(end)))
    return df


def month_start_ts(column: str = "date") -> Column:
    """Midnight UTC of the first day of the row's month, as a timestamp."""
    return F.date_trunc("month", F.col(column).cast("timestamp"))
