"""Global ordering with an optional limit.

Every ranking appends its key columns as a tie-break and states where nulls
go, so the rows kept at a cut never depend on partitioning. With a limit,
Spark plans ``TakeOrderedAndProject``: each task keeps its own top ``k`` and
only those reach the final merge, so no task ever sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(name: str, nulls: str = "last") -> Column:
    c = F.col(name)
    return c.asc_nulls_last() if nulls == "last" else c.asc_nulls_first()


def desc(name: str, nulls: str = "last") -> Column:
    c = F.col(name)
    return c.desc_nulls_last() if nulls == "last" else c.desc_nulls_first()


def top_k(df: DataFrame, order: list[Column], k: int | None = None) -> DataFrame:
    """Sort by ``order``; keep the first ``k`` rows when ``k`` is given."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(int(k))
