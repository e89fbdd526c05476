"""Small plan helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def combine_scalars(spark: SparkSession, **values: DataFrame) -> DataFrame:
    """One row whose columns are one-row, one-column aggregates.

    Each input becomes an uncorrelated scalar subquery, so the result is a
    single row even when an input window holds no data (its value is null).
    """
    return spark.range(1).select(*[df.scalar().alias(name) for name, df in values.items()])


def mean_of(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.avg(column).alias(column))


def with_names(per_key: DataFrame, dimension: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Attach master attributes to already aggregated rows (inner join on the exact key).

    Aggregating before the join keeps the join input at one row per key; the
    inner join drops keys that are null, mis-cased, padded or unknown to the
    master, which the master's unique key makes equivalent to joining first.
    """
    return per_key.join(dimension.select(key, *attributes), key, "inner")
