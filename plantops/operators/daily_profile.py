"""Daily summaries of tables, from which any longer period can be profiled.

A summary holds what can be added up over days: counts, range, mean and squared
spread, a HyperLogLog sketch of the distinct values and a KLL sketch of the value
distribution. A value that occurs on several days counts once in their union, and
quantiles of a period come from the merged distributions, so its rows are never
read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.operators.profile import distinct_sketch, numeric_columns

# Quantiles are off by about 0.5% of the rows at most, at 99% confidence.
QUANTILE_SIZE = 1000
PERIODS = ("week", "month", "quarter")
NUMERIC_PARTS = {"min": "double", "max": "double", "mean": "double", "spread": "double", "quantiles": "binary"}


def daily_summaries(df: DataFrame, table_name: str, date: str = "date") -> DataFrame:
    """One row per column of ``df`` and day: ``table_name, column_name, day`` and the summary."""
    numeric, aggs, columns = set(numeric_columns(df)), [F.count(F.lit(1)).alias("row_count")], []
    for i, name in enumerate(df.columns):
        column = F.col(f"`{name}`")
        parts = {"value_count": F.count(column), "distincts": distinct_sketch(column)}
        if name in numeric:
            x = column.cast("double")
            parts |= {"min": F.min(x), "max": F.max(x), "mean": F.avg(x), "spread": F.var_pop(x) * F.count(x),
                      "quantiles": F.kll_sketch_agg_double(x, F.lit(QUANTILE_SIZE))}
        aggs += [value.alias(f"{part}_{i}") for part, value in parts.items()]
        columns.append(F.struct(
            F.lit(name).alias("column_name"), *[F.col(f"{part}_{i}").alias(part) for part in ("value_count", "distincts")],
            *[(F.col(f"{part}_{i}") if part in parts else F.lit(None)).cast(kind).alias(part)
              for part, kind in NUMERIC_PARTS.items()]))
    daily = df.groupBy(F.col(f"`{date}`").alias("day")).agg(*aggs)
    return daily.select(F.lit(table_name).alias("table_name"), "day", "row_count", F.inline(F.array(*columns)))


def profile_periods(summaries: DataFrame, period: str = "month") -> DataFrame:
    """The profile of every column in each ``period`` with rows, from ``daily_summaries`` alone."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    # At most one entry a day; sorted, so that sums don't depend on the order of rows.
    days = F.sort_array(F.collect_list(F.when(
        F.col("mean").isNotNull(), F.struct("day", F.col("value_count").alias("n"), "mean", "spread"))))
    merged = summaries.groupBy("table_name", "column_name", F.trunc("day", period).alias("period_start")).agg(
        F.sum("row_count").alias("row_count"), F.sum("value_count").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("distincts")).alias("distinct_count"),
        F.min("min").alias("min"), F.max("max").alias("max"), days.alias("days"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"))
    total = F.aggregate("days", F.lit(0.0), lambda sum_, day: sum_ + day["n"] * day["mean"])
    merged = merged.withColumn("mean", F.when(F.size("days") > 0, total / F.col("n")))
    spread = F.aggregate("days", F.lit(0.0), lambda sum_, day: (
        sum_ + day["spread"] + day["n"] * (day["mean"] - F.col("mean")) * (day["mean"] - F.col("mean"))))
    quantile = lambda rank: F.when(F.col("mean").isNotNull(), F.kll_sketch_get_quantile_double("quantiles", F.lit(rank)))
    return merged.select(
        "table_name", "column_name", "period_start", "row_count", (F.col("row_count") - F.col("n")).alias("null_count"),
        "distinct_count", "min", "max", "mean",
        F.when(F.col("mean").isNotNull() & (F.col("n") > 1), F.sqrt(spread / (F.col("n") - 1))).alias("stddev"),
        quantile(0.25).alias("p25"), quantile(0.5).alias("p50"), quantile(0.75).alias("p75"))
