"""Snapshot profiles of tables and drift between two snapshots.

``profile_table`` computes the counts, nulls, range, mean, sample deviation,
sketched quartiles and sketched distinct counts of every column in one
aggregate pass, so a task sends one row however many values it has seen; the
wide row is then unpivoted into one row per column. ``profile_drift`` compares two snapshots:
the change of each statistic, plus a population stability index per numeric
column over the previous snapshot's quartile bins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from plantops.sources.lake import cut_lineage

# Accuracy of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 1_000
# Distinct counts are off by 0.8% (standard error) with 2 ** 14 registers.
DISTINCT_BITS = 14
STATISTICS = ("row_count", "null_count", "distinct_count", "min", "max", "mean", "stddev",
              "p25", "p50", "p75")
PSI_FLOOR = 1e-6


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def distinct_sketch(column: Column) -> Column:
    """An aggregate: the HyperLogLog sketch of the non-null values of a column of any type."""
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), F.lit(DISTINCT_BITS))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, row_count, null_count, distinct_count,
    min, max, mean, stddev, p25, p50, p75`` (range and moments only for numeric columns)."""
    numeric = set(numeric_columns(df))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"),
                 F.hll_sketch_estimate(distinct_sketch(col)).alias(f"d{i}")]
        if c in numeric:
            x = col.cast("double")
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"mu{i}"),
                     F.stddev_samp(x).alias(f"sd{i}"),
                     F.percentile_approx(x, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(f"q{i}")]
    wide = df.agg(*aggs)
    null_double = F.lit(None).cast("double")
    per_column = []
    for i, c in enumerate(df.columns):
        is_num = c in numeric
        per_column.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.col(f"d{i}").alias("distinct_count"),
            (F.col(f"lo{i}") if is_num else null_double).alias("min"),
            (F.col(f"hi{i}") if is_num else null_double).alias("max"),
            (F.col(f"mu{i}") if is_num else null_double).alias("mean"),
            (F.col(f"sd{i}") if is_num else null_double).alias("stddev"),
            (F.col(f"q{i}")[0] if is_num else null_double).alias("p25"),
            (F.col(f"q{i}")[1] if is_num else null_double).alias("p50"),
            (F.col(f"q{i}")[2] if is_num else null_double).alias("p75")))
    return wide.select("__rows", F.inline(F.array(*per_column))).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("__rows").alias("row_count"),
        "null_count", "distinct_count", "min", "max", "mean", "stddev", "p25", "p50", "p75")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])


def _bin_shares(df: DataFrame, table_name: str, edges: dict[str, tuple], share: str) -> DataFrame:
    """``table_name, column_name, bin`` and the bin's ``share`` of the column's values, nulls left out.

    All bins of a table are counted in one pass, so a task sends one row however many rows it has read.
    """
    counts, columns = [], []
    for i, (c, cuts) in enumerate(edges.items()):
        x = F.col(f"`{c}`").cast("double")
        counts += [F.count(x).alias(f"n{i}")] + [F.count_if(x <= F.lit(cut)).alias(f"n{i}_{b}") for b, cut in enumerate(cuts)]
        reached = [F.lit(0), *[F.col(f"n{i}_{b}") for b in range(len(cuts))], F.col(f"n{i}")]
        columns += [F.struct(F.lit(c).alias("column_name"), F.lit(b).alias("bin"),
                             F.try_divide(reached[b + 1] - reached[b], F.col(f"n{i}")).alias(share))
                    for b in range(len(cuts) + 1)]
    return df.agg(*counts).select(F.lit(table_name).alias("table_name"), F.inline(F.array(*columns)))


def stability_index(previous: dict[str, DataFrame], current: dict[str, DataFrame],
                    previous_profile: DataFrame) -> DataFrame:
    """Population stability index per numeric column, over the previous quartile bins."""
    edges: dict[str, dict[str, tuple]] = {}
    for row in previous_profile.filter(F.col("p25").isNotNull()).collect():  # one row per column
        if row["column_name"] in numeric_columns(current[row["table_name"]]):
            edges.setdefault(row["table_name"], {})[row["column_name"]] = (row["p25"], row["p50"], row["p75"])
    if not edges:
        return previous_profile.sparkSession.createDataFrame(
            [], "table_name string, column_name string, psi double")
    prev = reduce(DataFrame.unionByName, [_bin_shares(previous[t], t, cuts, "p") for t, cuts in edges.items()])
    cur = reduce(DataFrame.unionByName, [_bin_shares(current[t], t, cuts, "c") for t, cuts in edges.items()])
    floor = F.lit(PSI_FLOOR)
    both = prev.join(cur, ["table_name", "column_name", "bin"]).select(
        "table_name", "column_name",
        F.greatest(F.coalesce("p", F.lit(0.0)), floor).alias("p"),
        F.greatest(F.coalesce("c", F.lit(0.0)), floor).alias("c"))
    return both.groupBy("table_name", "column_name").agg(
        F.sum((F.col("c") - F.col("p")) * F.log(F.col("c") / F.col("p"))).alias("psi"))


def profile_drift(previous: dict[str, DataFrame], current: dict[str, DataFrame]) -> DataFrame:
    """Long table ``table_name, column_name, statistic, previous, current, change``.

    ``change`` is ``current - previous`` for every profile statistic; the
    ``psi`` rows carry the stability index as ``change`` (0 means the same
    distribution; above about 0.25 is a large shift).
    """
    # The bins of the stability index come from the same profile, so it is stored.
    before = cut_lineage(profile_tables(previous))
    after = profile_tables(current)
    keys = ["table_name", "column_name"]
    stats = list(STATISTICS)
    b = before.select(*keys, *[F.col(s).cast("double").alias(f"b_{s}") for s in stats])
    a = after.select(*keys, *[F.col(s).cast("double").alias(f"a_{s}") for s in stats])
    joined = b.join(a, keys, "full_outer")
    long = joined.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(f"b_{s}").alias("previous"),
                 F.col(f"a_{s}").alias("current")) for s in stats])).alias("s")).select(
        *keys, "s.statistic", "s.previous", "s.current",
        (F.col("s.current") - F.col("s.previous")).alias("change"))
    psi = stability_index(previous, current, before).select(
        *keys, F.lit("psi").alias("statistic"), F.lit(None).cast("double").alias("previous"),
        F.lit(None).cast("double").alias("current"), F.col("psi").alias("change"))
    return long.unionByName(psi)

