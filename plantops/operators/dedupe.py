"""Keep the current version of every key of a re-sent feed.

Loads re-send rows with corrected values; the row with the latest load time
is the current version. Ties on load time (exact repeats, or two versions
loaded together) go to the greatest row by the remaining columns in table
order with nulls lowest, so the choice never depends on input order or
partitioning. A null key is one group of its own.

Most ids come once, so rows are dealt out by their key first and sorted once, where they arrive, and only
the first row of each key goes on. No task holds a whole group in memory. Rows without a key, of which there
may be any number, are combined before they leave their task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str = "_ingested_at") -> DataFrame:
    """One row per ``key``: the latest ``version``, ties by the other columns."""
    columns = df.columns
    order = [version, *[c for c in columns if c not in (version, key)]]
    newest_first = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    keyed = (df.where(F.col(key).isNotNull()).repartition(key)
             .withColumn("__place", F.row_number().over(newest_first)).where("__place = 1").select(columns))
    keyless = (df.where(F.col(key).isNull()).agg(F.max(F.struct(*order)).alias("__current"))
               .where(F.col("__current").isNotNull()).withColumn(key, F.lit(None).cast(df.schema[key].dataType)))
    return keyed.unionByName(keyless.select(key, "__current.*"))


def latest_now_and_before(df: DataFrame, key: str, before, version: str = "_ingested_at") -> DataFrame:
    """The rows that ``latest_per_key`` keeps of all rows (``is_now``) and of those whose version is earlier than
    ``before`` (``was_then``), found with one sort. At most three rows per key; some may be neither."""
    columns = df.columns
    order = [version, *[c for c in columns if c not in (version, key)]]
    # Newest ages first, so that ranks within an age and over all ages need the same order of rows.
    age = F.when(F.col(version) < F.lit(before), 1).when(F.col(version).isNull(), 2).otherwise(0)
    aged = df.withColumn("__age", age)
    newest_first = Window.partitionBy(key, "__age").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    keyed = (aged.where(F.col(key).isNotNull()).repartition(key)
             .withColumn("__place", F.row_number().over(newest_first)).where("__place = 1")
             .withColumn("is_now", F.row_number().over(Window.partitionBy(key).orderBy("__age")) == 1))
    keyless = (aged.where(F.col(key).isNull()).groupBy("__age").agg(F.max(F.struct(*order)).alias("__current"))
               .withColumn("is_now", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("__age")) == 1)
               .withColumn(key, F.lit(None).cast(df.schema[key].dataType)))
    flags = ["is_now", (F.col("__age") == 1).alias("was_then")]
    return keyed.select(*columns, *flags).unionByName(keyless.select(key, "__current.*", *flags))
