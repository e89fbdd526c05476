"""Readers for the raw fact feeds and the master tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a source
folder. Reads use the declared schemas, so column pruning and filter pushdown
reach the Parquet scan and a type drift fails loudly at the scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantops.schemas import BRONZE, DIMENSIONS, FACT_FEEDS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Full batch scan of one named table, on its declared schema when known."""
    schema = BRONZE.get(name) or DIMENSIONS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def load_dimension(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """Load one master (``plant``, ``product``, ...) onto its declared all-text schema.

    Values are kept exactly as delivered: no trimming, no case change.
    """
    name = kind if kind.startswith("dim_") else f"dim_{kind}"
    schema = DIMENSIONS[name]
    df = read_table(spark, source_dir, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def files_digest(spark: SparkSession, source_dir: str, names) -> str:
    """A digest that changes with any file of the named tables; lists the files and reads none of their rows."""
    files = [spark.read.format("binaryFile").load(table_path(source_dir, name)).select(
                 F.xxhash64(F.lit(name), "path", "length", "modificationTime").alias("file"))
             for name in names]
    return str(reduce(DataFrame.unionAll, files).agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0])


class BronzeSource:
    """The raw feeds and masters of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def feed(self, name: str) -> DataFrame:
        if name not in BRONZE:
            raise KeyError(f"unknown fact feed {name!r}")
        return read_table(self.spark, self.source_dir, name)

    def dimension(self, kind: str) -> DataFrame:
        return load_dimension(self.spark, self.source_dir, kind)

    def latest_fact_date(self) -> dt.date | None:
        """The latest business date present in the feeds of what has happened.

        Used as the default "as of" day of the reports: the freshest loaded
        day rather than the wall clock, so a report over a finished period
        is reproducible. Plans reach into the future and don't count. Only the ``date`` column of each feed is scanned.
        """
        dates = [self.feed(name).select("date") for name in FACT_FEEDS
                 if name != "planner_forecasts"]
        row = reduce(DataFrame.unionAll, dates).agg(F.max("date").alias("d")).first()
        return row["d"] if row else None
