"""Intermediate tables in the folder that every executor can reach.

A written table cuts the lineage and survives the loss of executors. Tables go
below ``spark.checkpoint.dir``; a session that names none uses a folder in its
warehouse. ``drop`` removes a table early; the rest go when the application
ends. Only folders made here are ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run, removed when the application ends."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _file_system(spark, path, "deleteOnExit")
    return path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the stored table."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    _file_system(df.sparkSession, path, "deleteOnExit")
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored._scratch_path = path
    return stored


def drop(*stored: DataFrame) -> None:
    """Remove tables returned by ``store`` that nothing reads any more."""
    for df in stored:
        _file_system(df.sparkSession, df._scratch_path, "delete")


def _file_system(spark: SparkSession, path: str, action: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if action == "delete":
        files.delete(target, True)
    else:
        files.deleteOnExit(target)
