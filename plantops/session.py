"""Spark session settings the jobs are tuned for.

The jobs run on any session; ``build_session`` is a convenience for scripts
and tests. On a cluster, keep the cluster's own ``spark.checkpoint.dir`` and
``spark.sql.warehouse.dir`` (shared storage) and size
``spark.sql.shuffle.partitions`` to the data; adaptive execution then
coalesces small partitions and splits skewed ones at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive re-planning with skew
# handling, and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "plantops", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Dates and load stamps are UTC; every job pins the session zone to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
