"""The table store the jobs write to: a catalog database of Parquet tables.

Tables live under one root folder, by default the session's
``spark.sql.warehouse.dir`` (shared storage on a cluster), and are registered
as external tables in the session catalog so that SQL users and the named
measure views can refer to them by name.

Several sessions can share a store. Each replacement is a folder of its own and
each append a folder inside the newest one, so no write touches files that a
reader holds or another writer made. The newest complete folder is the table, also
for a session whose catalog doesn't know it yet. Tables enter the catalog with their
descriptions, and keep them when they are replaced. Earlier versions stay until the
storage's own retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from plantops.sources.descriptions import TABLES, column_text


def checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a bare local session), one is set under the
    table root so that ``DataFrame.checkpoint`` can cut long lineages.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    root = fallback_root or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored rows.

    Later stages then restart from there instead of recomputing the whole lineage
    when an executor is lost, and read only the columns they need. The files go when
    the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/frames/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


class Lake:
    """A catalog database whose tables are Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "plantops"):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.database = database
        self._ready = False
        self._registered: dict[str, str] = {}

    # -- naming ---------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.root}/{self.database}.db/{name}"

    def ensure_database(self) -> None:
        if not self._ready:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                f"LOCATION '{self.root}/{self.database}.db'")
            self._ready = True

    # -- reads ----------------------------------------------------------
    def _versions_with(self, name: str, part: str) -> list[str]:
        """The table's versions that hold a completely written folder named like ``part``."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/v*/{part}/_SUCCESS")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [f.getPath().getParent().getParent().toString() for f in files.globStatus(pattern) or []]

    def version(self, name: str) -> str | None:
        """The folder of the table's newest complete version, if there is any."""
        return max(self._versions_with(name, "*"), default=None)

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def table(self, name: str) -> DataFrame:
        """The newest version of a stored table, or a view of the database."""
        version = self.version(name)
        if version is not None:
            self._register(name, version)
        return self.spark.table(self.qualified(name))

    def _register(self, name: str, version: str) -> None:
        """Point the catalog's entry at ``version``; descriptions survive unless columns change."""
        if self._registered.get(name) == version:
            return
        self.ensure_database()
        catalog, table = self.spark.catalog, f"{self.database}.{name}"
        if catalog.tableExists(table):
            stored = self.spark.read.option("recursiveFileLookup", True).parquet(version)
            if self.spark.table(table).dtypes == stored.dtypes:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{version}'")
            else:
                self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        if not catalog.tableExists(table):
            stored = self.spark.read.option("recursiveFileLookup", True).parquet(version)
            described = StructType([
                StructField(f.name, f.dataType, True, {"comment": text} if (text := column_text(name, f.name)) else None)
                for f in stored.schema])
            catalog.createTable(table, path=version, source="parquet", schema=described,
                                description=TABLES.get(name), recursiveFileLookup="true")
        catalog.refreshTable(table)
        self._registered[name] = version

    # -- writes ---------------------------------------------------------
    def _new_version(self, name: str) -> str:
        started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.path(name)}/v{started}-{uuid.uuid4().hex[:8]}"

    def replace(self, df: DataFrame, name: str, made_from: str | None = None) -> DataFrame:
        """Replace table ``name`` whole with ``df`` and return the stored table.

        ``made_from`` is a digest of the input, by which ``current`` knows the table again.
        """
        label = f"{made_from}-" if made_from else ""
        df.write.parquet(f"{self._new_version(name)}/{label}{uuid.uuid4().hex}")
        return self.table(name)

    def current(self, name: str, made_from: str) -> DataFrame | None:
        """The stored table if its newest version was made from just that input."""
        version = self.version(name)
        if version is None or version not in self._versions_with(name, f"{made_from}-*"):
            return None
        return self.table(name)

    def append(self, df: DataFrame, name: str, once: str | None = None) -> DataFrame:
        """Append ``df`` to table ``name``, creating it on first use.

        Rows that carry a label in ``once`` are left out if some with that label are there.
        """
        version = self.version(name)
        if once is None or version not in self._versions_with(name, f"{once}-*"):
            label = f"{once}-" if once else ""
            df.write.parquet(f"{version or self._new_version(name)}/{label}{uuid.uuid4().hex}")
        if name in self._registered:
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.table(name)
