"""Incremental upkeep of a current-version table (and of daily OEE cells) from new loads.

``CurrentVersionStore`` keeps, per key, the current version of a re-sent
feed, including versions whose date is null (they remove the key from
silver but still outrank older versions that arrive late).

Each batch adds a part of about its own size: its latest version per key, and
what it changes in the OEE cells. Readers take the latest version over all parts
(ties by the other columns, exactly as the batch cleaning does) and add up the
cells' changes. No part is ever changed, so a reader keeps what it has opened. Once
the newer parts have grown as large as the largest one, all are merged into a new
generation, which readers use from then on; a row is thus rewritten a few times only.
Older generations stay until the storage's own retention removes them.

A part counts from the moment its last file is written. A batch replayed after a
stop at any point either finds its part complete or writes it anew elsewhere, so no
row is lost or doubled. Applying a batch twice, or batches out of load order, gives
the same store. One job at a time may write to a store.

OEE changes are signed sums: a new version adds its contribution to its cell, the
version it replaces subtracts its own (so an event whose keys changed moves between
cells). Each sum carries a count of non-null terms, so "null when every term is null"
survives retractions. A cell whose events all moved away is hidden on read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantops.operators.dedupe import latest_per_key
from plantops.operators.gold import OEE_KEYS, finish_oee
from plantops.operators.quality import rule_counts
from plantops.operators.silver import SPECS, cast_columns

OEE_PARTS = ("total_sum", "total_n", "down_sum", "down_n", "thr_sum", "thr_n", "downtime_events", "event_count")
OEE_CELLS = ("plant_id string, work_center_id string, product_id string, date date, "
             + ", ".join(f"{part} bigint" for part in OEE_PARTS))
# Fewer parts than this aren't worth merging.
MIN_PARTS = 8


def oee_contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Signed additive OEE parts of dated event versions, per cell."""
    dated = rows.filter(F.col("date").isNotNull())
    duration = F.col("duration_min").try_cast("int")
    throughput = F.col("throughput_qty").try_cast("int")
    is_down = F.col("state") == F.lit("down")
    down_term = F.when(is_down, duration).otherwise(F.lit(0))
    s = F.lit(sign)
    return dated.groupBy(*OEE_KEYS).agg(
        F.coalesce(F.sum(duration), F.lit(0)).cast("bigint").alias("total_sum"),
        F.count(duration).alias("total_n"),
        F.coalesce(F.sum(down_term), F.lit(0)).cast("bigint").alias("down_sum"),
        F.count(down_term).alias("down_n"),
        F.coalesce(F.sum(throughput), F.lit(0)).cast("bigint").alias("thr_sum"),
        F.count(throughput).alias("thr_n"),
        F.count_if(is_down).alias("downtime_events"),
        F.count(F.lit(1)).alias("event_count"),
    ).select(*OEE_KEYS, *[(F.col(p) * s).cast("bigint").alias(p) for p in OEE_PARTS])


def publish_oee(cells: DataFrame) -> DataFrame:
    """Gold OEE rows from stored cells (cells with no events left are hidden)."""
    def nullable(total: str, count: str):
        return F.when(F.col(count) > 0, F.col(total)).otherwise(F.lit(None).cast("bigint"))
    live = cells.filter(F.col("event_count") > 0).select(
        *OEE_KEYS,
        nullable("total_sum", "total_n").alias("total_min"),
        F.col("downtime_events").cast("bigint").alias("downtime_events"),
        nullable("down_sum", "down_n").alias("downtime_min"),
        nullable("thr_sum", "thr_n").alias("throughput_qty"),
        F.col("event_count").cast("bigint").alias("event_count"))
    return finish_oee(live)


def sum_cells(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*OEE_KEYS).agg(*[F.sum(part).alias(part) for part in OEE_PARTS])


class CurrentVersionStore:
    def __init__(self, spark: SparkSession, root: str, feed: str, schema: StructType, with_oee: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = SPECS[feed]
        self.schema = schema
        self.with_oee = with_oee

    # -- parts ----------------------------------------------------------
    def _path(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _complete(self, pattern: str) -> list[str]:
        """Completely written parts; the OEE changes, if there are any, are written last."""
        path, files = self._path(f"{self.root}/{pattern}/*/{'oee' if self.with_oee else 'rows'}/_SUCCESS")
        return sorted(f.getPath().getParent().getParent().toString() for f in files.globStatus(path) or [])

    def _generation(self) -> int:
        merged = self._complete("generation-*/merged")
        return max((int(part.rsplit("/", 3)[1].removeprefix("generation-")) for part in merged), default=0)

    def _parts(self) -> list[str]:
        return self._complete(f"generation-{self._generation()}/*")

    def _size(self, part: str) -> int:
        path, files = self._path(f"{part}/rows")
        return files.getContentSummary(path).getLength()

    def _read(self, parts: list[str], kind: str) -> DataFrame:
        schema = self.schema if kind == "rows" else OEE_CELLS
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{part}/{kind}" for part in parts])

    # -- reading --------------------------------------------------------
    def current(self) -> DataFrame:
        return latest_per_key(self._read(self._parts(), "rows"), self.spec.key)

    def silver(self) -> DataFrame:
        """The silver table: dated current versions with typed measures."""
        types = {c: "int" for c in self.spec.int_columns}
        types.update({c: "double" for c in self.spec.double_columns})
        return cast_columns(self.current().filter(F.col("date").isNotNull()), types)

    def gold_oee(self) -> DataFrame:
        return publish_oee(sum_cells(self._read(self._parts(), "oee")))

    # -- merging --------------------------------------------------------
    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Merge one batch of raw rows (idempotent, restartable)."""
        if self._complete(f"generation-*/batch-{batch_id}"):
            return
        part = f"{self.root}/generation-{self._generation()}/batch-{batch_id}/{uuid.uuid4().hex}"
        latest_per_key(batch.select(*self.schema.fieldNames()), self.spec.key).write.parquet(f"{part}/rows")
        if self.with_oee:
            self._oee_changes(self._read([part], "rows")).write.parquet(f"{part}/oee")
        self._merge_parts()

    def _oee_changes(self, incoming: DataFrame) -> DataFrame:
        """What ``incoming`` changes in the cells; versions that stay current cancel out."""
        key = self.spec.key
        touched = incoming.select(F.col(key).alias("__key"))
        old = latest_per_key(self._read(self._parts(), "rows").join(
            touched, F.col(key).eqNullSafe(F.col("__key")), "left_semi"), key)
        new = latest_per_key(old.unionByName(incoming), key)
        changes = sum_cells(oee_contributions(new, 1).unionByName(oee_contributions(old, -1)))
        return changes.where(" or ".join(f"{part} <> 0" for part in OEE_PARTS))

    def _merge_parts(self) -> None:
        """Start a new generation if the parts beside the largest one have grown as large."""
        parts = self._parts()
        if len(parts) < MIN_PARTS:
            return
        sizes = [self._size(part) for part in parts]
        if sum(sizes) < 2 * max(sizes):
            return
        merged = f"{self.root}/generation-{self._generation() + 1}/merged/{uuid.uuid4().hex}"
        latest_per_key(self._read(parts, "rows"), self.spec.key).write.parquet(f"{merged}/rows")
        if self.with_oee:
            sum_cells(self._read(parts, "oee")).write.parquet(f"{merged}/oee")


def batch_rule_counts(batch: DataFrame, feed: str) -> DataFrame:
    """Rule counts of one micro-batch (its current versions, typed)."""
    spec = SPECS[feed]
    types = {c: "int" for c in spec.int_columns}
    types.update({c: "double" for c in spec.double_columns})
    current = cast_columns(latest_per_key(batch, spec.key), types)
    return rule_counts(current, list(spec.rules), spec.table)
