"""Streaming and incremental jobs over raw loads.

* ``machine_events_stream_to_silver`` keeps silver machine events current
  from a landing folder read as a file stream, one file per trigger in
  arrival order, merging each micro-batch by event id.
* ``oee_stream_aggregate`` does the same and also keeps the daily OEE cells
  current, adding only what a micro-batch changes.
* ``stoppage_alerts`` reports work centers that stood still for too long, from
  the same stream without rows that were loaded too late.
* ``shipments_upsert`` merges a feed's new loads into silver shipments
  instead of rebuilding the table.

Progress lives in the stream checkpoint (under ``spark.checkpoint.dir``)
and in the store's own parts, so a stopped job resumes where it left
off with no row lost or doubled.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantops.plans.trends import long_stoppages
from plantops.schemas import BRONZE
from plantops.session import apply_runtime_conf
from plantops.sources.bronze import read_table
from plantops.sources.lake import Lake, checkpoint_dir
from plantops.streaming.upkeep import CurrentVersionStore, batch_rule_counts


DAY = 24 * 3600 * 1_000_000  # microseconds


def _fingerprint(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def _store(spark: SparkSession, lake: Lake, feed: str, name: str, with_oee: bool) -> CurrentVersionStore:
    return CurrentVersionStore(spark, lake.path(f"_current_versions/{name}"), feed, BRONZE[feed], with_oee=with_oee)


def run_event_stream(spark: SparkSession, landing_dir: str, lake: Lake | None = None,
                     with_oee: bool = False, files_per_trigger: int = 1,
                     name: str | None = None, max_delay_days: int | None = None) -> CurrentVersionStore:
    """Consume every file now in ``landing_dir`` (machine-event loads) and return the store.

    Rows loaded more than ``max_delay_days`` after their event are ignored, if it is given.
    Rule counts of each micro-batch are appended to ``expectation_log``, once even if
    the batch is replayed.
    """
    apply_runtime_conf(spark)
    lake = lake or Lake(spark)
    name = name or f"machine_events_{'oee' if with_oee else 'silver'}"
    # The store and the stream's progress belong to one landing folder and one lake.
    name = f"{name}_{_fingerprint(landing_dir + '|' + lake.path(''))}"
    store = _store(spark, lake, "machine_events", name, with_oee)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch_rule_counts(batch, "machine_events").withColumn(
            "recorded_at", F.current_timestamp())
        lake.append(counts, "expectation_log", once=f"{name}-{batch_id}")
        store.apply(batch, str(batch_id))

    stream = (spark.readStream.schema(BRONZE["machine_events"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))
    if max_delay_days is not None:
        too_late = F.unix_micros("_ingested_at") - F.unix_micros("event_ts") > max_delay_days * DAY
        stream = stream.where(~F.coalesce(too_late, F.lit(False)))
    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{checkpoint_dir(spark)}/event_streams/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def machine_events_stream_to_silver(spark: SparkSession, landing_dir: str, lake: Lake | None = None,
                                    **options) -> DataFrame:
    """Silver machine events kept current from the stream of raw loads in ``landing_dir``."""
    return run_event_stream(spark, landing_dir, lake, with_oee=False, **options).silver()


def oee_stream_aggregate(spark: SparkSession, landing_dir: str, lake: Lake | None = None,
                         **options) -> DataFrame:
    """Daily OEE cells kept current from the stream of raw machine-event loads."""
    return run_event_stream(spark, landing_dir, lake, with_oee=True, **options).gold_oee()


def stoppage_alerts(spark: SparkSession, landing_dir: str, lake: Lake | None = None, limit_min: float = 120,
                    max_delay_days: int = 7, **options) -> DataFrame:
    """Work centers whose joined stops last longer than ``limit_min`` minutes; replaces ``stoppage_alerts``.

    The stream keeps the current version of every event that was loaded in time. Alerts are
    drawn from these versions, so a correction changes, merges or withdraws them, and
    restarts or other cuts of the loads make no difference.
    """
    lake = lake or Lake(spark)
    name = options.pop("name", None) or "stoppages"
    store = run_event_stream(spark, landing_dir, lake, name=f"{name}_{max_delay_days}d",
                             max_delay_days=max_delay_days, **options)
    return lake.replace(long_stoppages(store.silver(), limit_min), "stoppage_alerts")


def load_groups(feed: DataFrame, period: str = "quarter") -> list[list[str]]:
    """Batch ids of a feed grouped by the calendar ``period`` of their load time, in load order."""
    loads = (feed.groupBy("_source_batch_id").agg(F.min("_ingested_at").alias("t"))
             .withColumn("p", F.date_trunc(period, "t")).orderBy("t", "_source_batch_id").collect())
    groups: dict = {}
    for row in loads:
        groups.setdefault(row["p"], []).append(row["_source_batch_id"])
    return [groups[p] for p in sorted(groups)]


def shipments_upsert(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge the shipment feed's new loads into silver by shipment id.

    A table lists the loads merged so far with their row counts and a hash of their
    rows. The merge keeps each id's latest version whatever the order, so all new loads
    go in at once and a repeated one changes nothing. Where a merged load has other rows
    by now, its old ones may have won over others, so all loads go into a new store.
    """
    apply_runtime_conf(spark)
    lake = lake or Lake(spark)
    feed = read_table(spark, source_dir, "shipments")
    name = f"shipments_{_fingerprint(source_dir)}"
    merged = f"upserted_loads_{name}"
    # Hashes skip nulls, so where they stand is hashed too.
    row_hash = F.xxhash64(*feed.columns, *[F.isnull(c) for c in feed.columns]).cast("decimal(20,0)")
    loads = feed.groupBy(F.col("_source_batch_id").alias("load")).agg(
        F.count(F.lit(1)).alias("load_rows"), F.sum(row_hash).alias("load_hash"))
    current = None
    if lake.exists(merged) and "load_hash" in lake.table(merged).columns:
        known = lake.table(merged).select(F.col("load").alias("_load"), F.col("load_rows").alias("_rows"),
                                          F.col("load_hash").alias("_hash"), "store")
        same = (F.col("load").eqNullSafe(F.col("_load")) & (F.col("load_rows") == F.col("_rows"))
                & (F.col("load_hash") == F.col("_hash")))
        if known.join(loads, same, "left_anti").isEmpty():
            current = known.select("store").first()
    if current:
        loads = loads.join(known, same, "left_anti")
    version = current.store if current else uuid.uuid4().hex
    store = _store(spark, lake, "shipments", f"{name}_{version}", False)
    new = feed.join(loads, F.col("_source_batch_id").eqNullSafe(F.col("load")), "left_semi")
    store.apply(new, uuid.uuid4().hex)
    (lake.append if current else lake.replace)(loads.withColumn("store", F.lit(version)), merged)
    return store.silver()
