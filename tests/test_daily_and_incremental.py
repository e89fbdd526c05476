"""The daily job (order, resume, repeat) and the incremental upkeep (stream, upsert, restart)."""

from __future__ import annotations

import datetime as dt
import tempfile
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.operators.gold import gold_plant_oee
from plantops.operators.silver import SPECS, clean_feed
from plantops.plans.layers import Layers
from plantops.plans.refresh import PROGRESS_TABLE, daily_refresh
from plantops.schemas import BRONZE, DIMENSIONS
from plantops.sources.bronze import read_table
from plantops.sources.lake import Lake
from plantops.streaming import jobs as stream_jobs
from plantops.streaming.jobs import load_groups
from plantops.streaming.upkeep import CurrentVersionStore


def same_rows(a, b) -> bool:
    cols = b.columns
    a = a.select(cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def fresh_lake(spark) -> Lake:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return Lake(spark, root=root, database="lake_" + root.rsplit("-", 1)[-1].lower())


def test_daily_refresh_writes_every_table_and_resumes(spark, sf_tiny):
    lake = fresh_lake(spark)
    manifest = {r.table_name: r.row_count for r in daily_refresh(Layers(spark, sf_tiny), lake).collect()}
    for table in ("silver_dim_plant", "silver_dim_date", "silver_shipments", "gold_plant_oee",
                  "ml_delivery_risk_predictions", "alerts_kpi_breaches", "monitoring_profiles"):
        assert manifest[table] == lake.table(table).count()
    assert manifest["silver_dim_date"] == 1461
    progress = lake.table(PROGRESS_TABLE).count()
    again = {r.table_name: r.row_count for r in daily_refresh(Layers(spark, sf_tiny), lake).collect()}
    assert again == manifest and lake.table(PROGRESS_TABLE).count() == progress


def test_daily_refresh_resumed_after_a_stop_matches_a_full_run(spark, sf_tiny):
    full = fresh_lake(spark)
    daily_refresh(Layers(spark, sf_tiny), full)
    stopped = fresh_lake(spark)
    layers = Layers(spark, sf_tiny)
    original = stopped.replace

    def stop_at_gold(df, name, made_from=None):
        if name == "gold_plant_margin":
            raise RuntimeError("stopped")
        return original(df, name, made_from)

    stopped.replace = stop_at_gold
    try:
        daily_refresh(layers, stopped)
    except RuntimeError:
        pass
    stopped.replace = original
    daily_refresh(Layers(spark, sf_tiny), stopped)
    for table in ("silver_machine_events", "gold_plant_oee", "gold_plant_margin", "alerts_kpi_breaches"):
        assert same_rows(stopped.table(table), full.table(table)), table


def test_upsert_merges_loads_that_arrive_later(spark, sf_tiny):
    lake = fresh_lake(spark)
    feed = read_table(spark, sf_tiny, "shipments")
    folder = lake.path("deliveries")
    late = F.pmod(F.xxhash64("_source_batch_id"), F.lit(3)) == 0
    for delivery in (feed.where(~late | late.isNull()), feed.where(late)):
        delivery.write.mode("append").parquet(f"{folder}/shipments.parquet")
        merged = stream_jobs.shipments_upsert(spark, folder, lake=lake)
        assert same_rows(merged, Layers(spark, folder).silver("shipments"))
    assert same_rows(stream_jobs.shipments_upsert(spark, folder, lake=lake), merged)
    assert same_rows(merged, Layers(spark, sf_tiny).silver("shipments"))


def test_upsert_takes_over_a_load_delivered_again_with_other_values(spark, sf_tiny):
    lake = fresh_lake(spark)
    feed = read_table(spark, sf_tiny, "shipments")
    folder = lake.path("deliveries")
    # Made-up corrections: as many rows, loaded at the same time, with values that sort lower.
    load = feed.where("_source_batch_id is not null").agg(F.min("_source_batch_id")).first()[0]
    corrected = feed.withColumn("carrier_id", F.when(F.col("_source_batch_id") == load, "").otherwise(F.col("carrier_id")))
    for delivery in (feed, corrected):
        delivery.write.mode("overwrite").parquet(f"{folder}/shipments.parquet")
        merged = stream_jobs.shipments_upsert(spark, folder, lake=lake)
        assert same_rows(merged, Layers(spark, folder).silver("shipments"))
    assert merged.where("carrier_id = ''").count() > 0


def test_store_keeps_rows_and_files_across_sessions(spark):
    lake = fresh_lake(spark)
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "a int")
    lake.append(rows(1), "log")
    spark.sql(f"DROP TABLE {lake.qualified('log')}")  # as for a session with a catalog of its own
    other = Lake(spark, root=lake.root, database=lake.database)
    assert sorted(r.a for r in other.append(rows(2), "log").collect()) == [1, 2]
    held = lake.table("log")
    spark.sql(f"COMMENT ON TABLE {lake.qualified('log')} IS 'Numbers.'")
    other.replace(rows(3), "log")
    assert held.count() == 2 and [r.a for r in lake.table("log").collect()] == [3]
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {lake.qualified('log')}").collect()}
    assert described["Comment"] == "Numbers."


def test_daily_refresh_notices_changed_input_and_foreign_writes(spark, sf_tiny):
    lake = fresh_lake(spark)
    folder = lake.path("feeds")
    for name in (*BRONZE, *DIMENSIONS):
        read_table(spark, sf_tiny, name).write.parquet(f"{folder}/{name}.parquet")
    count = lambda: {r.table_name: r.row_count for r in daily_refresh(Layers(spark, folder), lake).collect()}
    first, trained = count(), lake.table("ml_risk_model_runs").count()
    lake.replace(spark.createDataFrame([(1,)], "a int"), "gold_plant_oee")
    assert count() == first and lake.table("gold_plant_oee").count() == first["gold_plant_oee"]
    assert lake.table("ml_risk_model_runs").count() == trained
    extra = read_table(spark, sf_tiny, "shipments").where("date is not null").limit(1)
    extra.withColumn("shipment_id", F.lit("late-load")).write.mode("append").parquet(f"{folder}/shipments.parquet")
    assert count()["silver_shipments"] == first["silver_shipments"] + 1


def test_out_of_order_and_repeated_batches_give_the_same_store(spark, sf_tiny):
    feed = read_table(spark, sf_tiny, "machine_events")
    groups = load_groups(feed, "quarter")
    store = CurrentVersionStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "machine_events",
                                BRONZE["machine_events"], with_oee=True)
    for i, ids in reversed(list(enumerate(groups))):
        store.apply(feed.filter(F.col("_source_batch_id").isin(ids)), f"g{i}")
    store.apply(feed.filter(F.col("_source_batch_id").isin(groups[0])), "g0")
    store.apply(feed.filter(F.col("_source_batch_id").isin(groups[0])), "again")
    L = Layers(spark, sf_tiny)
    assert same_rows(store.silver(), L.silver("machine_events"))
    assert same_rows(store.gold_oee(), L.gold("gold_plant_oee"))


def test_small_batches_add_small_parts_and_leave_readers_alone(spark, sf_odd):
    feed = read_table(spark, sf_odd, "machine_events")
    slices = [feed.where(F.pmod(F.hash(*feed.columns), F.lit(20)) == i) for i in range(20)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = CurrentVersionStore(spark, root, "machine_events", BRONZE["machine_events"], with_oee=True)
    assert store.silver().count() == store.gold_oee().count() == 0
    store.apply(reduce(DataFrame.unionAll, slices[9:]), "first")
    opened, rows = store.silver(), store.silver().collect()
    for i, batch in enumerate(slices[:9]):
        before = set(store._parts())
        store.apply(batch, str(i))
        if i == 2:
            (added,) = set(store._parts()) - before
            assert store._read([added], "rows").count() <= batch.count() < len(rows)
    for i in range(9, 12):  # the same rows again, until the parts are merged
        store.apply(feed, str(i))
    assert store._generation() > 0 and sorted(map(str, opened.collect())) == sorted(map(str, rows))
    # A part without its last file, as after a stop, doesn't count.
    feed.limit(5).write.parquet(f"{root}/generation-{store._generation()}/batch-stopped/x/rows")
    current = clean_feed(feed, SPECS["machine_events"])
    assert same_rows(store.silver(), current)
    assert same_rows(store.gold_oee(), gold_plant_oee(current))


def test_stream_resumes_after_a_stop(spark, sf_tiny):
    lake = fresh_lake(spark)
    feed = read_table(spark, sf_tiny, "machine_events")
    landing = lake.path("landing")
    groups = load_groups(feed, "quarter")
    half = len(groups) // 2
    for ids in groups[:half]:
        feed.filter(F.col("_source_batch_id").isin(ids)).coalesce(1).write.mode("append").parquet(landing)
    first = stream_jobs.oee_stream_aggregate(spark, landing, lake=lake, files_per_trigger=2, name="resume")
    assert first.count() > 0
    for ids in groups[half:]:
        feed.filter(F.col("_source_batch_id").isin(ids)).coalesce(1).write.mode("append").parquet(landing)
    final = stream_jobs.oee_stream_aggregate(spark, landing, lake=lake, files_per_trigger=2, name="resume")
    assert same_rows(final, Layers(spark, sf_tiny).gold("gold_plant_oee"))
    silver = stream_jobs.machine_events_stream_to_silver(spark, landing, lake=lake, files_per_trigger=4)
    assert same_rows(silver, Layers(spark, sf_tiny).silver("machine_events"))
    assert dt.date(2024, 1, 1) <= final.agg(F.min("date")).first()[0]
