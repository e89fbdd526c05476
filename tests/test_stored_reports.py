"""Reports and descriptions over stored tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from plantops import jobs
from plantops.plans.layers import Layers
from plantops.plans import reports
from plantops.plans.refresh import REPORTS
from plantops.plans.risk import RiskRun
from plantops.schemas import FACT_FEEDS
from plantops.sources.bronze import read_table
from plantops.sources.lake import Lake
from tests.conftest import assert_same_rows, rows_of


def test_reports_come_from_stored_tables_and_match_a_rebuild(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(spark, root=root, database="stored_reports")
    counts = {r.report_name: r.row_count for r in jobs.refresh_reports(spark, sf_tiny, lake=lake).collect()}
    assert set(counts) == set(REPORTS)
    for name in ("oee_by_plant", "lead_time_alert", "executive_summary", "filtered_margin"):
        stored = rows_of(lake.table(f"report_{name}").collect())
        assert len(stored) == counts[name]
        assert_same_rows(stored, rows_of(getattr(jobs, name)(spark, sf_tiny).collect()))
    risky = lake.table("report_riskiest_shipments")
    assert risky.join(lake.table("ml_delivery_risk_predictions"), risky.columns, "left_anti").count() == 0

    before = lake.version("gold_plant_oee")
    again = {r.report_name: r.row_count for r in jobs.refresh_reports(spark, sf_tiny, lake=lake).collect()}
    assert again == counts and lake.version("gold_plant_oee") == before

    # Replacing a table keeps its descriptions.
    jobs.gold_plant_margin(spark, sf_tiny, lake=lake)
    rows = jobs.data_dictionary(spark, sf_tiny, lake=lake).collect()
    assert len({r.table_name for r in rows}) == 20
    assert all(r.table_comment and r.column_comment for r in rows)
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types["gold_plant_oee", "week"] == "INT" and types["silver_dim_date", "week"] == "BIGINT"


def test_reports_read_stored_gold_tables_while_these_are_current(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("machine_events", "dim_plant"):
        read_table(spark, sf_tiny, name).write.parquet(f"{folder}/{name}.parquet")
    lake = Lake(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"), database="current_gold")
    built = reports.top_plants_oee(Layers(spark, folder, lake=lake), "2025-12-31")
    stored = jobs.gold_plant_oee(spark, folder, lake=lake)
    read = reports.top_plants_oee(Layers(spark, folder, lake=lake), "2025-12-31")
    assert any(stored.inputFiles()[0].rsplit("/", 1)[0] in file for file in read.inputFiles())
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-12-01)" in plan and "event_id" not in plan
    assert read.collect() == built.collect()
    # With one more load, the stored table is out of date.
    read_table(spark, sf_tiny, "machine_events").limit(5).write.mode("append").parquet(f"{folder}/machine_events.parquet")
    renewed = Layers(spark, folder, lake=lake).gold("gold_plant_oee")
    assert all("gold_plant_oee" not in file for file in renewed.inputFiles())


def test_predictions_are_reused_until_the_model_changes(spark, sf_tiny):
    lake = Lake(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"), database="current_scores")
    stored = jobs.score_shipments(spark, sf_tiny, scored_at="2020-01-01", lake=lake)
    assert RiskRun(Layers(spark, sf_tiny), lake).current_predictions().inputFiles() == stored.inputFiles()
    RiskRun(Layers(spark, sf_tiny), lake).save()
    scored_at = RiskRun(Layers(spark, sf_tiny), lake).current_predictions().select(F.year("scored_at")).first()[0]
    assert scored_at > 2020


def test_labelled_rows_are_appended_once(spark):
    lake = Lake(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"), database="labelled_appends")
    for label in ("batch-1", "batch-1", "batch-11", None, None):
        lake.append(spark.range(2), "counts", once=label)
    assert lake.table("counts").count() == 8


def test_measures_at_a_chosen_grain_after_filters(spark, sf_tiny):
    found = jobs.metric_measures(
        spark, sf_tiny, days=400, measures={"mv_plant_margin": ["Revenue"]}, by=["program_type"],
        where={"plant_id": "PLT-0007"})
    L = Layers(spark, sf_tiny)
    cells = L.gold("gold_plant_margin").where(
        (F.col("plant_id") == "PLT-0007") & (F.col("date") >= L.as_of() - dt.timedelta(days=400)))
    expected = cells.join(L.dimension("product"), "product_id").groupBy("program_type").agg(F.sum("revenue"))
    assert found.columns == ["view_name", "program_type", "measure", "value"]
    assert_same_rows(rows_of(found.select("program_type", "value").collect()), rows_of(expected.collect()))


def test_plans_for_the_future_do_not_move_the_default_day(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for feed in FACT_FEEDS:
        rows = read_table(spark, sf_tiny, feed).limit(20)
        day = dt.date(2030, 1, 1) if feed == "planner_forecasts" else dt.date(2025, 3, 1)
        rows.withColumn("date", F.lit(day)).write.parquet(f"{folder}/{feed}.parquet")
    assert Layers(spark, folder).as_of() == dt.date(2025, 3, 1)
