"""One callable per job: ``job(spark, source_dir, **parameters) -> DataFrame``.

``source_dir`` holds the raw feeds and masters as ``<name>.parquet``. Jobs
whose purpose is to maintain a table write it to the :class:`Lake` (by
default under the session's warehouse folder) and return the stored table;
report jobs return a lazy DataFrame for the caller to collect or write.

Report windows are "as of" a day. Without ``as_of`` the latest business
date present in the feeds is used, so a report over loaded data is
reproducible; schedulers pass the run date explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantops.operators import risk as risk_ops
import datetime as dt

from plantops.operators import profile as profiling
from plantops.operators.dedupe import latest_now_and_before
from plantops.operators.quality import expect_or_drop
from plantops.operators.silver import SPECS, typed
from plantops.plans import (
    alerts, catalog, changes, cleaning, dashboard, history, joblogs, questions, refresh, relief, reports, scorecards,
    supply, trends,
)
from plantops.plans.risk import PREDICTIONS_TABLE, RiskRun, backtest, utc_now
from plantops.plans.layers import Layers
from plantops.session import apply_runtime_conf
from plantops.sources.bronze import read_table
from plantops.sources.descriptions import TABLES
from plantops.sources.lake import Lake, cut_lineage


def _layers(spark: SparkSession, source_dir: str) -> Layers:
    return Layers(spark, source_dir)


def _report_layers(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> Layers:
    """Layers that read gold tables as stored where these are current."""
    return Layers(spark, source_dir, lake=lake or Lake(spark))


# -- masters and silver ----------------------------------------------------

def _write_silver(spark, source_dir, feed, lake=None) -> DataFrame:
    return cleaning.write_silver(_layers(spark, source_dir), feed, lake or Lake(spark))


def silver_machine_events(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current version per event id, typed, dateless rows dropped; replaces ``silver_machine_events``."""
    return _write_silver(spark, source_dir, "machine_events", lake)


def silver_production_orders(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current version per order id, typed, dateless rows dropped."""
    return _write_silver(spark, source_dir, "production_orders", lake)


def silver_shipments(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current version per shipment id, typed, dateless rows dropped."""
    return _write_silver(spark, source_dir, "shipments", lake)


def silver_material_availability(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current version per receipt record, typed, dateless rows dropped."""
    return _write_silver(spark, source_dir, "material_availability", lake)


def silver_planner_forecasts(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current version per forecast id, typed, dateless rows dropped."""
    return _write_silver(spark, source_dir, "planner_forecasts", lake)


def silver_plant_pnl(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current version per P&L record, dateless rows dropped."""
    return _write_silver(spark, source_dir, "plant_pnl", lake)


def expectation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts of every quality rule over the cleaned tables and OEE."""
    return cleaning.expectation_report(_layers(spark, source_dir))


def load_dimensions(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the six masters as ``silver_dim_*``; returns table names and row counts."""
    return cleaning.load_dimensions(_layers(spark, source_dir), lake or Lake(spark))


def calendar_dim(spark: SparkSession, source_dir: str, start="2023-01-01", end="2026-12-31",
                 lake: Lake | None = None) -> DataFrame:
    """Publish the date dimension ``silver_dim_date`` and report fact dates outside it."""
    return cleaning.calendar_dim(_layers(spark, source_dir), lake or Lake(spark), start, end)


def feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival quality of the six raw feeds per load month: loads, late and dateless rows, delays."""
    return cleaning.feed_freshness(_layers(spark, source_dir))


def resend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw feed: rows, ids, ids re-sent in later loads and re-sends that moved the business date."""
    return cleaning.resend_summary(_layers(spark, source_dir))


# -- gold ------------------------------------------------------------------

def _write_gold(spark, source_dir, name, lake=None) -> DataFrame:
    return cleaning.write_gold(_layers(spark, source_dir), name, lake or Lake(spark))


def gold_plant_oee(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Daily OEE per plant, work center, product and date; replaces ``gold_plant_oee``."""
    return _write_gold(spark, source_dir, "gold_plant_oee", lake)


def gold_on_time_delivery(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Daily on-time delivery per plant, customer, product family and date."""
    return _write_gold(spark, source_dir, "gold_on_time_delivery", lake)


def gold_plant_margin(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Daily revenue, cost and mean margin per plant, product, customer and date."""
    return _write_gold(spark, source_dir, "gold_plant_margin", lake)


def gold_inventory_lead_time(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Daily receipts, lead time and availability per plant, supplier and date."""
    return _write_gold(spark, source_dir, "gold_inventory_lead_time", lake)


def gold_capacity_utilization(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Daily demand, capacity and utilization per plant, product and date."""
    return _write_gold(spark, source_dir, "gold_capacity_utilization", lake)


# -- operational pages -------------------------------------------------------

def executive_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return reports.executive_summary(_report_layers(spark, source_dir), as_of)


def margin_target_status(spark: SparkSession, source_dir: str, as_of=None, target: float = 9.0) -> DataFrame:
    return reports.margin_target_status(_report_layers(spark, source_dir), as_of, target)


def top_plants_oee(spark: SparkSession, source_dir: str, as_of=None, limit: int = 3) -> DataFrame:
    return reports.top_plants_oee(_report_layers(spark, source_dir), as_of, limit)


def lead_time_alert(spark: SparkSession, source_dir: str, as_of=None, threshold_days: float = 14,
                    min_availability: float = 0.9) -> DataFrame:
    return reports.lead_time_alert(_report_layers(spark, source_dir), as_of, threshold_days, min_availability)


def plant_oee_detail(spark: SparkSession, source_dir: str, start=None, end=None,
                     program_type: str | None = None) -> DataFrame:
    return reports.plant_oee_detail(_report_layers(spark, source_dir), start, end, program_type)


def on_time_detail(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return reports.on_time_detail(_report_layers(spark, source_dir), start, end)


def margin_detail(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return reports.margin_detail(_report_layers(spark, source_dir), start, end)


def inventory_detail(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return reports.inventory_detail(_report_layers(spark, source_dir), start, end)


def detail_headline(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return reports.detail_headline(_report_layers(spark, source_dir), start, end)


# -- dashboard -------------------------------------------------------------

def oee_by_plant(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return dashboard.oee_by_plant(_report_layers(spark, source_dir), as_of)


def on_time_by_plant(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return dashboard.on_time_by_plant(_report_layers(spark, source_dir), as_of)


def margin_by_plant(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return dashboard.margin_by_plant(_report_layers(spark, source_dir), as_of)


def plant_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.plant_list(_report_layers(spark, source_dir))


def product_family_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.product_family_list(_report_layers(spark, source_dir))


def oee_trend(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return dashboard.oee_trend(_report_layers(spark, source_dir), as_of)


def on_time_trend(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return dashboard.on_time_trend(_report_layers(spark, source_dir), as_of)


def filtered_oee(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return dashboard.filtered_oee(_report_layers(spark, source_dir), as_of)


def filtered_on_time(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return dashboard.filtered_on_time(_report_layers(spark, source_dir), as_of)


def filtered_margin(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return dashboard.filtered_margin(_report_layers(spark, source_dir), as_of)


def plant_cross_filter(spark: SparkSession, source_dir: str, plant_id: str | None = None,
                       as_of=None) -> DataFrame:
    return dashboard.plant_cross_filter(_report_layers(spark, source_dir), plant_id, as_of)


# -- business questions ------------------------------------------------------

def margin_by_plant_region(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.margin_by_plant_region(_report_layers(spark, source_dir), as_of)


def lowest_margin_programs(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.lowest_margin_programs(_report_layers(spark, source_dir), as_of)


def ev_on_time_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.ev_on_time_rate(_report_layers(spark, source_dir), as_of)


def plants_missing_delivery_target(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.plants_missing_delivery_target(_report_layers(spark, source_dir), as_of)


def on_time_trend_by_customer(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.on_time_trend_by_customer(_report_layers(spark, source_dir), as_of)


def lowest_oee_plants(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.lowest_oee_plants(_report_layers(spark, source_dir), as_of)


def downtime_hotspots(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.downtime_hotspots(_report_layers(spark, source_dir), as_of)


def receipts_by_plant(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.receipts_by_plant(_report_layers(spark, source_dir), as_of)


def least_reliable_suppliers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.least_reliable_suppliers(_report_layers(spark, source_dir), as_of)


def margin_ev_vs_adas(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.margin_ev_vs_adas(_report_layers(spark, source_dir), as_of)


def utilization_by_plant(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.utilization_by_plant(_report_layers(spark, source_dir), as_of)


def quarter_margin_by_plant(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.quarter_margin_by_plant(_report_layers(spark, source_dir), as_of)


def demand_vs_capacity(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.demand_vs_capacity(_report_layers(spark, source_dir), as_of)


def plants_over_capacity(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return questions.plants_over_capacity(_report_layers(spark, source_dir), as_of)


# -- alerts ----------------------------------------------------------------

def margin_breaches(spark: SparkSession, source_dir: str, as_of=None, threshold: float = 8.0) -> DataFrame:
    return alerts.margin_breaches(_report_layers(spark, source_dir), as_of, threshold)


def on_time_breaches(spark: SparkSession, source_dir: str, as_of=None, threshold: float = 95.0) -> DataFrame:
    return alerts.on_time_breaches(_report_layers(spark, source_dir), as_of, threshold)


def oee_breaches(spark: SparkSession, source_dir: str, as_of=None, threshold: float = 75.0) -> DataFrame:
    return alerts.oee_breaches(_report_layers(spark, source_dir), as_of, threshold)


def kpi_breach_summary(spark: SparkSession, source_dir: str, as_of=None, links: dict | None = None,
                       lake: Lake | None = None) -> DataFrame:
    """Replace ``alerts_kpi_breaches`` with one row per breaching KPI (empty when none)."""
    lake = lake or Lake(spark)
    return lake.replace(alerts.kpi_breach_summary(_report_layers(spark, source_dir), as_of, links),
                        "alerts_kpi_breaches")


# -- delivery-risk model -----------------------------------------------------

def _run(spark, source_dir, lake=None, model_version="1") -> RiskRun:
    return RiskRun(_layers(spark, source_dir), lake or Lake(spark), model_version)


def risk_label_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late label, weekday (Monday 0) and month of every cleaned shipment."""
    return risk_ops.risk_label_calendar(_layers(spark, source_dir).silver("shipments"))


def order_backlog_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk_ops.order_backlog_features(_layers(spark, source_dir).silver("production_orders"))


def material_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk_ops.material_features(_layers(spark, source_dir).silver("material_availability"))


def capacity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk_ops.capacity_features(_layers(spark, source_dir).silver("planner_forecasts"))


def last_known_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shipment with its plant's last lead time, availability and utilization from before its date."""
    L = _layers(spark, source_dir)
    return risk_ops.last_known_features(
        L.silver("shipments"), risk_ops.material_features(L.silver("material_availability")),
        risk_ops.capacity_features(L.silver("planner_forecasts")))


def risk_features(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """The eleven-feature table: one row per cleaned shipment, with category codes."""
    return _run(spark, source_dir, lake).features


def encode_categories(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Plant, customer and carrier codes of every cleaned shipment."""
    shipments = _layers(spark, source_dir).silver("shipments").select("shipment_id", *risk_ops.CATEGORIES)
    return risk_ops.encode(risk_ops.fit_encoder(shipments), shipments).select("shipment_id", *risk_ops.ENCODED)


def stratified_split(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """80/20 train/test assignment of the feature rows, exact per label."""
    return _run(spark, source_dir, lake).split


def train_risk_model(spark: SparkSession, source_dir: str, model_version: str = "1",
                     lake: Lake | None = None) -> DataFrame:
    """Fit the forest, save it with its encoders, record parameters and hold-out metrics."""
    run = _run(spark, source_dir, lake, model_version)
    run.save()
    run.record(run.evaluation(run.model))
    return run.train_summary()


def evaluate_risk_model(spark: SparkSession, source_dir: str, model_version: str = "1",
                        lake: Lake | None = None) -> DataFrame:
    """Hold-out accuracy and ROC AUC of the saved model, recorded with its parameters."""
    run = _run(spark, source_dir, lake, model_version)
    evaluation = run.evaluation(run.saved_model()).cache()
    run.record(evaluation)
    return evaluation


def backtest_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy and ROC AUC of each quarter's shipments, scored by a model of the time before."""
    return backtest(_layers(spark, source_dir))


def risk_model_roundtrip(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Scores of the fitted model and of its saved-and-reloaded copy, per shipment."""
    return _run(spark, source_dir, lake).roundtrip()


def score_shipments(spark: SparkSession, source_dir: str, model_version: str = "1", scored_at=None,
                    lake: Lake | None = None) -> DataFrame:
    """Score every cleaned shipment; replaces ``ml_delivery_risk_predictions``."""
    return _run(spark, source_dir, lake, model_version).score_and_write(scored_at)


def _predictions(spark, source_dir, lake=None) -> tuple[Layers, DataFrame]:
    run = _run(spark, source_dir, lake)
    return _report_layers(spark, source_dir, run.lake), run.current_predictions()


def riskiest_shipments(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    return reports.riskiest_shipments(_predictions(spark, source_dir)[1], limit)


def high_risk_in_top(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    return reports.high_risk_in_top(_predictions(spark, source_dir)[1], limit)


def delivery_risk_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_risk_measures(_predictions(spark, source_dir)[1])


def kpi_snapshot(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    L, predictions = _predictions(spark, source_dir)
    return dashboard.kpi_snapshot(L, predictions, as_of)


def delivery_risk_by_plant(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    L, predictions = _predictions(spark, source_dir)
    return questions.delivery_risk_by_plant(L, reports.delivery_risk_measures(predictions), as_of)


# -- scorecards and row-level derivations ---------------------------------------

def plant_scorecard(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return scorecards.plant_scorecard(_report_layers(spark, source_dir), as_of)


def supplier_scorecard(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return scorecards.supplier_scorecard(_report_layers(spark, source_dir), as_of)


def downtime_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.downtime_percentiles(_report_layers(spark, source_dir))


def shipment_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.shipment_timing(_layers(spark, source_dir).silver("shipments"))


def row_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.row_margin(_layers(spark, source_dir).silver("plant_pnl"))


def format_kpis(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The margin-by-plant dashboard rows rendered as display strings."""
    return scorecards.format_kpis(dashboard.margin_by_plant(_report_layers(spark, source_dir), as_of))


# -- longer views ------------------------------------------------------------

def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned demand against ordered quantities per plant and month."""
    return trends.forecast_accuracy(_layers(spark, source_dir))


def kpi_drilldown(spark: SparkSession, source_dir: str, period: str = "month") -> DataFrame:
    """OEE, delivery and margin per period from the whole company down to the plant."""
    return trends.kpi_drilldown(_report_layers(spark, source_dir), period)


def work_center_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures, mean time to repair and mean time between failures per work center."""
    return trends.work_center_reliability(_layers(spark, source_dir))


def work_center_survival(spark: SparkSession, source_dir: str, hours=(8, 24, 72, 168, 336, 720)) -> DataFrame:
    """Share of work centers still running so many hours after a repair, per asset type."""
    return trends.work_center_survival(_layers(spark, source_dir), hours)


def kpi_change_drivers(spark: SparkSession, source_dir: str, period: str = "month") -> DataFrame:
    """Each change in OEE, delivery or margin divided among plants, products and customers."""
    return changes.kpi_change_drivers(_report_layers(spark, source_dir), period)


def kpi_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dates on which a plant's OEE, on-time rate or margin moved to a lasting new level."""
    return changes.kpi_level_shifts(_report_layers(spark, source_dir))


def supplier_failure_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each customer's quantity depends on each supplier."""
    return supply.supplier_failure_reach(_layers(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str, first_month=None) -> DataFrame:
    """The quantity customers will likely order per product in each of three months."""
    return supply.demand_forecast(_layers(spark, source_dir), first_month)


def relieve_overloaded_plants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production hours to move each week from plants over capacity to plants with room."""
    return relief.relieve_overloaded_plants(_layers(spark, source_dir))


def id_repairs(spark: SparkSession, source_dir: str, max_edits: int = 1) -> DataFrame:
    """The master id that each unknown id of the cleaned facts was most likely meant to be."""
    return supply.id_repairs(_layers(spark, source_dir), max_edits)


def key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many ids of the cleaned facts match their master, could be repaired, or are unknown."""
    return trends.key_integrity(_layers(spark, source_dir))


def restated_kpis(spark: SparkSession, source_dir: str, close_days: int = 1) -> DataFrame:
    """How late and corrected loads moved each plant's monthly KPIs since their first report."""
    return trends.restated_kpis(_layers(spark, source_dir), close_days)


# -- logs of earlier runs ------------------------------------------------------

def _log(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    apply_runtime_conf(spark)
    return read_table(spark, source_dir, name)


def refresh_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Progress of every daily refresh per table, with attempts and repeated finishes."""
    return joblogs.refresh_run_log(_log(spark, source_dir, "run_records"))


def expectation_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily pass rate of every quality rule and its change."""
    return joblogs.expectation_trend(_log(spark, source_dir, "rule_counts"))


def model_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out accuracy and ROC AUC of every recorded model version."""
    return joblogs.model_run_history(_log(spark, source_dir, "holdout_scores"))


# -- catalog ----------------------------------------------------------------

def publish_metric_views(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write the OEE, delivery and margin gold tables, then publish every view whose source exists."""
    lake = lake or Lake(spark)
    L = _layers(spark, source_dir)
    for name in ("gold_plant_oee", "gold_on_time_delivery", "gold_plant_margin"):
        cleaning.write_gold(L, name, lake)
    return catalog.publish_metric_views(lake)


def apply_table_comments(spark: SparkSession, source_dir: str, comments=None,
                         lake: Lake | None = None) -> DataFrame:
    """Write the masters, calendar, silver and gold tables, then set their descriptions."""
    lake = lake or Lake(spark)
    L = _layers(spark, source_dir)
    cleaning.load_dimensions(L, lake)
    cleaning.calendar_dim(L, lake)
    for feed in ("machine_events", "production_orders", "shipments", "material_availability",
                 "planner_forecasts", "plant_pnl"):
        cleaning.write_silver(L, feed, lake)
    for name in ("gold_plant_oee", "gold_on_time_delivery", "gold_plant_margin",
                 "gold_inventory_lead_time", "gold_capacity_utilization"):
        cleaning.write_gold(L, name, lake)
    return catalog.apply_table_comments(lake, comments if comments is not None else catalog.TABLE_COMMENTS)


def metric_measures(spark: SparkSession, source_dir: str, as_of=None, **choice) -> DataFrame:
    """OEE, delivery and margin measures, last 90 days; per plant unless ``choice`` names another grain.

    ``choice`` holds ``days``, ``measures``, ``by`` and ``where`` of ``catalog.metric_measures``.
    """
    return catalog.metric_measures(_report_layers(spark, source_dir), as_of, **choice)


# -- monitoring --------------------------------------------------------------

def _monitored(L: Layers, predictions: DataFrame) -> dict:
    """The gold tables and predictions, each materialised once: profiling reads them several times."""
    tables = {name: L.gold(name) for name in ("gold_plant_oee", "gold_on_time_delivery", "gold_plant_margin",
                                              "gold_inventory_lead_time", "gold_capacity_utilization")}
    tables[PREDICTIONS_TABLE] = predictions
    return {name: cut_lineage(df) for name, df in tables.items()}


def _store_shared_silver(L: Layers) -> None:
    """Clean the feeds that both gold tables and the model's features read once, not for each of them."""
    for feed in ("shipments", "material_availability", "planner_forecasts"):
        L.use(SPECS[feed].table, cut_lineage(L.silver(feed)))


def _store_silver_of_both(L: Layers, earlier: Layers) -> None:
    """Clean every feed once for two snapshots: ``L`` of all loads and ``earlier`` of those before a time."""
    for feed, spec in SPECS.items():
        versions = latest_now_and_before(L.feed(feed), spec.key, earlier.loaded_before)
        stored = cut_lineage(expect_or_drop(typed(versions, spec), list(spec.rules)))
        for snapshot, flag in ((L, "is_now"), (earlier, "was_then")):
            snapshot.use(spec.table, stored.where(flag).drop("is_now", "was_then"))


def profile_tables(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Profile every column of the gold tables and predictions; replaces ``monitoring_profiles``."""
    lake = lake or Lake(spark)
    run = _run(spark, source_dir, lake)
    _store_shared_silver(run.L)
    profile = profiling.profile_tables(_monitored(run.L, run.predictions()))
    stored = lake.replace(profile.withColumn("profiled_at", F.lit(utc_now())), refresh.PROFILE_TABLE)
    return stored.drop("profiled_at")


def profile_drift(spark: SparkSession, source_dir: str, as_of=None, days_back: int = 30,
                  lake: Lake | None = None) -> DataFrame:
    """Drift of the gold tables and predictions between the loads of ``days_back`` days ago and now.

    The previous snapshot is rebuilt from the loads ingested before
    ``as_of - days_back``; both snapshots are scored with the current model.
    """
    lake = lake or Lake(spark)
    run = _run(spark, source_dir, lake)
    cutoff = dt.datetime.combine(run.L.as_of(as_of) - dt.timedelta(days=days_back), dt.time(), dt.timezone.utc)
    earlier = Layers(spark, source_dir, loaded_before=cutoff)
    _store_silver_of_both(run.L, earlier)
    earlier_run = RiskRun(earlier, lake)
    previous = _monitored(earlier, risk_ops.predictions(run.saved_model(), earlier_run.base, "1", utc_now()))
    current = _monitored(run.L, run.predictions())
    return profiling.profile_drift(previous, current)


def profile_history(spark: SparkSession, source_dir: str, period: str = "month", lake: Lake | None = None) -> DataFrame:
    """Profile of every gold column per week, month or quarter, from the stored ``daily_profiles``.

    The summaries are made again only when the feeds have changed.
    """
    return history.profile_history(_report_layers(spark, source_dir, lake), period)


# -- daily job ---------------------------------------------------------------

def daily_refresh(spark: SparkSession, source_dir: str, as_of=None, model_version: str = "1",
                  lake: Lake | None = None) -> DataFrame:
    """Run or resume the whole daily job; one row per written table with its row count."""
    return refresh.daily_refresh(_layers(spark, source_dir), lake or Lake(spark), as_of, model_version)


def refresh_reports(spark: SparkSession, source_dir: str, as_of=None, lake: Lake | None = None) -> DataFrame:
    """Store every dashboard dataset and page report, built from the stored KPI tables and predictions."""
    return refresh.refresh_reports(_layers(spark, source_dir), lake or Lake(spark), as_of)


def data_dictionary(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every column of the published tables with its type and description; writes missing tables first."""
    lake = lake or Lake(spark)
    if not all(map(lake.exists, TABLES)):
        daily_refresh(spark, source_dir, lake=lake)
    return catalog.data_dictionary(lake)
