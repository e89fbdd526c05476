"""Each job against its DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import inspect

import pytest

from plantops import jobs
from plantops.operators import gold, risk, silver
from plantops.plans import (
    alerts, changes, cleaning, dashboard, joblogs, questions, reports, scorecards, supply, trends,
)
from tests.conftest import assert_same_rows, duck, rows_of

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "silver_machine_events": (jobs.silver_machine_events, silver.SILVER_MACHINE_EVENTS_SQL, False),
    "silver_production_orders": (jobs.silver_production_orders, silver.SILVER_PRODUCTION_ORDERS_SQL, False),
    "silver_shipments": (jobs.silver_shipments, silver.SILVER_SHIPMENTS_SQL, False),
    "silver_material_availability": (jobs.silver_material_availability, silver.SILVER_MATERIAL_AVAILABILITY_SQL, False),
    "silver_planner_forecasts": (jobs.silver_planner_forecasts, silver.SILVER_PLANNER_FORECASTS_SQL, False),
    "silver_plant_pnl": (jobs.silver_plant_pnl, silver.SILVER_PLANT_PNL_SQL, False),
    "expectation_report": (jobs.expectation_report, cleaning.EXPECTATION_REPORT_SQL, False),
    "load_dimensions": (jobs.load_dimensions, cleaning.LOAD_DIMENSIONS_SQL, False),
    "calendar_dim": (jobs.calendar_dim, cleaning.CALENDAR_DIM_SQL, False),
    "feed_freshness": (jobs.feed_freshness, cleaning.FEED_FRESHNESS_SQL, True),
    "resend_summary": (jobs.resend_summary, cleaning.RESEND_SUMMARY_SQL, True),
    "gold_plant_oee": (jobs.gold_plant_oee, gold.GOLD_PLANT_OEE_SQL, False),
    "gold_on_time_delivery": (jobs.gold_on_time_delivery, gold.GOLD_ON_TIME_DELIVERY_SQL, False),
    "gold_plant_margin": (jobs.gold_plant_margin, gold.GOLD_PLANT_MARGIN_SQL, False),
    "gold_inventory_lead_time": (jobs.gold_inventory_lead_time, gold.GOLD_INVENTORY_LEAD_TIME_SQL, False),
    "gold_capacity_utilization": (jobs.gold_capacity_utilization, gold.GOLD_CAPACITY_UTILIZATION_SQL, False),
    "shipment_timing": (jobs.shipment_timing, scorecards.SHIPMENT_TIMING_SQL, False),
    "row_margin": (jobs.row_margin, scorecards.ROW_MARGIN_SQL, False),
    "executive_summary": (jobs.executive_summary, reports.EXECUTIVE_SUMMARY_SQL, False),
    "margin_target_status": (jobs.margin_target_status, reports.MARGIN_TARGET_STATUS_SQL, False),
    "top_plants_oee": (jobs.top_plants_oee, reports.TOP_PLANTS_OEE_SQL, True),
    "lead_time_alert": (jobs.lead_time_alert, reports.LEAD_TIME_ALERT_SQL, True),
    "plant_oee_detail": (jobs.plant_oee_detail, reports.PLANT_OEE_DETAIL_SQL, False),
    "on_time_detail": (jobs.on_time_detail, reports.ON_TIME_DETAIL_SQL, False),
    "margin_detail": (jobs.margin_detail, reports.MARGIN_DETAIL_SQL, False),
    "inventory_detail": (jobs.inventory_detail, reports.INVENTORY_DETAIL_SQL, False),
    "detail_headline": (jobs.detail_headline, reports.DETAIL_HEADLINE_SQL, False),
    "oee_by_plant": (jobs.oee_by_plant, dashboard.OEE_BY_PLANT_SQL, True),
    "on_time_by_plant": (jobs.on_time_by_plant, dashboard.ON_TIME_BY_PLANT_SQL, True),
    "margin_by_plant": (jobs.margin_by_plant, dashboard.MARGIN_BY_PLANT_SQL, True),
    "plant_list": (jobs.plant_list, dashboard.PLANT_LIST_SQL, True),
    "product_family_list": (jobs.product_family_list, dashboard.PRODUCT_FAMILY_LIST_SQL, True),
    "oee_trend": (jobs.oee_trend, dashboard.OEE_TREND_SQL, True),
    "on_time_trend": (jobs.on_time_trend, dashboard.ON_TIME_TREND_SQL, True),
    "filtered_oee": (jobs.filtered_oee, dashboard.FILTERED_OEE_SQL, False),
    "filtered_on_time": (jobs.filtered_on_time, dashboard.FILTERED_ON_TIME_SQL, False),
    "filtered_margin": (jobs.filtered_margin, dashboard.FILTERED_MARGIN_SQL, False),
    "plant_cross_filter": (jobs.plant_cross_filter, dashboard.PLANT_CROSS_FILTER_SQL, False),
    "margin_by_plant_region": (jobs.margin_by_plant_region, questions.MARGIN_BY_PLANT_REGION_SQL, True),
    "lowest_margin_programs": (jobs.lowest_margin_programs, questions.LOWEST_MARGIN_PROGRAMS_SQL, True),
    "ev_on_time_rate": (jobs.ev_on_time_rate, questions.EV_ON_TIME_RATE_SQL, False),
    "plants_missing_delivery_target": (jobs.plants_missing_delivery_target,
                                       questions.PLANTS_MISSING_DELIVERY_TARGET_SQL, True),
    "on_time_trend_by_customer": (jobs.on_time_trend_by_customer, questions.ON_TIME_TREND_BY_CUSTOMER_SQL, True),
    "lowest_oee_plants": (jobs.lowest_oee_plants, questions.LOWEST_OEE_PLANTS_SQL, True),
    "downtime_hotspots": (jobs.downtime_hotspots, questions.DOWNTIME_HOTSPOTS_SQL, True),
    "receipts_by_plant": (jobs.receipts_by_plant, questions.RECEIPTS_BY_PLANT_SQL, True),
    "least_reliable_suppliers": (jobs.least_reliable_suppliers, questions.LEAST_RELIABLE_SUPPLIERS_SQL, True),
    "margin_ev_vs_adas": (jobs.margin_ev_vs_adas, questions.MARGIN_EV_VS_ADAS_SQL, True),
    "utilization_by_plant": (jobs.utilization_by_plant, questions.UTILIZATION_BY_PLANT_SQL, True),
    "quarter_margin_by_plant": (jobs.quarter_margin_by_plant, questions.QUARTER_MARGIN_BY_PLANT_SQL, True),
    "demand_vs_capacity": (jobs.demand_vs_capacity, questions.DEMAND_VS_CAPACITY_SQL, True),
    "plants_over_capacity": (jobs.plants_over_capacity, questions.PLANTS_OVER_CAPACITY_SQL, True),
    "margin_breaches": (jobs.margin_breaches, alerts.MARGIN_BREACHES_SQL, False),
    "on_time_breaches": (jobs.on_time_breaches, alerts.ON_TIME_BREACHES_SQL, False),
    "oee_breaches": (jobs.oee_breaches, alerts.OEE_BREACHES_SQL, False),
    "kpi_breach_summary": (jobs.kpi_breach_summary, alerts.KPI_BREACH_SUMMARY_SQL, False),
    "plant_scorecard": (jobs.plant_scorecard, scorecards.PLANT_SCORECARD_SQL, False),
    "supplier_scorecard": (jobs.supplier_scorecard, scorecards.SUPPLIER_SCORECARD_SQL, False),
    "risk_label_calendar": (jobs.risk_label_calendar, risk.RISK_LABEL_CALENDAR_SQL, False),
    "order_backlog_features": (jobs.order_backlog_features, risk.ORDER_BACKLOG_FEATURES_SQL, False),
    "material_features": (jobs.material_features, risk.MATERIAL_FEATURES_SQL, False),
    "capacity_features": (jobs.capacity_features, risk.CAPACITY_FEATURES_SQL, False),
    "encode_categories": (jobs.encode_categories, risk.ENCODE_CATEGORIES_SQL, False),
    "risk_features": (jobs.risk_features, risk.RISK_FEATURES_SQL, False),
    "forecast_accuracy": (jobs.forecast_accuracy, trends.FORECAST_ACCURACY_SQL, False),
    "kpi_drilldown": (jobs.kpi_drilldown, trends.KPI_DRILLDOWN_SQL, False),
    "work_center_reliability": (jobs.work_center_reliability, trends.WORK_CENTER_RELIABILITY_SQL, False),
    "key_integrity": (jobs.key_integrity, trends.KEY_INTEGRITY_SQL, False),
    "restated_kpis": (jobs.restated_kpis, trends.RESTATED_KPIS_SQL, False),
    "last_known_features": (jobs.last_known_features, risk.LAST_KNOWN_FEATURES_SQL, False),
    "work_center_survival": (jobs.work_center_survival, trends.WORK_CENTER_SURVIVAL_SQL, False),
    "kpi_change_drivers": (jobs.kpi_change_drivers, changes.KPI_CHANGE_DRIVERS_SQL, False),
    "supplier_failure_reach": (jobs.supplier_failure_reach, supply.SUPPLIER_FAILURE_REACH_SQL, False),
    "id_repairs": (jobs.id_repairs, supply.ID_REPAIRS_SQL, False),
    "refresh_run_log": (jobs.refresh_run_log, joblogs.REFRESH_RUN_LOG_SQL, False),
    "expectation_trend": (jobs.expectation_trend, joblogs.EXPECTATION_TREND_SQL, False),
    "model_run_history": (jobs.model_run_history, joblogs.MODEL_RUN_HISTORY_SQL, False),
}


def run_job(job, spark, sf_dir, lake):
    kwargs = {"lake": lake} if "lake" in inspect.signature(job).parameters else {}
    return job(spark, sf_dir, **kwargs)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, sf_small, lake):
    job, sql, ordered = CASES[name]
    result = run_job(job, spark, sf_small, lake)
    expected_frame = duck(sf_small).execute(sql)
    expected_columns = [d[0] for d in expected_frame.description]
    expected = rows_of(expected_frame.fetchall())
    assert result.columns == expected_columns
    assert_same_rows(rows_of(result.collect()), expected, ordered=ordered)


@pytest.mark.parametrize("name", ["gold_plant_oee", "silver_shipments", "feed_freshness", "resend_summary", "expectation_report", "risk_features",
                                  "plant_scorecard", "lead_time_alert", "restated_kpis", "kpi_drilldown",
                                  "last_known_features", "work_center_survival", "kpi_change_drivers",
                                  "supplier_failure_reach", "id_repairs", "work_center_reliability", "key_integrity", "forecast_accuracy",
                                  "refresh_run_log", "expectation_trend", "model_run_history"])
def test_matches_reference_sql_on_odd_rows(name, spark, sf_odd, lake):
    """The copy with extra nulls, repeated rows and repeated keys gives the same answers too."""
    job, sql, ordered = CASES[name]
    result = run_job(job, spark, sf_odd, lake)
    expected = rows_of(duck(sf_odd).execute(sql).fetchall())
    assert_same_rows(rows_of(result.collect()), expected, ordered=ordered)
