"""Hand-computed cases for cleaning, KPI formulas and measure semantics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantops.functions.coerce import coerce_numerics
from plantops.functions.dates import trailing_days
from plantops.functions.kpi import mean
from plantops.operators import gold
from plantops.operators.dedupe import latest_per_key
from plantops.operators.metrics import MV_DELIVERY_RISK, query_metrics, reaggregate_metrics
from plantops.operators.quality import Rule, rule_counts
from plantops.operators.silver import SPECS, clean_feed, typed_current
from plantops.plans.cleaning import calendar_frame, stamp_ingest
from plantops.plans.scorecards import format_kpis, row_margin, shipment_timing
from plantops.schemas import BRONZE

D = dt.date
T = dt.datetime


def events(spark, rows):
    """Machine-event rows: (event_id, plant, wc, product, date, state, duration, throughput, loaded_at)."""
    data = [(e, p, w, pr, d, T(2024, 1, 1), s, dur, thr, at, "batch_x") for e, p, w, pr, d, s, dur, thr, at in rows]
    return spark.createDataFrame(data, BRONZE["machine_events"])


def oee_of(spark, rows):
    silver = clean_feed(events(spark, rows), SPECS["machine_events"])
    return gold.gold_plant_oee(silver).collect()


def test_oee_running_and_down(spark):
    r = oee_of(spark, [("a", "P", "W", "X", D(2024, 1, 1), "running", 90, 5, T(2024, 1, 2)),
                       ("b", "P", "W", "X", D(2024, 1, 1), "down", 10, 0, T(2024, 1, 2))])[0]
    assert (r.total_min, r.downtime_events, r.downtime_min, r.oee_pct, r.event_count) == (100, 1, 10, 90.0, 2)


def test_oee_zero_minute_down_event_is_full(spark):
    r = oee_of(spark, [("a", "P", "W", "X", D(2024, 1, 1), "down", 0, 0, T(2024, 1, 2))])[0]
    assert r.oee_pct == 100.0


def test_oee_unknown_downtime_is_zero(spark):
    r = oee_of(spark, [("a", "P", "W", "X", D(2024, 1, 1), "down", None, 0, T(2024, 1, 2))])[0]
    assert r.downtime_min is None and r.oee_pct == 0.0


def test_only_exact_down_counts(spark):
    r = oee_of(spark, [("a", "P", "W", "X", D(2024, 1, 1), "DOWN", 30, 0, T(2024, 1, 2)),
                       ("b", "P", "W", "X", D(2024, 1, 1), "down ", 30, 0, T(2024, 1, 2))])[0]
    assert r.downtime_events == 0 and r.downtime_min == 0 and r.oee_pct == 100.0


def test_iso_week_of_year_end(spark):
    r = oee_of(spark, [("a", "P", "W", "X", D(2024, 12, 30), "running", 5, 1, T(2024, 12, 31))])[0]
    assert r.week == 1


def test_latest_load_wins_then_dateless_row_is_dropped(spark):
    df = events(spark, [("a", "P", "W", "X", D(2024, 1, 1), "running", 5, 1, T(2024, 1, 2)),
                        ("a", "P", "W", "X", None, "running", 7, 1, T(2024, 1, 9))])
    assert clean_feed(df, SPECS["machine_events"]).count() == 0


def test_exact_repeats_become_one_row_and_ties_take_greatest(spark):
    same = T(2024, 1, 2)
    df = events(spark, [("a", "P", "W", "X", D(2024, 1, 1), "running", 5, 1, same),
                        ("a", "P", "W", "X", D(2024, 1, 1), "running", 5, 1, same),
                        ("a", "P", "W", "X", D(2024, 1, 1), "running", 9, 1, same),
                        ("a", None, "W", "X", D(2024, 1, 1), "running", 99, 1, same)])
    rows = latest_per_key(df, "event_id").collect()
    assert len(rows) == 1 and rows[0].duration_min == 9 and rows[0].plant_id == "P"


def test_null_keys_form_one_group(spark):
    df = events(spark, [(None, "P", "W", "X", D(2024, 1, 1), "running", 5, 1, T(2024, 1, 2)),
                        (None, "Q", "W", "X", D(2024, 1, 1), "running", 5, 1, T(2024, 1, 3))])
    rows = latest_per_key(df, "event_id").collect()
    assert [r.plant_id for r in rows] == ["Q"]


def test_out_of_range_quantity_becomes_null(spark):
    df = events(spark, [("a", "P", "W", "X", D(2024, 1, 1), "running", 2 ** 40, 1, T(2024, 1, 2))])
    assert typed_current(df, SPECS["machine_events"]).first().duration_min is None


def test_warn_rule_counts_null_as_failure(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "qty int")
    r = rule_counts(df, [Rule("qty_non_neg", "qty >= 0")], "t").first()
    assert (r.passed, r.failed) == (1, 2)


def test_unknown_product_family_is_kept(spark):
    ships = spark.createDataFrame([("P", "C", "NOPE", D(2024, 1, 1), 1)],
                                  "plant_id string, customer_id string, product_id string, date date, on_time int")
    products = spark.createDataFrame([("X", None)], "product_id string, product_family string")
    r = gold.gold_on_time_delivery(ships, products).first()
    assert r.product_family == "Unknown" and r.total_shipments == 1 and r.on_time_pct == 100.0


def test_margin_is_plain_mean_of_rows(spark):
    pnl = spark.createDataFrame([("P", "X", "C", D(2024, 1, 1), 100.0, 90.0, 10.0),
                                 ("P", "X", "C", D(2024, 1, 1), 900.0, 882.0, 2.0)],
                                "plant_id string, product_id string, customer_id string, date date, "
                                "revenue double, cost double, margin_pct double")
    assert gold.gold_plant_margin(pnl).first().margin_pct == 6.0


def test_availability_share_is_zero_to_one(spark):
    m = spark.createDataFrame([("P", "S", D(2024, 1, 1), 1), ("P", "S", D(2024, 1, 1), 1),
                               ("P", "S", D(2024, 1, 1), 1), ("P", "S", D(2024, 1, 1), 0)],
                              "plant_id string, supplier_id string, date date, available int")
    m = m.withColumns({"asn_qty": F.lit(1), "received_qty": F.lit(1), "lead_time_days": F.lit(3)})
    assert gold.gold_inventory_lead_time(m).first().availability_pct == 0.75


def test_zero_capacity_gives_zero_utilization(spark):
    f = spark.createDataFrame([("P", "X", D(2024, 1, 1), 1, 0.0, 5.0)],
                              "plant_id string, product_id string, date date, demand_qty int, "
                              "capacity_hrs double, planned_hrs double")
    assert gold.gold_capacity_utilization(f).first().utilization_pct == 0.0


def test_mean_of_cell_means_differs_from_plain_measure(spark):
    preds = spark.createDataFrame([("A", "C", D(2024, 1, 1), 0.9), ("B", "C", D(2024, 1, 1), 0.1),
                                   ("B", "C", D(2024, 1, 1), 0.2), ("B", "C", D(2024, 1, 1), 0.3)],
                                  "plant_id string, customer_id string, date date, probability double")
    plain = query_metrics(preds, MV_DELIVERY_RISK, ["Avg late probability"], []).first()[0]
    nested = reaggregate_metrics(preds, MV_DELIVERY_RISK, "Avg late probability", "avg", []).first()[0]
    assert plain == pytest.approx(0.375) and nested == pytest.approx(0.55)


def test_trailing_window_is_inclusive_without_upper_bound(spark):
    df = spark.createDataFrame([(D(2025, 2, 28),), (D(2025, 3, 1),), (D(2025, 4, 5),)], "date date")
    kept = sorted(r.date for r in trailing_days(df, 30, D(2025, 3, 31)).collect())
    assert kept == [D(2025, 3, 1), D(2025, 4, 5)]


def test_calendar_attributes(spark):
    r = calendar_frame(spark, "2024-12-30", "2024-12-30").first()
    assert (r.year, r.quarter, r.week, r.day_of_week, r.is_weekend) == (2024, 4, 1, 1, 0)
    assert calendar_frame(spark, "2025-01-02", "2025-01-01").count() == 0


def test_stamp_ingest_formats_batch_id(spark):
    raw = spark.createDataFrame([("s1",), ("s1",)], "shipment_id string")
    rows = stamp_ingest(raw, T(2026, 3, 1, 6, 5, 9)).collect()
    assert len(rows) == 2 and {r._source_batch_id for r in rows} == {"batch_20260301_060509"}


def test_shipment_timing_of_undelivered(spark):
    s = spark.createDataFrame([("s", D(2024, 1, 1), D(2024, 1, 5), None), ("t", D(2024, 1, 1), D(2024, 1, 5),
                                                                               D(2024, 1, 5))],
                              "shipment_id string, date date, promised_date date, delivered_date date")
    rows = {r.shipment_id: (r.transit_days, r.on_time) for r in shipment_timing(s).collect()}
    assert rows == {"s": (None, 0), "t": (4, 1)}


def test_row_margin_rounds_half_even_and_handles_zero_revenue(spark):
    p = spark.createDataFrame([("a", 100.0, 87.875), ("b", 0.0, 5.0), ("c", None, 1.0)],
                              "record_id string, revenue double, cost double")
    rows = {r.record_id: r.margin_pct for r in row_margin(p).collect()}
    assert rows == {"a": 12.12, "b": 0.0, "c": None}


def test_format_kpis(spark):
    df = spark.createDataFrame([("P", 94.25, 1234.5), ("Q", None, -1234.5)],
                               "plant_id string, margin_pct double, revenue double")
    rows = {r.plant_id: (r.margin_text, r.revenue_text) for r in format_kpis(df).collect()}
    assert rows == {"P": ("94.3%", "$1,234.50"), "Q": (None, "$-1,234.50")}


def test_coerce_numerics(spark):
    df = spark.createDataFrame([("1", "a"), ("x", "b"), (None, "c"), (" 2.5 ", "d")], "n string, t string")
    out = coerce_numerics(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["double", "string"]
    assert [r.n for r in out.collect()] == [1.0, None, None, 2.5]


def test_a_mean_of_exactly_the_threshold_is_no_breach(spark):
    values = [8.1, 7.9, 8.3, 7.7, 8.6, 7.4, 8.2, 7.8]
    for turn in range(8):
        rows = spark.createDataFrame([(v,) for v in values[turn:] + values[:turn]], "x double").coalesce(1)
        assert rows.agg(mean("x")).first()[0] == 8.0
