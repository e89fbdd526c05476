"""The risk model (split, fit, round trip, scoring), profiling and catalog publishing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from plantops import jobs
from plantops.operators import profile, risk
from plantops.plans import catalog
from plantops.plans.layers import Layers
from plantops.plans.risk import RiskRun


def test_stratified_split_is_exact_per_label_and_stable(spark):
    rows = spark.range(0, 1003).select(F.col("id").cast("string").alias("shipment_id"),
                                       (F.col("id") % 7 == 0).cast("int").alias("late"))
    first = risk.stratified_split(rows, bucket_bits=4)
    counts = {(r.late, r.split): r["count"] for r in first.groupBy("late", "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts[(label, "test")] == math.ceil(0.2 * n)
    again = risk.stratified_split(rows.repartition(5), bucket_bits=4)
    assert first.exceptAll(again).count() == 0 and first.count() == 1003


@pytest.fixture(scope="module")
def run(spark, sf_small, lake):
    return RiskRun(Layers(spark, sf_small), lake)


def test_features_keep_one_row_per_shipment(run):
    assert run.features.count() == run.L.silver("shipments").count()


def test_encodings_put_nulls_after_all_ids(spark):
    rows = spark.createDataFrame([("s1", "b", "c1", "k"), ("s2", "a", None, "k"), ("s3", None, "c1", "k")],
                                 "shipment_id string, plant_id string, customer_id string, carrier_id string")
    coded = {r.shipment_id: (r.plant_enc, r.customer_enc) for r in
             risk.encode(risk.fit_encoder(rows), rows).collect()}
    assert coded == {"s1": (1, 0), "s2": (0, 1), "s3": (2, 0)}


def test_model_evaluates_above_chance_and_scores_every_shipment(run):
    evaluation = run.evaluation().first()
    assert 0 <= evaluation.accuracy <= 1 and evaluation.roc_auc > 0.65
    preds = run.predictions(run.saved_model())
    stats = preds.agg(F.count(F.lit(1)).alias("n"), F.min("probability").alias("lo"),
                      F.max("probability").alias("hi"),
                      F.count_if((F.col("probability") >= 0.5) != (F.col("prediction") == 1)).alias("bad")).first()
    assert stats.n == run.features.count() and 0 <= stats.lo <= stats.hi <= 1 and stats.bad == 0


def test_saved_model_scores_identically(run):
    both = run.roundtrip()
    assert both.filter(F.col("probability_saved") != F.col("probability_loaded")).count() == 0


def test_scenarios_take_defaults(run):
    scenarios = run.L.spark.createDataFrame(
        [("empty",) + (None,) * 10], "scenario_id string, plant_enc int, customer_enc int, carrier_enc int, "
        "day_of_week int, month int, qty int, order_backlog int, avg_lead_time double, avail_pct double, "
        "utilization_pct double")
    r = risk.score_scenarios(run.saved_model(), scenarios).first()
    assert r.order_qty_sum == 500 and 0 <= r.probability <= 1
    assert r.risk_label == ("High risk" if r.probability >= 0.5 else "Lower risk")


def test_profile_statistics(spark):
    df = spark.createDataFrame([(float(i), "k" if i % 2 else None) for i in range(1, 101)], "x double, s string")
    rows = {r.column_name: r for r in profile.profile_table(df, "t").collect()}
    x, s = rows["x"], rows["s"]
    assert (x.row_count, x.null_count, x.min, x.max, x.mean) == (100, 0, 1.0, 100.0, 50.5)
    assert abs(x.p50 - 50) <= 1 and abs(x.distinct_count - 100) <= 5
    assert (s.null_count, s.distinct_count, s.min, s.p25) == (50, 1, None, None)


def test_drift_is_zero_for_identical_and_positive_for_shifted(spark):
    base = spark.range(0, 400).select((F.col("id") % 100).cast("double").alias("x"))
    same = profile.profile_drift({"t": base}, {"t": base}).filter("statistic = 'psi'").first().change
    shifted = base.select((F.col("x") + 60).alias("x"))
    moved = profile.profile_drift({"t": base}, {"t": shifted}).filter("statistic = 'psi'").first().change
    assert abs(same) < 1e-9 and moved > 0.25


def test_comments_skip_empty_text_and_missing_tables(spark, lake):
    lake.replace(spark.createDataFrame([(1,)], "a int"), "commented")
    out = [(r.table_name, r.column_name, r.applied) for r in catalog.apply_table_comments(
        lake, [("commented", None, "A table."), ("commented", "a", "A column."), ("commented", None, "  "),
               ("absent", None, "Nothing here.")]).collect()]
    assert out == [("commented", None, True), ("commented", "a", True), ("commented", None, False),
                   ("absent", None, False)]
    described = spark.sql(f"DESCRIBE TABLE {lake.qualified('commented')}").collect()
    assert any(r.comment == "A column." for r in described)


def test_metric_views_publish_only_existing_sources(spark, sf_tiny, lake):
    published = {r.view_name: r.published for r in jobs.publish_metric_views(spark, sf_tiny, lake=lake).collect()}
    assert published["mv_plant_oee"] and published["mv_on_time_delivery"] and published["mv_plant_margin"]
    assert published["mv_delivery_risk"] == lake.exists("ml_delivery_risk_predictions")
    view = spark.table(lake.qualified("mv_plant_oee"))
    assert view.count() == lake.table("gold_plant_oee").count()


def test_exact_auc_matches_pairwise_count(spark):
    rows = [(0.1, 0), (0.4, 1), (0.35, 0), (0.8, 1), (0.4, 0), (0.4, 1), (0.9, 0), (0.05, 1)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "probability double, late int")
    for bits in (1, 3, 16):
        assert risk.exact_roc_auc(df, bucket_bits=bits).first().roc_auc == pytest.approx(brute)
