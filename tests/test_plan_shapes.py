"""The physical plans have the intended shape: broadcast masters, partial aggregation, no Python UDFs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import re

import pytest
from pyspark.sql import functions as F

from plantops import jobs
from plantops.plans import questions, reports
from plantops.operators.dedupe import latest_now_and_before, latest_per_key
from plantops.sources.lake import cut_lineage
from plantops.operators import profile, risk
from plantops.sources.bronze import files_digest
from plantops.plans.layers import Layers
from plantops.plans.risk import RiskRun


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reports_broadcast_masters_and_combine_map_side(spark, sf_small):
    L = Layers(spark, sf_small)
    plan = plan_text(reports.top_plants_oee(L, "2025-12-31"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "partial_max" in plan and "partial_avg" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_date_window_is_a_literal_bound(spark, sf_small):
    L = Layers(spark, sf_small)
    plan = plan_text(questions.lowest_oee_plants(L, "2025-12-31"))
    assert "2025-12-01" in plan


def test_risk_features_have_no_python_udfs(spark, sf_small, lake):
    run = RiskRun(Layers(spark, sf_small), lake)
    plan = plan_text(run.base)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_current_versions_are_sorted_once(spark, sf_small):
    events = Layers(spark, sf_small).feed("machine_events")
    plan = plan_text(latest_per_key(events, "event_id"))
    assert len(re.findall(r"^\(\d+\) Sort\b", plan, re.M)) == 1


def test_only_the_first_row_of_a_key_goes_on(spark, sf_small):
    events = Layers(spark, sf_small).feed("machine_events").where("event_id is not null")
    assert re.search(r"^\(\d+\) WindowGroupLimit\b", plan_text(latest_per_key(events, "event_id")), re.M)


def test_two_snapshots_are_cleaned_with_one_sort(spark):
    day = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [(key, day + dt.timedelta(days=days) if days is not None else None, value) for key, days, value in [
            ("a", -2, 1), ("a", -1, 2), ("a", -1, 3), ("a", 4, 1), ("b", -5, 7), ("c", 0, 8), ("c", None, 9), ("d", None, 4),
            (None, -3, 5), (None, 1, 6), (None, 1, None)]],
        "id string, _ingested_at timestamp, value int")
    both = latest_now_and_before(rows, "id", day)
    for flag, expected in (("is_now", rows), ("was_then", rows.where(F.col("_ingested_at") < F.lit(day)))):
        assert (sorted(map(str, both.where(flag).select(rows.columns).collect()))
                == sorted(map(str, latest_per_key(expected, "id").collect())))
    with_key = [line for line in plan_text(both).split("\n\n")[0].splitlines() if line.startswith("   :")]
    assert sum("- Sort (" in line for line in with_key) == 1


def test_forest_rows_travel_without_their_texts(spark, monkeypatch):
    class Fitted(Exception):
        pass

    def fit(_, inputs):
        raise Fitted(plan_text(inputs))

    monkeypatch.setattr(risk.RandomForestClassifier, "fit", fit)
    rows = spark.range(9).select(F.lit(1).alias("late"), *[F.col("id").cast("double").alias(c) for c in risk.FEATURES],
                                 F.col("id").cast("string").alias("shipment_id"))
    with pytest.raises(Fitted) as stopped:
        risk.train_forest(rows, None)
    exchange = re.search(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", str(stopped.value), re.M)
    assert exchange and "shipment_id" not in exchange[1]


def test_stored_frames_are_read_by_column(spark):
    stored = cut_lineage(spark.range(3).selectExpr("id", "cast(id as string) as text"))
    assert "ReadSchema: struct<id:bigint>" in plan_text(stored.select("id"))


def test_forest_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    class Fitted(Exception):
        pass

    def fit(_, inputs):
        raise Fitted(inputs.rdd.getNumPartitions())

    monkeypatch.setattr(risk, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(risk.RandomForestClassifier, "fit", fit)
    rows = spark.range(400).select(F.lit(1).alias("late"), *[F.col("id").cast("double").alias(c) for c in risk.FEATURES])
    with pytest.raises(Fitted, match="^40$"):
        risk.train_forest(rows, None)


def test_evaluation_scores_its_rows_once(spark, monkeypatch):
    monkeypatch.setattr(risk, "late_probability", lambda _, rows: rows.withColumn("probability", F.col("id") / 10))
    measured = risk.evaluate(None, spark.range(10).withColumn("late", (F.col("id") > 6).cast("int")))
    assert "Range" not in plan_text(measured)
    assert measured.first().asDict() == {"n_test": 10, "accuracy": 0.8, "roc_auc": 1.0}


def test_training_rows_are_chosen_without_a_join_of_rows(spark, sf_small, lake):
    assert "SortMergeJoin" not in plan_text(RiskRun(Layers(spark, sf_small), lake).rows("train"))


def test_forest_reads_its_rows_in_order(spark, monkeypatch):
    class Fitted(Exception):
        pass

    def fit(_, inputs):
        raise Fitted([[row.features[2] for row in part] for part in inputs.rdd.glom().collect()])

    monkeypatch.setattr(risk, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(risk.RandomForestClassifier, "fit", fit)
    rows = spark.range(400).select(F.lit(1).alias("late"), *[(F.col("id") % 7).cast("double").alias(c) for c in risk.FEATURES],
                                   F.col("id").alias("shipment_id"))
    with pytest.raises(Fitted) as stopped:
        risk.train_forest(rows, None)
    parts = stopped.value.args[0]
    assert sum(map(len, parts)) == 400 and all(part == sorted(part) for part in parts)


def test_drift_profiles_each_snapshot_once(spark):
    snapshot = {"t": spark.range(5)}
    plan = plan_text(profile.profile_drift(snapshot, snapshot))
    assert len(re.findall(r"^\(\d+\) Range\b", plan, re.M)) == 3  # the later profile, and the shares of both


def test_stability_index_counts_values_per_quartile(spark):
    before = spark.range(1, 101).select(F.col("id").alias("x"))
    after = before.unionByName(spark.range(1, 51).select(F.when(F.col("id") > 25, 90).alias("x")))
    psi = (profile.profile_drift({"t": before}, {"t": after}).where("statistic = 'psi'").first())["change"]
    assert psi == pytest.approx(3 * (0.2 - 0.25) * math.log(0.2 / 0.25) + (0.4 - 0.25) * math.log(0.4 / 0.25))


def test_monitoring_cleans_shared_feeds_once(spark, sf_small):
    L = Layers(spark, sf_small)
    jobs._store_shared_silver(L)
    for feed, table in (("shipments", "gold_on_time_delivery"), ("material_availability", "gold_inventory_lead_time"),
                        ("planner_forecasts", "gold_capacity_utilization")):
        assert f"/{feed}.parquet" not in plan_text(L.gold(table))


def test_files_are_told_apart_without_reading_them(spark, tmp_path):
    # Deliberately no Parquet, made up for the test: reading a row would fail.
    (tmp_path / "shipments.parquet").mkdir()
    (tmp_path / "shipments.parquet" / "part-0.parquet").write_text("made up")
    first = files_digest(spark, str(tmp_path), ["shipments"])
    assert files_digest(spark, str(tmp_path), ["shipments"]) == first
    (tmp_path / "shipments.parquet" / "part-1.parquet").write_text("made up")
    assert files_digest(spark, str(tmp_path), ["shipments"]) != first
