"""Level shifts, model backtests, one-sided labels and display of large numbers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantops import jobs
from plantops.functions.kpi import percent_text
from plantops.operators import risk
from plantops.plans import changes
from plantops.plans.layers import Layers
from plantops.plans.risk import backtest
from plantops.sources.lake import Lake


def _plain_starts(values, shortest, strictness=3.0):
    """The best cuts by trying every last segment, in plain arithmetic."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    error = lambda a, b: sum((v - sum(values[a:b]) / (b - a)) ** 2 for v in values[a:b])
    penalty = strictness * np.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    best = {0: (-penalty, -1, [])}
    for end in range(shortest, n + 1):
        options = [(round(best[a][0] + error(a, end) + penalty, 7), best[a][1] + 1, best[a][2] + [a])
                   for a in best if end - a >= shortest]
        if options:
            best[end] = min(options)
    return best[n][2]


def test_segments_equal_plain_dynamic_programming():
    draw = np.random.default_rng(4)
    series = [np.zeros(80), np.full(30, 7.25), draw.normal(0, 1, 27), draw.normal(0, 1, 90),
              np.repeat([0.0, 5.0], 14), np.repeat([1.0, 3.0, 2.0], [20, 15, 40]) + draw.normal(0, 0.3, 75),
              np.repeat([90.0, 70.0, 90.0], 30) + draw.normal(0, 2, 90), np.arange(60) * 0.5]
    for values in series:
        assert changes.segment_starts(values) == _plain_starts(values.tolist(), 14)
    assert changes.segment_starts(series[5]) == [0, 20, 35]


def test_level_shifts_cover_every_day_once(spark, sf_tiny):
    rows = jobs.kpi_level_shifts(spark, sf_tiny).collect()
    L = Layers(spark, sf_tiny)
    for kpi, (table, rate, _) in changes.KPIS.items():
        days = L.gold(table).where(F.col(rate).isNotNull()).select("plant_id", "date").distinct().count()
        assert sum(r.days for r in rows if r.kpi == kpi) == days
    levels = {}
    for r in sorted(rows, key=lambda r: (r.kpi, r.plant_id or "", r.start_date)):
        before = levels.get((r.kpi, r.plant_id))
        assert r.shift_pct is None if before is None else r.shift_pct == pytest.approx(r.level_pct - before)
        levels[r.kpi, r.plant_id] = r.level_pct


def _with_shipments(spark, source, change):
    """The layers of ``source`` with cleaned shipments changed for the test."""
    L = Layers(spark, source)
    L.use("silver_shipments", change(L.silver("shipments")))
    return L


def test_backtest_ignores_what_comes_later(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(risk.train_forest, "__defaults__", (5, 3, risk.SEED))
    cut = dt.date(2024, 10, 1)
    first_year = _with_shipments(spark, sf_tiny, lambda df: df.where(F.col("date") < F.lit(cut)))
    late = F.col("date") >= F.lit(cut)
    altered = _with_shipments(spark, sf_tiny, lambda df: df.where(F.col("date") < "2025-01-01")
                              .withColumn("plant_id", F.when(late, F.lit("A-NEW-PLANT")).otherwise(F.col("plant_id")))
                              .withColumn("on_time", F.when(late, 0).otherwise(F.col("on_time"))))
    expected, found = backtest(first_year).collect(), backtest(altered).collect()
    assert [r.quarter_start for r in found] == [dt.date(2024, 4, 1), dt.date(2024, 7, 1), cut]
    assert found[:2] == expected
    assert found[2].roc_auc is None and found[2].n_train > found[1].n_train > 0


@pytest.mark.parametrize("on_time", [0, 1])
def test_model_runs_when_all_shipments_have_one_label(spark, sf_tiny, tmp_path, monkeypatch, on_time):
    from plantops.plans.risk import RiskRun

    monkeypatch.setattr(risk.train_forest, "__defaults__", (2, 2, risk.SEED))
    L = _with_shipments(spark, sf_tiny, lambda df: df.withColumn("on_time", F.lit(on_time)))
    run = RiskRun(L, Lake(spark, root=str(tmp_path), database=f"one_label_{on_time}"))
    run.save()
    evaluation = run.evaluation(run.model)
    run.record(evaluation)
    row = evaluation.first()
    assert row.roc_auc is None and row.accuracy == 1.0
    scores = run.predictions().agg(F.count("probability"), F.min("probability"), F.max("probability")).first()
    assert tuple(scores) == (L.silver("shipments").count(), 1.0 - on_time, 1.0 - on_time)


def test_large_percentages_are_written_out(spark):
    rows = spark.createDataFrame([(-12345678.94,), (94.25,), (0.0,), (None,)], "v double")
    assert [r[0] for r in rows.select(percent_text(F.col("v"))).collect()] == ["-12345678.9%", "94.3%", "0.0%", None]


def test_plants_with_equal_means_rank_by_id(spark, sf_tiny):
    L = Layers(spark, sf_tiny)
    values = [0.1, 0.2, 0.3, 70.7, 0.7]
    rows = [(plant, dt.date(2025, 12, 1), v, 1) for plant, order in (("B", values), ("A", values[::-1])) for v in order]
    L.use("gold_plant_oee", spark.createDataFrame(rows, "plant_id string, date date, oee_pct double, downtime_min bigint").coalesce(1))
    from plantops.plans import dashboard
    assert [r.plant_id for r in dashboard.oee_by_plant(L, "2025-12-31").collect()] == ["A", "B"]
