"""Demand forecasts, relief of overloaded plants and stoppage alerts against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantops.plans.layers import Layers
from plantops.plans.relief import cheapest_relief, relieve_overloaded_plants
from plantops.plans.supply import demand_forecast
from plantops.sources.bronze import read_table
from plantops.sources.lake import Lake
from plantops.streaming.jobs import load_groups, stoppage_alerts


def months(first: dt.date, n: int) -> list[dt.date]:
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(n)]


def test_forecast_continues_a_trend_with_seasons(spark, sf_tiny):
    season = [0, 40, 10, 90, 5, 60, 0, 20, 80, 30, 15, 70]
    quantity = {"rising": lambda i: 100 + 7 * i + season[i % 12], "level": lambda i: 50, "falling": lambda i: 230 - 10 * i}
    dates = months(dt.date(2022, 3, 1), 29)
    orders = [(p, d, f(i)) for p, f in quantity.items() for i, d in enumerate(dates[:26])]
    orders += [("new", dates[25], 24), ("new", dates[25], None), (None, dates[3], 5), ("rising", dates[27], 10**6)]
    L = Layers(spark, sf_tiny)
    L.silver = lambda feed: spark.createDataFrame(orders, "product_id string, date date, order_qty int")
    found = {(r.product_id, r.month): r.forecast_qty for r in demand_forecast(L, dates[26]).collect()}
    assert set(found) == {(p, d) for p in (*quantity, "new") for d in dates[26:]}
    for p, f in quantity.items():
        for i in (26, 27, 28):
            assert found[p, dates[i]] == pytest.approx(max(0, f(i)), rel=0.01)
    assert all(0 <= found["new", d] <= 24 for d in dates[26:])


def test_forecast_is_as_good_as_the_yearly_mean(spark, sf_small):
    L = Layers(spark, sf_small)
    first = dt.date(2025, 6, 1)
    ordered = defaultdict(float)
    for r in L.silver("production_orders").where("product_id is not null").groupBy(
            "product_id", F.trunc("date", "month").alias("month")).agg(F.sum("order_qty").alias("qty")).collect():
        ordered[r.product_id, r.month] = r.qty or 0
    rows = demand_forecast(L, first).collect()
    mean = lambda p: sum(ordered[p, m] for m in months(dt.date(2024, 6, 1), 12)) / 12
    missed = sum(abs(r.forecast_qty - ordered[r.product_id, r.month]) for r in rows)
    assert rows and missed <= 1.1 * sum(abs(mean(r.product_id) - ordered[r.product_id, r.month]) for r in rows)


def test_relief_is_the_largest_possible():
    random = np.random.default_rng(3)
    for _ in range(150):
        hours = random.integers(0, 9, (5, 4)) * (random.random((5, 4)) < 0.5).astype(float)
        makes = (hours > 0) | (random.random((5, 4)) < 0.2)
        spare = random.integers(-12, 12, 5).astype(float)
        given = cheapest_relief(hours, makes, spare)
        after = spare + given.sum(axis=1)
        assert np.allclose(given.sum(axis=0), 0) and (given <= hours + 1e-6).all() and makes[given < -1e-6].all()
        assert (after >= np.minimum(spare, 0) - 1e-6).all()
        # The largest flow equals the least cut, taken over all sets of plants on the giving side.
        cuts = []
        for side in itertools.product([False, True], repeat=5):
            side = np.array(side)
            products = sum(hours[side, p].sum() for p in range(4) if makes[~side, p].any())
            cuts.append(np.maximum(-spare, 0)[~side].sum() + np.maximum(spare, 0)[side].sum() + products)
        assert np.maximum(-spare, 0).sum() - np.maximum(-after, 0).sum() == pytest.approx(min(cuts))


def test_relief_takes_the_shortest_chain():
    # Plant 1 is full and makes both products; plant 0 makes the first one, plant 2 the second.
    chain = cheapest_relief(np.array([[9., 0], [0, 9], [0, 1]]), np.array([[1, 0], [1, 1], [0, 1]], bool), np.array([-4., 0, 9]))
    assert chain.tolist() == [[4, 0], [-4, 4], [0, -4]]
    direct = cheapest_relief(np.array([[9., 0], [0, 9], [1, 1]]), np.array([[1, 0], [1, 1], [1, 1]], bool), np.array([-4., 0, 9]))
    assert direct.tolist() == [[4, 0], [0, 0], [-4, 0]]


def test_moves_stay_within_capacity(spark, sf_small):
    L = Layers(spark, sf_small)
    known = {r.plant_id for r in L.dimension("plant").collect()}
    spare, hours, makes = defaultdict(float), defaultdict(float), set()
    for r in L.silver("planner_forecasts").collect():
        if r.plant_id in known:
            week, planned = r.date - dt.timedelta(days=r.date.weekday()), max(r.planned_hrs or 0, 0)
            spare[week, r.plant_id] += max(r.capacity_hrs or 0, 0) - planned
            hours[week, r.plant_id, r.product_id] += planned
            if planned > 0:
                makes.add((r.plant_id, r.product_id))
    moves = relieve_overloaded_plants(L).collect()
    after, sent = dict(spare), defaultdict(float)
    for m in moves:
        assert m.hours > 0 and m.from_plant != m.to_plant and (m.to_plant, m.product_id) in makes
        after[m.week, m.from_plant] += m.hours
        after[m.week, m.to_plant] -= m.hours
        sent[m.week, m.from_plant, m.product_id] += m.hours
    assert moves and len({m[:4] for m in moves}) == len(moves)
    assert all(after[k] >= min(spare[k], 0) - 1e-5 for k in spare)
    assert all(amount <= hours[k] + 1e-5 for k, amount in sent.items())


def test_stoppage_alerts_do_not_depend_on_restarts(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(spark, root=root, database="lake_" + root.rsplit("-", 1)[-1].lower())
    feed = read_table(spark, sf_tiny, "machine_events")
    groups = load_groups(feed, "year")
    landing = lake.path("landing")
    for ids in groups:
        feed.where(F.col("_source_batch_id").isin(ids)).coalesce(1).write.mode("append").parquet(landing)
        alerts = stoppage_alerts(spark, landing, lake)

    latest = {}
    for r in feed.collect():
        if r.event_ts is None or r._ingested_at - r.event_ts <= dt.timedelta(days=7):
            if r.event_id not in latest or r._ingested_at > latest[r.event_id]._ingested_at:
                latest[r.event_id] = r
    stops = defaultdict(list)
    for r in latest.values():
        if r.date and r.event_ts and r.state == "down" and (r.duration_min or 0) > 0:
            stops[r.plant_id, r.work_center_id].append((r.event_ts, r.event_ts + dt.timedelta(minutes=r.duration_min)))
    expected = set()
    for center, times in stops.items():
        joined = []
        for start, end in sorted(times):
            if joined and start <= joined[-1][1]:
                joined[-1][1:] = [max(end, joined[-1][1]), joined[-1][2] + 1]
            else:
                joined.append([start, end, 1])
        expected |= {(*center, a, b, (b - a).total_seconds() / 60, n) for a, b, n in joined if b - a > dt.timedelta(minutes=120)}
    assert expected and {tuple(r) for r in alerts.collect()} == expected
