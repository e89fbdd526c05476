"""Profiles of past periods against a plain Python version."""

from __future__ import annotations

import datetime as dt
import math
import statistics
import tempfile
from collections import defaultdict

import pytest

from plantops import jobs
from plantops.operators.daily_profile import daily_summaries, profile_periods
from plantops.plans.layers import GOLD_TABLES, Layers
from plantops.sources.lake import Lake

STARTS = {
    "week": lambda day: day - dt.timedelta(days=day.weekday()),
    "month": lambda day: day.replace(day=1),
    "quarter": lambda day: day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1),
}


def check(found, rows, columns, numeric, period) -> int:
    """Compares the profile rows of one table with the statistics of its rows; returns how many there are."""
    groups = defaultdict(list)
    for row in rows:
        groups[STARTS[period](row["date"])].append(row)
    profiles = {(r.column_name, r.period_start): r for r in found}
    assert set(profiles) == {(name, start) for name in columns for start in groups} and len(found) == len(profiles)
    for (name, start), r in profiles.items():
        values = [row[name] for row in groups[start] if row[name] is not None]
        assert (r.row_count, r.null_count) == (len(groups[start]), len(groups[start]) - len(values))
        assert abs(r.distinct_count - len(set(values))) <= 0.05 * len(set(values))
        if name not in numeric or not values:
            assert (r.min, r.max, r.mean, r.stddev, r.p25, r.p50, r.p75) == (None,) * 7
            continue
        values = sorted(map(float, values))
        assert (r.min, r.max) == (values[0], values[-1])
        assert math.isclose(r.mean, statistics.fmean(values), rel_tol=1e-9, abs_tol=1e-9)
        if len(values) == 1:
            assert r.stddev is None
        else:
            assert math.isclose(r.stddev, statistics.stdev(values), rel_tol=1e-7, abs_tol=1e-7)
        slack = max(1, 0.01 * len(groups[start]))
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and ranks[0] - slack <= share * len(values) + 1 and ranks[-1] + slack >= share * len(values)
    return len(found)


@pytest.mark.parametrize("period", STARTS)
def test_periods_match_their_rows(spark, period):
    first = dt.date(2024, 12, 28)
    rows = [dict(date=first + dt.timedelta(days=i % 40), name=f"n{i % 3000}", amount=1e6 + i * i % 5003 / 7,
                 empty=None, rare=i if i % 40 == 39 and i < 40 else None) for i in range(20_000)]
    df = spark.createDataFrame(rows, "date date, name string, amount double, empty double, rare int")
    found = profile_periods(daily_summaries(df, "t"), period).collect()
    assert check(found, rows, df.columns, {"amount", "empty", "rare"}, period)


def test_empty_tables_and_unknown_periods(spark):
    empty = daily_summaries(spark.createDataFrame([], "date date, x int"), "t")
    assert profile_periods(empty).collect() == []
    with pytest.raises(ValueError, match="day"):
        profile_periods(empty, "day")


def test_history_comes_from_stored_summaries(spark, sf_tiny):
    lake = Lake(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"), database="profile_history")
    found = jobs.profile_history(spark, sf_tiny, lake=lake).collect()
    L, count = Layers(spark, sf_tiny), 0
    for name in GOLD_TABLES:
        gold = L.gold(name)
        numeric = {field for field, kind in gold.dtypes if kind not in ("string", "date")}
        count += check([r for r in found if r.table_name == name], [r.asDict() for r in gold.collect()], gold.columns,
                       numeric, "month")
    assert count == len(found)
    version = lake.version("daily_profiles")
    weekly = jobs.profile_history(spark, sf_tiny, "week", lake=lake)
    assert lake.version("daily_profiles") == version
    assert {file.split("/daily_profiles/")[1].split("/")[0] for file in weekly.inputFiles()} == {version.rsplit("/", 1)[1]}
