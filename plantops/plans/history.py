"""Profiles of past periods from stored daily summaries of the gold tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from plantops.operators.daily_profile import daily_summaries, profile_periods
from plantops.plans.layers import GOLD_INPUTS, GOLD_TABLES, Layers
from plantops.sources.bronze import files_digest

SUMMARY_TABLE = "daily_profiles"


def stored_summaries(L: Layers) -> DataFrame:
    """One summary per gold table, column and day, stored anew when the input files have changed."""
    inputs = sorted({name for names in GOLD_INPUTS.values() for name in names})
    made_from = files_digest(L.spark, L.source_dir, inputs)
    stored = L.lake.current(SUMMARY_TABLE, made_from)
    if stored is None:
        daily = reduce(DataFrame.unionByName, [daily_summaries(L.gold(name), name) for name in GOLD_TABLES])
        stored = L.lake.replace(daily, SUMMARY_TABLE, made_from)
    return stored


def profile_history(L: Layers, period: str = "month") -> DataFrame:
    return profile_periods(stored_summaries(L), period)
