"""Threshold alerts over the last 30 days of the gold tables.

Each alert groups the gold cells at its own grain, takes the plain mean of
the KPI and keeps the groups strictly past the threshold (a null mean is no
breach). The summary has one row per KPI that breaches; with no breach it is
an empty table, so stale alerts never survive a refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.functions.dates import trailing_days
from plantops.functions.kpi import mean
from plantops.operators.gold import with_layers
from plantops.plans.layers import Layers

ALERT_WINDOW_DAYS = 30
MARGIN_THRESHOLD = 8.0
ON_TIME_THRESHOLD = 95.0
OEE_THRESHOLD = 75.0


def _below(L: Layers, table: str, keys: list[str], measure: str, threshold: float, as_of) -> DataFrame:
    cells = trailing_days(L.gold(table), ALERT_WINDOW_DAYS, L.as_of(as_of))
    groups = cells.groupBy(*keys).agg(mean(measure).alias(measure))
    return groups.filter(F.col(measure) < F.lit(float(threshold)))


def margin_breaches(L: Layers, as_of=None, threshold: float = MARGIN_THRESHOLD) -> DataFrame:
    return _below(L, "gold_plant_margin", ["plant_id", "product_id", "customer_id"], "margin_pct",
                  threshold, as_of)


def on_time_breaches(L: Layers, as_of=None, threshold: float = ON_TIME_THRESHOLD) -> DataFrame:
    return _below(L, "gold_on_time_delivery", ["plant_id", "customer_id"], "on_time_pct", threshold, as_of)


def oee_breaches(L: Layers, as_of=None, threshold: float = OEE_THRESHOLD) -> DataFrame:
    return _below(L, "gold_plant_oee", ["plant_id", "work_center_id"], "oee_pct", threshold, as_of)


def kpi_breach_summary(L: Layers, as_of=None, links: dict | None = None) -> DataFrame:
    """One row per KPI with breaches: ``kpi, threshold, breach_count, action_link``."""
    links = links or {}
    parts = [
        ("margin", MARGIN_THRESHOLD, margin_breaches(L, as_of)),
        ("on_time_delivery", ON_TIME_THRESHOLD, on_time_breaches(L, as_of)),
        ("oee", OEE_THRESHOLD, oee_breaches(L, as_of)),
    ]
    counts = [
        breaches.agg(F.count(F.lit(1)).cast("bigint").alias("breach_count"))
        .select(F.lit(kpi).alias("kpi"), F.lit(threshold).alias("threshold"), "breach_count",
                F.lit(links.get(kpi)).cast("string").alias("action_link"))
        for kpi, threshold, breaches in parts
    ]
    return reduce(DataFrame.unionByName, counts).filter(F.col("breach_count") > 0)


# DuckDB reference SQL over the raw tables, with the default "as of" day.
def _breach_sql(table: str, keys: str, measure: str, threshold: float) -> str:
    return (f"SELECT * FROM (SELECT {keys}, AVG({measure}) AS {measure} FROM {table} "
            f"WHERE date >= (SELECT d FROM report_day) - {ALERT_WINDOW_DAYS} GROUP BY {keys}) "
            f"WHERE {measure} < {threshold}")


MARGIN_BREACHES_SQL = with_layers(
    _breach_sql("gold_plant_margin", "plant_id, product_id, customer_id", "margin_pct", MARGIN_THRESHOLD),
    gold=["gold_plant_margin"], as_of=True)
ON_TIME_BREACHES_SQL = with_layers(
    _breach_sql("gold_on_time_delivery", "plant_id, customer_id", "on_time_pct", ON_TIME_THRESHOLD),
    gold=["gold_on_time_delivery"], as_of=True)
OEE_BREACHES_SQL = with_layers(
    _breach_sql("gold_plant_oee", "plant_id, work_center_id", "oee_pct", OEE_THRESHOLD),
    gold=["gold_plant_oee"], as_of=True)
KPI_BREACH_SUMMARY_SQL = with_layers(f"""
SELECT * FROM (
  SELECT 'margin' AS kpi, {MARGIN_THRESHOLD} AS threshold,
         (SELECT COUNT(*) FROM ({_breach_sql('gold_plant_margin', 'plant_id, product_id, customer_id', 'margin_pct', MARGIN_THRESHOLD)})) AS breach_count,
         CAST(NULL AS VARCHAR) AS action_link
  UNION ALL
  SELECT 'on_time_delivery', {ON_TIME_THRESHOLD},
         (SELECT COUNT(*) FROM ({_breach_sql('gold_on_time_delivery', 'plant_id, customer_id', 'on_time_pct', ON_TIME_THRESHOLD)})), NULL
  UNION ALL
  SELECT 'oee', {OEE_THRESHOLD},
         (SELECT COUNT(*) FROM ({_breach_sql('gold_plant_oee', 'plant_id, work_center_id', 'oee_pct', OEE_THRESHOLD)})), NULL)
WHERE breach_count > 0""", gold=["gold_plant_margin", "gold_on_time_delivery", "gold_plant_oee"], as_of=True)
