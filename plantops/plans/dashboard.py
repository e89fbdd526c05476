"""Datasets of the operations dashboard (last 90 days unless noted).

Dirty and null plant ids are kept as plants of their own here: the
dashboard shows what the feeds hold, and the filter lists are built from the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.functions.dates import trailing_days
from plantops.functions.kpi import mean
from plantops.operators.gold import with_layers
from plantops.operators.ranking import asc, top_k
from plantops.plans.common import combine_scalars
from plantops.plans.layers import Layers
from plantops.plans.reports import delivery_risk_measures

WINDOW_DAYS = 90


def _recent(L: Layers, table: str, as_of) -> DataFrame:
    return trailing_days(L.gold(table), WINDOW_DAYS, L.as_of(as_of))


def kpi_snapshot(L: Layers, predictions: DataFrame, as_of=None) -> DataFrame:
    """One row: OEE, on-time rate, margin and late probability means over the window."""
    day = L.as_of(as_of)
    risk_cells = trailing_days(delivery_risk_measures(predictions), WINDOW_DAYS, day)
    return combine_scalars(
        L.spark,
        oee_pct=_recent(L, "gold_plant_oee", day).agg(F.avg("oee_pct")),
        on_time_pct=_recent(L, "gold_on_time_delivery", day).agg(F.avg("on_time_pct")),
        margin_pct=_recent(L, "gold_plant_margin", day).agg(F.avg("margin_pct")),
        late_prob=risk_cells.agg(F.avg("avg_late_probability")))


def filtered_oee(L: Layers, as_of=None) -> DataFrame:
    """OEE and downtime per plant, every plant."""
    return _recent(L, "gold_plant_oee", as_of).groupBy("plant_id").agg(
        mean("oee_pct").alias("oee_pct"), F.sum("downtime_min").cast("bigint").alias("downtime_min"))


def filtered_on_time(L: Layers, as_of=None) -> DataFrame:
    """On-time rate per plant, customer and product family."""
    return _recent(L, "gold_on_time_delivery", as_of).groupBy(
        "plant_id", "customer_id", "product_family").agg(F.avg("on_time_pct").alias("on_time_pct"))


def filtered_margin(L: Layers, as_of=None) -> DataFrame:
    """Margin and revenue per plant, every plant."""
    return _recent(L, "gold_plant_margin", as_of).groupBy("plant_id").agg(
        mean("margin_pct").alias("margin_pct"), F.sum("revenue").alias("revenue"))


def oee_by_plant(L: Layers, as_of=None, limit: int = 15) -> DataFrame:
    return top_k(filtered_oee(L, as_of), [asc("oee_pct"), asc("plant_id", "first")], limit)


def on_time_by_plant(L: Layers, as_of=None, limit: int = 15) -> DataFrame:
    per_plant = _recent(L, "gold_on_time_delivery", as_of).groupBy("plant_id").agg(
        mean("on_time_pct").alias("on_time_pct"))
    return top_k(per_plant, [asc("on_time_pct"), asc("plant_id", "first")], limit)


def margin_by_plant(L: Layers, as_of=None, limit: int = 15) -> DataFrame:
    return top_k(filtered_margin(L, as_of), [asc("margin_pct"), asc("plant_id", "first")], limit)


def plant_list(L: Layers) -> DataFrame:
    """Distinct plant ids with OEE data, exactly as stored, sorted."""
    return L.gold("gold_plant_oee").select("plant_id").distinct().orderBy(asc("plant_id", "first"))


def product_family_list(L: Layers) -> DataFrame:
    """Distinct product families with shipments, sorted."""
    return (L.gold("gold_on_time_delivery").select("product_family").distinct()
            .orderBy(asc("product_family", "first")))


def oee_trend(L: Layers, as_of=None) -> DataFrame:
    return (_recent(L, "gold_plant_oee", as_of).groupBy("date", "plant_id")
            .agg(F.avg("oee_pct").alias("oee_pct"))
            .orderBy(asc("date"), asc("plant_id", "first")))


def on_time_trend(L: Layers, as_of=None) -> DataFrame:
    return (_recent(L, "gold_on_time_delivery", as_of).groupBy("date", "plant_id")
            .agg(F.avg("on_time_pct").alias("on_time_pct"))
            .orderBy(asc("date"), asc("plant_id", "first")))


def plant_cross_filter(L: Layers, plant_id: str | None = None, as_of=None) -> DataFrame:
    """The dashboard narrowed to one plant; the row exists even without data.

    Without ``plant_id`` the first plant of the plant master is shown, as the
    dashboard's plant filter opens on the first entry.
    """
    if plant_id is None:
        first = L.dimension("plant").agg(F.min("plant_id").alias("p")).first()
        plant_id = first["p"]
    chosen = F.col("plant_id") == F.lit(plant_id)
    oee = filtered_oee(L, as_of).filter(chosen)
    on_time = (_recent(L, "gold_on_time_delivery", as_of).filter(chosen).groupBy("plant_id")
               .agg(F.avg("on_time_pct").alias("on_time_pct")))
    margin = filtered_margin(L, as_of).filter(chosen)
    base = L.spark.range(1).select(F.lit(plant_id).cast("string").alias("plant_id"))
    row = (base.join(oee, "plant_id", "left").join(on_time, "plant_id", "left")
           .join(margin, "plant_id", "left"))
    return row.select("plant_id", "oee_pct", "downtime_min", "on_time_pct", "margin_pct", "revenue")



# DuckDB reference SQL over the raw tables, with the default "as of" day.
def _recent_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE date >= (SELECT d FROM report_day) - {WINDOW_DAYS})"


FILTERED_OEE_SQL = with_layers(f"""
SELECT plant_id, AVG(oee_pct) AS oee_pct, CAST(SUM(downtime_min) AS BIGINT) AS downtime_min
FROM {_recent_sql('gold_plant_oee')} GROUP BY plant_id""", gold=["gold_plant_oee"], as_of=True)

FILTERED_ON_TIME_SQL = with_layers(f"""
SELECT plant_id, customer_id, product_family, AVG(on_time_pct) AS on_time_pct
FROM {_recent_sql('gold_on_time_delivery')} GROUP BY ALL""", gold=["gold_on_time_delivery"], as_of=True)

FILTERED_MARGIN_SQL = with_layers(f"""
SELECT plant_id, AVG(margin_pct) AS margin_pct, SUM(revenue) AS revenue
FROM {_recent_sql('gold_plant_margin')} GROUP BY plant_id""", gold=["gold_plant_margin"], as_of=True)

OEE_BY_PLANT_SQL = with_layers(f"""
SELECT plant_id, AVG(oee_pct) AS oee_pct, CAST(SUM(downtime_min) AS BIGINT) AS downtime_min
FROM {_recent_sql('gold_plant_oee')} GROUP BY plant_id
ORDER BY oee_pct NULLS LAST, plant_id NULLS FIRST LIMIT 15""", gold=["gold_plant_oee"], as_of=True)

ON_TIME_BY_PLANT_SQL = with_layers(f"""
SELECT plant_id, AVG(on_time_pct) AS on_time_pct
FROM {_recent_sql('gold_on_time_delivery')} GROUP BY plant_id
ORDER BY on_time_pct NULLS LAST, plant_id NULLS FIRST LIMIT 15""", gold=["gold_on_time_delivery"], as_of=True)

MARGIN_BY_PLANT_SQL = with_layers(f"""
SELECT plant_id, AVG(margin_pct) AS margin_pct, SUM(revenue) AS revenue
FROM {_recent_sql('gold_plant_margin')} GROUP BY plant_id
ORDER BY margin_pct NULLS LAST, plant_id NULLS FIRST LIMIT 15""", gold=["gold_plant_margin"], as_of=True)

PLANT_LIST_SQL = with_layers("SELECT DISTINCT plant_id FROM gold_plant_oee ORDER BY plant_id NULLS FIRST",
                             gold=["gold_plant_oee"])

PRODUCT_FAMILY_LIST_SQL = with_layers(
    "SELECT DISTINCT product_family FROM gold_on_time_delivery ORDER BY product_family NULLS FIRST",
    gold=["gold_on_time_delivery"])

OEE_TREND_SQL = with_layers(f"""
SELECT date, plant_id, AVG(oee_pct) AS oee_pct FROM {_recent_sql('gold_plant_oee')}
GROUP BY date, plant_id ORDER BY date, plant_id NULLS FIRST""", gold=["gold_plant_oee"], as_of=True)

ON_TIME_TREND_SQL = with_layers(f"""
SELECT date, plant_id, AVG(on_time_pct) AS on_time_pct FROM {_recent_sql('gold_on_time_delivery')}
GROUP BY date, plant_id ORDER BY date, plant_id NULLS FIRST""", gold=["gold_on_time_delivery"], as_of=True)

PLANT_CROSS_FILTER_SQL = with_layers(f"""
SELECT c.plant_id,
  (SELECT AVG(oee_pct) FROM {_recent_sql('gold_plant_oee')} g WHERE g.plant_id = c.plant_id) AS oee_pct,
  (SELECT CAST(SUM(downtime_min) AS BIGINT) FROM {_recent_sql('gold_plant_oee')} g
     WHERE g.plant_id = c.plant_id) AS downtime_min,
  (SELECT AVG(on_time_pct) FROM {_recent_sql('gold_on_time_delivery')} g WHERE g.plant_id = c.plant_id) AS on_time_pct,
  (SELECT AVG(margin_pct) FROM {_recent_sql('gold_plant_margin')} g WHERE g.plant_id = c.plant_id) AS margin_pct,
  (SELECT SUM(revenue) FROM {_recent_sql('gold_plant_margin')} g WHERE g.plant_id = c.plant_id) AS revenue
FROM (SELECT MIN(plant_id) AS plant_id FROM dim_plant) c""", gold=["gold_plant_oee", "gold_on_time_delivery", "gold_plant_margin"], as_of=True)
