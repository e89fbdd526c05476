"""Per-plant and per-supplier scorecards, stoppage percentiles and row-level derivations.

Scorecards start from the master (every plant or supplier gets a row, with
nulls where a KPI has no data) and left-join per-key aggregates, so each
join input is one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.functions.dates import trailing_days
from plantops.functions.kpi import (
    mean, money_text, percent_text, row_margin_pct, shipment_on_time, shipment_transit_days,
)
from plantops.operators.gold import with_layers
from plantops.plans import alerts
from plantops.plans.layers import Layers

# Relative rank error of the approximate percentiles (1 / accuracy of the sketch).
PERCENTILE_ACCURACY = 1_000


def _plant_mean(L: Layers, table: str, measure: str, alias: str, day) -> DataFrame:
    cells = trailing_days(L.gold(table), 30, day)
    return cells.groupBy("plant_id").agg(mean(measure).alias(alias))


def plant_scorecard(L: Layers, as_of=None) -> DataFrame:
    """One row per plant of the master: last-30-day KPI means and open breaches."""
    day = L.as_of(as_of)
    parts = [
        _plant_mean(L, "gold_plant_oee", "oee_pct", "oee_pct", day),
        _plant_mean(L, "gold_on_time_delivery", "on_time_pct", "on_time_pct", day),
        _plant_mean(L, "gold_plant_margin", "margin_pct", "margin_pct", day),
        _plant_mean(L, "gold_capacity_utilization", "utilization_pct", "util_pct", day),
        _plant_mean(L, "gold_inventory_lead_time", "availability_pct", "availability_pct", day),
    ]
    breaches = reduce(DataFrame.unionByName, [
        b.select("plant_id") for b in (alerts.margin_breaches(L, day), alerts.on_time_breaches(L, day),
                                       alerts.oee_breaches(L, day))])
    open_breaches = breaches.groupBy("plant_id").agg(F.count(F.lit(1)).alias("open_breaches"))
    card = L.dimension("plant").select("plant_id", "plant_name")
    for part in parts + [open_breaches]:
        card = card.join(part, "plant_id", "left")
    return card.select("plant_id", "plant_name", "oee_pct", "on_time_pct", "margin_pct", "util_pct",
                       "availability_pct",
                       F.coalesce(F.col("open_breaches"), F.lit(0)).cast("bigint").alias("open_breaches"))


def supplier_scorecard(L: Layers, as_of=None) -> DataFrame:
    """One row per supplier of the master: lead time, availability, received share and
    the on-time rate of its shipments, last 90 days."""
    day = L.as_of(as_of)
    cells = trailing_days(L.gold("gold_inventory_lead_time"), 90, day)
    receipts = cells.groupBy("supplier_id").agg(
        mean("avg_lead_time_days").alias("avg_lead_days"),
        mean("availability_pct").alias("availability_pct"),
        F.sum("received_qty").alias("__received"),
        F.sum("asn_qty").alias("__advised"))
    receipts = receipts.withColumn(
        "received_share",
        F.when(F.col("__advised") != 0, F.col("__received") / F.col("__advised")).otherwise(F.lit(None)))
    shipped = trailing_days(L.silver("shipments"), 90, day).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        (F.lit(100.0) * mean("on_time")).alias("on_time_pct"))
    card = (L.dimension("supplier").select("supplier_id", "supplier_name")
            .join(receipts, "supplier_id", "left").join(shipped, "supplier_id", "left"))
    return card.select("supplier_id", "supplier_name", "avg_lead_days", "availability_pct",
                       F.col("received_share").cast("double").alias("received_share"),
                       F.coalesce(F.col("shipments"), F.lit(0)).cast("bigint").alias("shipments"),
                       "on_time_pct")


def downtime_percentiles(L: Layers, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile and maximum of down-event durations per plant.

    ``percentile_approx`` keeps a mergeable sketch per plant and map task, so
    the hot plant's events are summarised map-side and never gathered whole.
    """
    down = L.silver("machine_events").filter(
        (F.col("state") == F.lit("down")) & F.col("duration_min").isNotNull())
    q = F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy)
    stats = down.groupBy("plant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("down_events"), q.alias("__q"),
        F.max("duration_min").cast("int").alias("max_min"))
    return stats.select("plant_id", "down_events",
                        F.col("__q")[0].cast("int").alias("p50"),
                        F.col("__q")[1].cast("int").alias("p90"),
                        F.col("__q")[2].cast("int").alias("p99"), "max_min")


def shipment_timing(shipments: DataFrame) -> DataFrame:
    """Transit days and on-time flag recomputed from each shipment's own dates."""
    return shipments.select("shipment_id",
                            shipment_transit_days(F.col("date"), F.col("delivered_date")).alias("transit_days"),
                            shipment_on_time(F.col("promised_date"), F.col("delivered_date")).alias("on_time"))


def row_margin(pnl: DataFrame) -> DataFrame:
    """Each P&L row's percent margin recomputed from its revenue and cost."""
    return pnl.select("record_id", "revenue", "cost",
                      row_margin_pct(F.col("revenue"), F.col("cost")).alias("margin_pct"))


def format_kpis(rows: DataFrame, percent: str = "margin_pct", currency: str = "revenue") -> DataFrame:
    """Display strings: ``'94.3%'`` and ``'$1,234.50'``; nulls stay null."""
    return rows.select("plant_id", percent_text(F.col(percent)).alias("margin_text"),
                       money_text(F.col(currency)).alias("revenue_text"))


# DuckDB reference SQL over the raw tables, with the default "as of" day.
def _plant_mean_sql(table: str, measure: str) -> str:
    return (f"(SELECT plant_id, AVG({measure}) AS v FROM {table} "
            f"WHERE date >= (SELECT d FROM report_day) - 30 GROUP BY plant_id)")


def _breach_count_sql() -> str:
    parts = [f"SELECT plant_id FROM (SELECT {k}, AVG({m}) AS v FROM {t} WHERE date >= (SELECT d FROM report_day) - 30 "
             f"GROUP BY {k}) WHERE v < {th}"
             for t, k, m, th in (("gold_plant_margin", "plant_id, product_id, customer_id", "margin_pct", 8.0),
                                 ("gold_on_time_delivery", "plant_id, customer_id", "on_time_pct", 95.0),
                                 ("gold_plant_oee", "plant_id, work_center_id", "oee_pct", 75.0))]
    return f"(SELECT plant_id, COUNT(*) AS n FROM ({' UNION ALL '.join(parts)}) GROUP BY plant_id)"


PLANT_SCORECARD_SQL = with_layers(f"""
SELECT p.plant_id, p.plant_name, o.v AS oee_pct, t.v AS on_time_pct, m.v AS margin_pct, u.v AS util_pct,
       a.v AS availability_pct, CAST(COALESCE(b.n, 0) AS BIGINT) AS open_breaches
FROM dim_plant p
LEFT JOIN {_plant_mean_sql('gold_plant_oee', 'oee_pct')} o ON o.plant_id = p.plant_id
LEFT JOIN {_plant_mean_sql('gold_on_time_delivery', 'on_time_pct')} t ON t.plant_id = p.plant_id
LEFT JOIN {_plant_mean_sql('gold_plant_margin', 'margin_pct')} m ON m.plant_id = p.plant_id
LEFT JOIN {_plant_mean_sql('gold_capacity_utilization', 'utilization_pct')} u ON u.plant_id = p.plant_id
LEFT JOIN {_plant_mean_sql('gold_inventory_lead_time', 'availability_pct')} a ON a.plant_id = p.plant_id
LEFT JOIN {_breach_count_sql()} b ON b.plant_id = p.plant_id""",
    gold=["gold_plant_oee", "gold_on_time_delivery", "gold_plant_margin", "gold_capacity_utilization",
          "gold_inventory_lead_time"], as_of=True)

SUPPLIER_SCORECARD_SQL = with_layers("""
SELECT s.supplier_id, s.supplier_name, r.avg_lead_days, r.availability_pct,
       CASE WHEN r.advised <> 0 THEN r.received::DOUBLE / r.advised END AS received_share,
       CAST(COALESCE(h.n, 0) AS BIGINT) AS shipments, h.on_time_pct
FROM dim_supplier s
LEFT JOIN (SELECT supplier_id, AVG(avg_lead_time_days) AS avg_lead_days, AVG(availability_pct) AS availability_pct,
                  SUM(received_qty) AS received, SUM(asn_qty) AS advised
           FROM gold_inventory_lead_time WHERE date >= (SELECT d FROM report_day) - 90 GROUP BY supplier_id) r
  ON r.supplier_id = s.supplier_id
LEFT JOIN (SELECT supplier_id, COUNT(*) AS n, 100.0::DOUBLE * AVG(on_time) AS on_time_pct
           FROM silver_shipments WHERE date >= (SELECT d FROM report_day) - 90 GROUP BY supplier_id) h
  ON h.supplier_id = s.supplier_id""", gold=["gold_inventory_lead_time"], silver=["shipments"], as_of=True)

SHIPMENT_TIMING_SQL = with_layers("""
SELECT shipment_id, CAST(delivered_date - date AS INTEGER) AS transit_days,
       CASE WHEN delivered_date IS NOT NULL AND promised_date IS NOT NULL AND delivered_date <= promised_date
            THEN 1 ELSE 0 END AS on_time
FROM silver_shipments""", silver=["shipments"])

ROW_MARGIN_SQL = with_layers("""
SELECT record_id, revenue, cost,
       CASE WHEN revenue IS NULL OR cost IS NULL THEN NULL WHEN revenue = 0 THEN 0.0
            ELSE round_even((revenue - cost) / revenue * 100, 2) END AS margin_pct
FROM silver_plant_pnl""", silver=["plant_pnl"])
