"""The operational pages: executive headline, OEE, delivery, margin, inventory and risk.

Every function takes a :class:`~plantops.plans.layers.Layers` (or a
predictions frame) plus the page's parameters and returns a lazy DataFrame.
Percentages are plain means over gold cells, never weighted ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.functions.dates import date_range, trailing_days
from plantops.functions.kpi import mean
from plantops.operators.gold import with_layers
from plantops.operators.ranking import asc, desc, top_k
from plantops.plans.common import combine_scalars, mean_of, with_names
from plantops.plans.layers import Layers


def executive_summary(L: Layers, as_of=None) -> DataFrame:
    """One row: mean margin (last 90 days), on-time rate (last 30), OEE (last 7)."""
    day = L.as_of(as_of)
    return combine_scalars(
        L.spark,
        avg_margin_pct=trailing_days(L.gold("gold_plant_margin"), 90, day).agg(mean("margin_pct")),
        on_time_pct=trailing_days(L.gold("gold_on_time_delivery"), 30, day).agg(mean("on_time_pct")),
        avg_oee_pct=trailing_days(L.gold("gold_plant_oee"), 7, day).agg(mean("oee_pct")))


def margin_target_status(L: Layers, as_of=None, target: float = 9.0) -> DataFrame:
    """The executive headline with missing KPIs shown as 0 and a below-target flag."""
    summary = executive_summary(L, as_of)
    filled = summary.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                              for c in ("avg_margin_pct", "on_time_pct", "avg_oee_pct")])
    return filled.withColumn("below_target", F.col("avg_margin_pct") < F.lit(float(target)))


def top_plants_oee(L: Layers, as_of=None, limit: int = 3) -> DataFrame:
    """Plants with the best mean OEE over the last 30 days, with their names."""
    cells = trailing_days(L.gold("gold_plant_oee"), 30, L.as_of(as_of))
    per_plant = cells.groupBy("plant_id").agg(mean("oee_pct").alias("avg_oee_pct"))
    named = with_names(per_plant, L.dimension("plant"), "plant_id", "plant_name")
    return top_k(named.select("plant_id", "plant_name", "avg_oee_pct"),
                 [desc("avg_oee_pct"), asc("plant_id")], limit)


def lead_time_alert(L: Layers, as_of=None, threshold_days: float = 14, min_availability: float = 0.9,
                    limit: int = 10) -> DataFrame:
    """Plant and supplier pairs with long lead times or low availability (last 30 days)."""
    cells = trailing_days(L.gold("gold_inventory_lead_time"), 30, L.as_of(as_of))
    pairs = cells.groupBy("plant_id", "supplier_id").agg(
        mean("avg_lead_time_days").alias("avg_lead_days"),
        mean("availability_pct").alias("avail_pct"))
    breached = pairs.filter((F.col("avg_lead_days") > F.lit(float(threshold_days)))
                            | (F.col("avail_pct") < F.lit(float(min_availability))))
    return top_k(breached, [desc("avg_lead_days"), asc("plant_id", "first"), asc("supplier_id", "first")], limit)


def plant_oee_detail(L: Layers, start=None, end=None, program_type: str | None = None) -> DataFrame:
    """Gold OEE rows in a date range, optionally only products of one program type."""
    cells = date_range(L.gold("gold_plant_oee"), start, end)
    if program_type is None:
        cells = cells.withColumn("program_type", F.lit(None).cast("string"))
    else:
        programs = (L.dimension("product").filter(F.col("program_type") == F.lit(program_type))
                    .select("product_id", "program_type"))
        cells = cells.join(programs, "product_id", "inner")
    return cells.select("plant_id", "work_center_id", "product_id", "program_type", "date",
                        "oee_pct", "availability_pct", "downtime_min", "throughput_qty")


def on_time_detail(L: Layers, start=None, end=None) -> DataFrame:
    return date_range(L.gold("gold_on_time_delivery"), start, end).select(
        "plant_id", "customer_id", "product_family", "date", "total_shipments", "on_time_count", "on_time_pct")


def margin_detail(L: Layers, start=None, end=None) -> DataFrame:
    return date_range(L.gold("gold_plant_margin"), start, end).select(
        "plant_id", "product_id", "customer_id", "date", "revenue", "cost", "margin_pct")


def inventory_detail(L: Layers, start=None, end=None) -> DataFrame:
    return date_range(L.gold("gold_inventory_lead_time"), start, end).select(
        "plant_id", "supplier_id", "date", "asn_qty", "received_qty", "avg_lead_time_days", "availability_pct")


def detail_headline(L: Layers, start=None, end=None) -> DataFrame:
    """The means shown above the delivery, margin and inventory detail pages."""
    return combine_scalars(
        L.spark,
        on_time_headline=mean_of(on_time_detail(L, start, end), "on_time_pct"),
        margin_headline=mean_of(margin_detail(L, start, end), "margin_pct"),
        lead_time_headline=mean_of(inventory_detail(L, start, end), "avg_lead_time_days"))


def riskiest_shipments(predictions: DataFrame, limit: int = 100) -> DataFrame:
    """The scored shipments with the highest late probability."""
    return top_k(predictions, [desc("probability"), asc("shipment_id", "last")], limit)


def high_risk_in_top(predictions: DataFrame, limit: int = 100) -> DataFrame:
    """How many of the riskiest ``limit`` shipments are high risk (probability >= 0.5)."""
    top = riskiest_shipments(predictions, limit)
    return top.agg(F.count_if(F.col("probability") >= 0.5).cast("bigint").alias("high_risk_count"))


def delivery_risk_measures(predictions: DataFrame) -> DataFrame:
    """Late probability, high-risk count and scored shipments per plant, customer and date."""
    return predictions.groupBy("plant_id", "customer_id", "date").agg(
        mean("probability").alias("avg_late_probability"),
        F.count_if(F.col("probability") >= 0.5).cast("bigint").alias("high_risk_count"),
        F.count(F.lit(1)).cast("bigint").alias("shipments_scored"))


# DuckDB reference SQL over the raw tables, with the default "as of" day.
EXECUTIVE_SUMMARY_SQL = with_layers("""
SELECT (SELECT AVG(margin_pct) FROM gold_plant_margin WHERE date >= (SELECT d FROM report_day) - 90) AS avg_margin_pct,
       (SELECT AVG(on_time_pct) FROM gold_on_time_delivery WHERE date >= (SELECT d FROM report_day) - 30) AS on_time_pct,
       (SELECT AVG(oee_pct) FROM gold_plant_oee WHERE date >= (SELECT d FROM report_day) - 7) AS avg_oee_pct""",
    gold=["gold_plant_margin", "gold_on_time_delivery", "gold_plant_oee"], as_of=True)

MARGIN_TARGET_STATUS_SQL = with_layers("""
SELECT COALESCE(m, 0.0) AS avg_margin_pct, COALESCE(o, 0.0) AS on_time_pct, COALESCE(e, 0.0) AS avg_oee_pct,
       COALESCE(m, 0.0) < 9.0 AS below_target
FROM (SELECT (SELECT AVG(margin_pct) FROM gold_plant_margin WHERE date >= (SELECT d FROM report_day) - 90) AS m,
             (SELECT AVG(on_time_pct) FROM gold_on_time_delivery WHERE date >= (SELECT d FROM report_day) - 30) AS o,
             (SELECT AVG(oee_pct) FROM gold_plant_oee WHERE date >= (SELECT d FROM report_day) - 7) AS e)""",
    gold=["gold_plant_margin", "gold_on_time_delivery", "gold_plant_oee"], as_of=True)

TOP_PLANTS_OEE_SQL = with_layers("""
SELECT g.plant_id, p.plant_name, AVG(g.oee_pct) AS avg_oee_pct
FROM gold_plant_oee g JOIN dim_plant p ON g.plant_id = p.plant_id
WHERE g.date >= (SELECT d FROM report_day) - 30
GROUP BY g.plant_id, p.plant_name
ORDER BY avg_oee_pct DESC NULLS LAST, g.plant_id LIMIT 3""", gold=["gold_plant_oee"], as_of=True)

LEAD_TIME_ALERT_SQL = with_layers("""
SELECT * FROM (
  SELECT plant_id, supplier_id, AVG(avg_lead_time_days) AS avg_lead_days, AVG(availability_pct) AS avail_pct
  FROM gold_inventory_lead_time WHERE date >= (SELECT d FROM report_day) - 30 GROUP BY ALL)
WHERE avg_lead_days > 14 OR avail_pct < 0.9
ORDER BY avg_lead_days DESC NULLS LAST, plant_id NULLS FIRST, supplier_id NULLS FIRST LIMIT 10""",
    gold=["gold_inventory_lead_time"], as_of=True)

PLANT_OEE_DETAIL_SQL = with_layers("""
SELECT plant_id, work_center_id, product_id, CAST(NULL AS VARCHAR) AS program_type, date, oee_pct,
       availability_pct, downtime_min, throughput_qty FROM gold_plant_oee""", gold=["gold_plant_oee"])

ON_TIME_DETAIL_SQL = with_layers("SELECT * FROM gold_on_time_delivery", gold=["gold_on_time_delivery"])

MARGIN_DETAIL_SQL = with_layers("SELECT * FROM gold_plant_margin", gold=["gold_plant_margin"])

INVENTORY_DETAIL_SQL = with_layers("SELECT * FROM gold_inventory_lead_time", gold=["gold_inventory_lead_time"])

DETAIL_HEADLINE_SQL = with_layers("""
SELECT (SELECT AVG(on_time_pct) FROM gold_on_time_delivery) AS on_time_headline,
       (SELECT AVG(margin_pct) FROM gold_plant_margin) AS margin_headline,
       (SELECT AVG(avg_lead_time_days) FROM gold_inventory_lead_time) AS lead_time_headline""",
    gold=["gold_on_time_delivery", "gold_plant_margin", "gold_inventory_lead_time"])
