"""Answers to the recurring business questions of plant, delivery and planning managers.

Each is named for what it computes. Questions that name plants, customers
or suppliers join the master on the exact id, so cells with null,
mis-cased, padded or unknown ids drop out; the others keep every id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.functions.dates import month_start_ts, since_period_start, trailing_days
from plantops.functions.kpi import mean
from plantops.operators.gold import with_layers
from plantops.operators.ranking import asc, desc, top_k
from plantops.plans.common import with_names
from plantops.plans.layers import Layers


def margin_by_plant_region(L: Layers, as_of=None) -> DataFrame:
    """Mean margin per plant with name and region, last 90 days, lowest first."""
    cells = trailing_days(L.gold("gold_plant_margin"), 90, L.as_of(as_of))
    per_plant = cells.groupBy("plant_id").agg(mean("margin_pct").alias("avg_margin_pct"))
    named = with_names(per_plant, L.dimension("plant"), "plant_id", "plant_name", "region")
    return top_k(named.select("plant_id", "plant_name", "region", "avg_margin_pct"),
                 [asc("avg_margin_pct"), asc("plant_id")])


def lowest_margin_programs(L: Layers, as_of=None, limit: int = 10) -> DataFrame:
    """The customer programs with the lowest margin since the quarter started."""
    cells = since_period_start(L.gold("gold_plant_margin"), "quarter", L.as_of(as_of))
    per_customer = cells.groupBy("customer_id").agg(mean("margin_pct").alias("avg_margin_pct"))
    named = with_names(per_customer, L.dimension("customer"), "customer_id", "program_name")
    return top_k(named.select("customer_id", "program_name", "avg_margin_pct"),
                 [asc("avg_margin_pct"), asc("customer_id")], limit)


def ev_on_time_rate(L: Layers, as_of=None) -> DataFrame:
    """One on-time rate since the month started, for customers whose program name contains 'EV'.

    The match is case-sensitive: 'ev' or 'eV' do not count, null never does.
    """
    cells = since_period_start(L.gold("gold_on_time_delivery"), "month", L.as_of(as_of))
    ev_customers = (L.dimension("customer").filter(F.col("program_name").contains("EV"))
                    .select("customer_id"))
    kept = cells.join(ev_customers, "customer_id", "inner")
    return kept.agg(mean("on_time_pct").alias("on_time_pct"))


def plants_missing_delivery_target(L: Layers, as_of=None, target: float = 95.0) -> DataFrame:
    """Plants whose on-time rate over the last 30 days is below target, worst first."""
    cells = trailing_days(L.gold("gold_on_time_delivery"), 30, L.as_of(as_of))
    per_plant = cells.groupBy("plant_id").agg(mean("on_time_pct").alias("on_time_pct"))
    missing = per_plant.filter(F.col("on_time_pct") < F.lit(float(target)))
    named = with_names(missing, L.dimension("plant"), "plant_id", "plant_name")
    return top_k(named.select("plant_id", "plant_name", "on_time_pct"),
                 [asc("on_time_pct"), asc("plant_id")])


def on_time_trend_by_customer(L: Layers, as_of=None) -> DataFrame:
    """Monthly on-time rate per customer name over the last 180 days."""
    cells = trailing_days(L.gold("gold_on_time_delivery"), 180, L.as_of(as_of))
    named = cells.join(L.dimension("customer").select("customer_id", "customer_name"), "customer_id", "inner")
    monthly = (named.withColumn("month", month_start_ts("date"))
               .groupBy("customer_name", "month").agg(mean("on_time_pct").alias("on_time_pct")))
    return top_k(monthly, [asc("customer_name"), asc("month")])


def lowest_oee_plants(L: Layers, as_of=None, limit: int = 10) -> DataFrame:
    """The plants with the lowest OEE over the last 30 days, with total downtime."""
    cells = trailing_days(L.gold("gold_plant_oee"), 30, L.as_of(as_of))
    per_plant = cells.groupBy("plant_id").agg(
        mean("oee_pct").alias("avg_oee_pct"),
        F.sum("downtime_min").cast("bigint").alias("total_downtime_min"))
    named = with_names(per_plant, L.dimension("plant"), "plant_id", "plant_name")
    return top_k(named.select("plant_id", "plant_name", "avg_oee_pct", "total_downtime_min"),
                 [asc("avg_oee_pct"), asc("plant_id")], limit)


def downtime_hotspots(L: Layers, as_of=None, limit: int = 10) -> DataFrame:
    """The work centers with the most downtime over the last 30 days."""
    cells = trailing_days(L.gold("gold_plant_oee"), 30, L.as_of(as_of))
    per_center = cells.groupBy("plant_id", "work_center_id").agg(
        F.sum("downtime_min").cast("bigint").alias("downtime_min"))
    named = with_names(per_center, L.dimension("plant"), "plant_id", "plant_name")
    return top_k(named.select("plant_id", "work_center_id", "plant_name", "downtime_min"),
                 [desc("downtime_min"), asc("plant_id"), asc("work_center_id", "first")], limit)


def delivery_risk_by_plant(L: Layers, risk_cells: DataFrame, as_of=None) -> DataFrame:
    """Mean of per-cell late probabilities per plant over the last 30 days, riskiest first."""
    cells = trailing_days(risk_cells, 30, L.as_of(as_of))
    per_plant = cells.groupBy("plant_id").agg(mean("avg_late_probability").alias("avg_late_prob"))
    named = with_names(per_plant, L.dimension("plant"), "plant_id", "plant_name")
    return top_k(named.select("plant_id", "plant_name", "avg_late_prob"),
                 [desc("avg_late_prob"), asc("plant_id")])


def receipts_by_plant(L: Layers, as_of=None) -> DataFrame:
    """Received quantity and mean lead time per plant, last 90 days, most received first.

    It reports receipts only; no inventory turn rate is derived.
    """
    cells = trailing_days(L.gold("gold_inventory_lead_time"), 90, L.as_of(as_of))
    per_plant = cells.groupBy("plant_id").agg(
        F.sum("received_qty").cast("bigint").alias("received_qty"),
        mean("avg_lead_time_days").alias("avg_lead_time_days"))
    named = with_names(per_plant, L.dimension("plant"), "plant_id", "plant_name")
    return top_k(named.select("plant_id", "plant_name", "received_qty", "avg_lead_time_days"),
                 [desc("received_qty"), asc("plant_id")])


def least_reliable_suppliers(L: Layers, as_of=None, limit: int = 10) -> DataFrame:
    """Suppliers with the lowest availability, then the longest lead times, last 90 days."""
    cells = trailing_days(L.gold("gold_inventory_lead_time"), 90, L.as_of(as_of))
    per_supplier = cells.groupBy("supplier_id").agg(
        mean("avg_lead_time_days").alias("avg_lead_days"),
        mean("availability_pct").alias("availability_pct"))
    named = with_names(per_supplier, L.dimension("supplier"), "supplier_id", "supplier_name")
    return top_k(named.select("supplier_id", "supplier_name", "avg_lead_days", "availability_pct"),
                 [asc("availability_pct"), desc("avg_lead_days"), asc("supplier_id")], limit)


def margin_ev_vs_adas(L: Layers, as_of=None) -> DataFrame:
    """Mean margin of EV and of ADAS product program types over the last 90 days."""
    cells = trailing_days(L.gold("gold_plant_margin"), 90, L.as_of(as_of))
    programs = (L.dimension("product").filter(F.col("program_type").isin("EV", "ADAS"))
                .select("product_id", "program_type"))
    per_program = (cells.join(programs, "product_id", "inner").groupBy("program_type")
                   .agg(mean("margin_pct").alias("avg_margin_pct")))
    return top_k(per_program, [asc("avg_margin_pct"), asc("program_type")])


def utilization_by_plant(L: Layers, as_of=None) -> DataFrame:
    """Mean capacity utilization per plant since the month started, highest first."""
    cells = since_period_start(L.gold("gold_capacity_utilization"), "month", L.as_of(as_of))
    per_plant = cells.groupBy("plant_id").agg(mean("utilization_pct").alias("util_pct"))
    return top_k(per_plant, [desc("util_pct"), asc("plant_id", "first")])


def quarter_margin_by_plant(L: Layers, as_of=None) -> DataFrame:
    """Mean margin per plant since the quarter started, highest first."""
    cells = since_period_start(L.gold("gold_plant_margin"), "quarter", L.as_of(as_of))
    per_plant = cells.groupBy("plant_id").agg(mean("margin_pct").alias("avg_margin_pct"))
    named = with_names(per_plant, L.dimension("plant"), "plant_id", "plant_name")
    return top_k(named.select("plant_id", "plant_name", "avg_margin_pct"),
                 [desc("avg_margin_pct"), asc("plant_id")])


def demand_vs_capacity(L: Layers, as_of=None, limit: int = 10) -> DataFrame:
    """The products with the most forecast demand since the quarter started, with capacity hours.

    Reads silver forecasts directly, so unknown product ids are included.
    """
    rows = since_period_start(L.silver("planner_forecasts"), "quarter", L.as_of(as_of))
    per_product = rows.groupBy("product_id").agg(
        F.sum("demand_qty").cast("bigint").alias("demand"),
        F.sum("capacity_hrs").alias("capacity_hrs"))
    return top_k(per_product, [desc("demand"), asc("product_id", "first")], limit)


def plants_over_capacity(L: Layers, as_of=None, limit_pct: float = 100.0) -> DataFrame:
    """Plants whose mean utilization over the last 30 days exceeds 100%."""
    cells = trailing_days(L.gold("gold_capacity_utilization"), 30, L.as_of(as_of))
    per_plant = cells.groupBy("plant_id").agg(mean("utilization_pct").alias("util"))
    return top_k(per_plant.filter(F.col("util") > F.lit(float(limit_pct))),
                 [desc("util"), asc("plant_id", "first")])


# DuckDB reference SQL over the raw tables, with the default "as of" day.
_LAST = "date >= (SELECT d FROM report_day) - {n}"
_SINCE = "date >= date_trunc('{unit}', (SELECT d FROM report_day))"

MARGIN_BY_PLANT_REGION_SQL = with_layers(f"""
SELECT g.plant_id, p.plant_name, p.region, AVG(g.margin_pct) AS avg_margin_pct
FROM gold_plant_margin g JOIN dim_plant p ON g.plant_id = p.plant_id WHERE g.{_LAST.format(n=90)}
GROUP BY ALL ORDER BY avg_margin_pct NULLS LAST, g.plant_id""", gold=["gold_plant_margin"], as_of=True)

LOWEST_MARGIN_PROGRAMS_SQL = with_layers(f"""
SELECT g.customer_id, c.program_name, AVG(g.margin_pct) AS avg_margin_pct
FROM gold_plant_margin g JOIN dim_customer c ON g.customer_id = c.customer_id
WHERE g.{_SINCE.format(unit='quarter')}
GROUP BY ALL ORDER BY avg_margin_pct NULLS LAST, g.customer_id LIMIT 10""", gold=["gold_plant_margin"], as_of=True)

EV_ON_TIME_RATE_SQL = with_layers(f"""
SELECT AVG(g.on_time_pct) AS on_time_pct
FROM gold_on_time_delivery g JOIN dim_customer c ON g.customer_id = c.customer_id
WHERE g.{_SINCE.format(unit='month')} AND contains(c.program_name, 'EV')""",
    gold=["gold_on_time_delivery"], as_of=True)

PLANTS_MISSING_DELIVERY_TARGET_SQL = with_layers(f"""
SELECT * FROM (
  SELECT g.plant_id, p.plant_name, AVG(g.on_time_pct) AS on_time_pct
  FROM gold_on_time_delivery g JOIN dim_plant p ON g.plant_id = p.plant_id WHERE g.{_LAST.format(n=30)}
  GROUP BY ALL) WHERE on_time_pct < 95
ORDER BY on_time_pct NULLS LAST, plant_id""", gold=["gold_on_time_delivery"], as_of=True)

ON_TIME_TREND_BY_CUSTOMER_SQL = with_layers(f"""
SELECT c.customer_name, CAST(date_trunc('month', g.date) AS TIMESTAMP) AS month, AVG(g.on_time_pct) AS on_time_pct
FROM gold_on_time_delivery g JOIN dim_customer c ON g.customer_id = c.customer_id
WHERE g.{_LAST.format(n=180)} GROUP BY ALL ORDER BY customer_name, month""",
    gold=["gold_on_time_delivery"], as_of=True)

LOWEST_OEE_PLANTS_SQL = with_layers(f"""
SELECT g.plant_id, p.plant_name, AVG(g.oee_pct) AS avg_oee_pct,
       CAST(SUM(g.downtime_min) AS BIGINT) AS total_downtime_min
FROM gold_plant_oee g JOIN dim_plant p ON g.plant_id = p.plant_id WHERE g.{_LAST.format(n=30)}
GROUP BY ALL ORDER BY avg_oee_pct NULLS LAST, g.plant_id LIMIT 10""", gold=["gold_plant_oee"], as_of=True)

DOWNTIME_HOTSPOTS_SQL = with_layers(f"""
SELECT g.plant_id, g.work_center_id, p.plant_name, CAST(SUM(g.downtime_min) AS BIGINT) AS downtime_min
FROM gold_plant_oee g JOIN dim_plant p ON g.plant_id = p.plant_id WHERE g.{_LAST.format(n=30)}
GROUP BY ALL ORDER BY downtime_min DESC NULLS LAST, g.plant_id, g.work_center_id NULLS FIRST LIMIT 10""",
    gold=["gold_plant_oee"], as_of=True)

RECEIPTS_BY_PLANT_SQL = with_layers(f"""
SELECT g.plant_id, p.plant_name, CAST(SUM(g.received_qty) AS BIGINT) AS received_qty,
       AVG(g.avg_lead_time_days) AS avg_lead_time_days
FROM gold_inventory_lead_time g JOIN dim_plant p ON g.plant_id = p.plant_id WHERE g.{_LAST.format(n=90)}
GROUP BY ALL ORDER BY received_qty DESC NULLS LAST, g.plant_id""", gold=["gold_inventory_lead_time"], as_of=True)

LEAST_RELIABLE_SUPPLIERS_SQL = with_layers(f"""
SELECT g.supplier_id, s.supplier_name, AVG(g.avg_lead_time_days) AS avg_lead_days,
       AVG(g.availability_pct) AS availability_pct
FROM gold_inventory_lead_time g JOIN dim_supplier s ON g.supplier_id = s.supplier_id WHERE g.{_LAST.format(n=90)}
GROUP BY ALL ORDER BY availability_pct NULLS LAST, avg_lead_days DESC NULLS LAST, g.supplier_id LIMIT 10""",
    gold=["gold_inventory_lead_time"], as_of=True)

MARGIN_EV_VS_ADAS_SQL = with_layers(f"""
SELECT p.program_type, AVG(g.margin_pct) AS avg_margin_pct
FROM gold_plant_margin g JOIN dim_product p ON g.product_id = p.product_id
WHERE g.{_LAST.format(n=90)} AND p.program_type IN ('EV', 'ADAS')
GROUP BY ALL ORDER BY avg_margin_pct NULLS LAST, program_type""", gold=["gold_plant_margin"], as_of=True)

UTILIZATION_BY_PLANT_SQL = with_layers(f"""
SELECT plant_id, AVG(utilization_pct) AS util_pct FROM gold_capacity_utilization
WHERE {_SINCE.format(unit='month')} GROUP BY plant_id ORDER BY util_pct DESC NULLS LAST, plant_id NULLS FIRST""",
    gold=["gold_capacity_utilization"], as_of=True)

QUARTER_MARGIN_BY_PLANT_SQL = with_layers(f"""
SELECT g.plant_id, p.plant_name, AVG(g.margin_pct) AS avg_margin_pct
FROM gold_plant_margin g JOIN dim_plant p ON g.plant_id = p.plant_id WHERE g.{_SINCE.format(unit='quarter')}
GROUP BY ALL ORDER BY avg_margin_pct DESC NULLS LAST, g.plant_id""", gold=["gold_plant_margin"], as_of=True)

DEMAND_VS_CAPACITY_SQL = with_layers(f"""
SELECT product_id, CAST(SUM(demand_qty) AS BIGINT) AS demand, SUM(capacity_hrs) AS capacity_hrs
FROM silver_planner_forecasts WHERE {_SINCE.format(unit='quarter')}
GROUP BY product_id ORDER BY demand DESC NULLS LAST, product_id NULLS FIRST LIMIT 10""",
    silver=["planner_forecasts"], as_of=True)

PLANTS_OVER_CAPACITY_SQL = with_layers(f"""
SELECT * FROM (SELECT plant_id, AVG(utilization_pct) AS util FROM gold_capacity_utilization
               WHERE {_LAST.format(n=30)} GROUP BY plant_id)
WHERE util > 100 ORDER BY util DESC NULLS LAST, plant_id NULLS FIRST""", gold=["gold_capacity_utilization"], as_of=True)
