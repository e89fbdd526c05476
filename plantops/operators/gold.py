"""Daily gold KPI tables, each one grouped aggregate over a silver table.

All five are plain ``groupBy().agg()`` plans: Spark combines partial
aggregates map-side, so a hot plant or work center costs one partial row per
map task and key rather than a skewed reduce task. Grouping keys keep nulls
as their own groups. Percentages are kept exactly as the business defines
them (for example, margin is the plain mean of row margins, not a ratio of
sums).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.functions.kpi import availability_pct, capacity_utilization_pct, on_time_rate_pct
from plantops.operators.quality import Rule

OEE_KEYS = ["plant_id", "work_center_id", "product_id", "date"]
ON_TIME_KEYS = ["plant_id", "customer_id", "product_family", "date"]
MARGIN_KEYS = ["plant_id", "product_id", "customer_id", "date"]
INVENTORY_KEYS = ["plant_id", "supplier_id", "date"]
CAPACITY_KEYS = ["plant_id", "product_id", "date"]

OEE_IN_RANGE = Rule("oee_in_range", "oee_pct BETWEEN 0 AND 100")

UNKNOWN_FAMILY = "Unknown"


def oee_partials(events: DataFrame) -> list:
    """The additive measures of an OEE cell (shared with the streaming upkeep)."""
    is_down = F.col("state") == F.lit("down")
    return [
        F.sum("duration_min").cast("bigint").alias("total_min"),
        F.count_if(is_down).cast("bigint").alias("downtime_events"),
        F.sum(F.when(is_down, F.col("duration_min")).otherwise(F.lit(0))).cast("bigint").alias("downtime_min"),
        F.sum("throughput_qty").cast("bigint").alias("throughput_qty"),
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
    ]


def finish_oee(cells: DataFrame) -> DataFrame:
    """Add the derived OEE columns to cells holding the additive measures."""
    availability = availability_pct(F.col("downtime_min"), F.col("total_min"))
    return (cells
            .withColumn("availability_pct", availability)
            .withColumn("oee_pct", F.col("availability_pct"))
            .withColumn("week", F.weekofyear("date").cast("int"))
            .select(*OEE_KEYS, "total_min", "downtime_events", "downtime_min", "throughput_qty",
                    "event_count", "availability_pct", "oee_pct", "week"))


def gold_plant_oee(silver_events: DataFrame) -> DataFrame:
    """Per plant, work center, product and date: minutes, downtime, throughput and OEE.

    A state counts as down only when it is exactly ``down`` (case and spaces
    matter). OEE here is availability: ``100 - 100 * downtime / max(total, 1)``
    clamped to 0..100, and 0 when the downtime is unknown.
    """
    cells = silver_events.groupBy(*OEE_KEYS).agg(*oee_partials(silver_events))
    return finish_oee(cells)


def with_product_family(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Attach each shipment's product family; unknown products and null families become ``Unknown``.

    A left join to the product master: no shipment is lost. The master is
    small and Spark broadcasts it by its measured size; beyond the broadcast
    threshold the same plan runs as a shuffle join.
    """
    families = products.select("product_id", F.col("product_family").alias("__family"))
    return (shipments.join(families, "product_id", "left")
            .withColumn("product_family", F.coalesce(F.col("__family"), F.lit(UNKNOWN_FAMILY)))
            .drop("__family"))


def gold_on_time_delivery(silver_shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Per plant, customer, product family and date: shipments, on-time count and rate."""
    enriched = with_product_family(silver_shipments, products)
    cells = enriched.groupBy(*ON_TIME_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        F.sum("on_time").cast("bigint").alias("on_time_count"))
    return cells.withColumn("on_time_pct", on_time_rate_pct(F.col("on_time_count"), F.col("total_shipments")))


def gold_plant_margin(silver_pnl: DataFrame) -> DataFrame:
    """Per plant, product, customer and date: summed revenue and cost, mean row margin."""
    return silver_pnl.groupBy(*MARGIN_KEYS).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.avg("margin_pct").alias("margin_pct"))


def gold_inventory_lead_time(silver_material: DataFrame) -> DataFrame:
    """Per plant, supplier and date: receipts, mean lead time and availability share (0-1)."""
    return silver_material.groupBy(*INVENTORY_KEYS).agg(
        F.sum("asn_qty").cast("bigint").alias("asn_qty"),
        F.sum("received_qty").cast("bigint").alias("received_qty"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        F.avg("available").alias("availability_pct"))


def gold_capacity_utilization(silver_forecasts: DataFrame) -> DataFrame:
    """Per plant, product and date: demand, capacity, planned hours and utilization.

    Utilization is ``100 * planned / capacity`` when capacity is positive and
    0 otherwise; it is not capped at 100.
    """
    cells = silver_forecasts.groupBy(*CAPACITY_KEYS).agg(
        F.sum("demand_qty").cast("bigint").alias("demand_qty"),
        F.sum("capacity_hrs").alias("capacity_hrs"),
        F.sum("planned_hrs").alias("planned_hrs"))
    return cells.withColumn("utilization_pct",
                            capacity_utilization_pct(F.col("planned_hrs"), F.col("capacity_hrs")))


# DuckDB SQL of each gold table over a silver relation named like the silver table.
GOLD_BODIES = {
    "gold_plant_oee": """
SELECT plant_id, work_center_id, product_id, date, total_min, downtime_events, downtime_min,
       throughput_qty, event_count, availability_pct, availability_pct AS oee_pct,
       CAST(weekofyear(date) AS INTEGER) AS week
FROM (
  SELECT *, LEAST(GREATEST(100.0::DOUBLE - 100.0::DOUBLE * downtime_min / GREATEST(total_min, 1), 0.0), 100.0)
            AS availability_pct
  FROM (
    SELECT plant_id, work_center_id, product_id, date,
           CAST(SUM(duration_min) AS BIGINT) AS total_min,
           CAST(COUNT(*) FILTER (WHERE state = 'down') AS BIGINT) AS downtime_events,
           CAST(SUM(CASE WHEN state = 'down' THEN duration_min ELSE 0 END) AS BIGINT) AS downtime_min,
           CAST(SUM(throughput_qty) AS BIGINT) AS throughput_qty,
           CAST(COUNT(*) AS BIGINT) AS event_count
    FROM silver_machine_events GROUP BY ALL))""",
    "gold_on_time_delivery": """
SELECT plant_id, customer_id, product_family, date, total_shipments, on_time_count,
       100.0::DOUBLE * on_time_count / total_shipments AS on_time_pct
FROM (
  SELECT s.plant_id, s.customer_id, COALESCE(p.product_family, 'Unknown') AS product_family, s.date,
         CAST(COUNT(*) AS BIGINT) AS total_shipments, CAST(SUM(s.on_time) AS BIGINT) AS on_time_count
  FROM silver_shipments s LEFT JOIN dim_product p ON s.product_id = p.product_id
  GROUP BY ALL)""",
    "gold_plant_margin": """
SELECT plant_id, product_id, customer_id, date, SUM(revenue) AS revenue, SUM(cost) AS cost,
       AVG(margin_pct) AS margin_pct
FROM silver_plant_pnl GROUP BY ALL""",
    "gold_inventory_lead_time": """
SELECT plant_id, supplier_id, date, CAST(SUM(asn_qty) AS BIGINT) AS asn_qty,
       CAST(SUM(received_qty) AS BIGINT) AS received_qty,
       AVG(lead_time_days) AS avg_lead_time_days, AVG(available) AS availability_pct
FROM silver_material_availability GROUP BY ALL""",
    "gold_capacity_utilization": """
SELECT plant_id, product_id, date, demand_qty, capacity_hrs, planned_hrs,
       CASE WHEN capacity_hrs > 0 THEN 100.0::DOUBLE * planned_hrs / capacity_hrs ELSE 0.0 END AS utilization_pct
FROM (
  SELECT plant_id, product_id, date, CAST(SUM(demand_qty) AS BIGINT) AS demand_qty,
         SUM(capacity_hrs) AS capacity_hrs, SUM(planned_hrs) AS planned_hrs
  FROM silver_planner_forecasts GROUP BY ALL)""",
}

GOLD_SOURCES = {
    "gold_plant_oee": "machine_events",
    "gold_on_time_delivery": "shipments",
    "gold_plant_margin": "plant_pnl",
    "gold_inventory_lead_time": "material_availability",
    "gold_capacity_utilization": "planner_forecasts",
}

# The latest business date in the raw feeds, plans left out: the default "as of" day.
AS_OF_SQL = ("SELECT MAX(date) AS d FROM (SELECT date FROM machine_events UNION ALL "
             "SELECT date FROM production_orders UNION ALL SELECT date FROM shipments UNION ALL "
             "SELECT date FROM material_availability UNION ALL SELECT date FROM plant_pnl)")


def with_layers(body: str, gold=(), silver=(), as_of: bool = False) -> str:
    """Prefix ``body`` with the silver and gold CTEs (and the as-of day) it reads.

    A body that starts with a comma goes on with CTEs of its own.
    """
    from plantops.operators.silver import SPECS, silver_sql

    feeds = list(dict.fromkeys([*silver, *[GOLD_SOURCES[g] for g in gold]]))
    ctes = [f"{SPECS[f].table} AS ({silver_sql(f)})" for f in feeds]
    ctes += [f"{g} AS ({GOLD_BODIES[g]})" for g in gold]
    if as_of:
        ctes.append(f"report_day AS ({AS_OF_SQL})")
    return "WITH " + ",\n".join(ctes) + "\n" + body


GOLD_PLANT_OEE_SQL = with_layers("SELECT * FROM gold_plant_oee", gold=["gold_plant_oee"])
GOLD_ON_TIME_DELIVERY_SQL = with_layers("SELECT * FROM gold_on_time_delivery", gold=["gold_on_time_delivery"])
GOLD_PLANT_MARGIN_SQL = with_layers("SELECT * FROM gold_plant_margin", gold=["gold_plant_margin"])
GOLD_INVENTORY_LEAD_TIME_SQL = with_layers("SELECT * FROM gold_inventory_lead_time",
                                           gold=["gold_inventory_lead_time"])
GOLD_CAPACITY_UTILIZATION_SQL = with_layers("SELECT * FROM gold_capacity_utilization",
                                            gold=["gold_capacity_utilization"])
