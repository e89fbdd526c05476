"""Declared schemas of the raw feeds, masters and derived tables.

Raw feeds are read with these schemas rather than inferred ones, so a load
with a drifting type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

S, D, TS, L, I, F = StringType(), DateType(), TimestampType(), LongType(), IntegerType(), DoubleType()

LINEAGE = [("_ingested_at", TS), ("_source_batch_id", S)]


def struct(fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Masters: every column is text.
DIMENSIONS = {
    "dim_plant": struct([("plant_id", S), ("plant_name", S), ("region", S), ("country", S)]),
    "dim_work_center": struct([("work_center_id", S), ("plant_id", S), ("line_name", S), ("asset_type", S)]),
    "dim_product": struct([("product_id", S), ("product_name", S), ("product_family", S), ("program_type", S)]),
    "dim_customer": struct([("customer_id", S), ("customer_name", S), ("program_name", S)]),
    "dim_supplier": struct([("supplier_id", S), ("supplier_name", S), ("region", S)]),
    "dim_carrier": struct([("carrier_id", S), ("carrier_name", S)]),
}

# Raw (bronze) fact feeds, as the daily loads deliver them.
BRONZE = {
    "machine_events": struct([
        ("event_id", S), ("plant_id", S), ("work_center_id", S), ("product_id", S),
        ("date", D), ("event_ts", TS), ("state", S), ("duration_min", L), ("throughput_qty", L),
    ] + LINEAGE),
    "production_orders": struct([
        ("order_id", S), ("plant_id", S), ("product_id", S), ("customer_id", S),
        ("date", D), ("order_qty", L), ("planned_qty", L), ("status", S),
    ] + LINEAGE),
    "shipments": struct([
        ("shipment_id", S), ("plant_id", S), ("customer_id", S), ("carrier_id", S),
        ("supplier_id", S), ("product_id", S), ("date", D), ("promised_date", D),
        ("delivered_date", D), ("qty", L), ("transit_days", L), ("on_time", L),
    ] + LINEAGE),
    "material_availability": struct([
        ("record_id", S), ("plant_id", S), ("supplier_id", S), ("product_id", S),
        ("date", D), ("asn_qty", L), ("received_qty", L), ("lead_time_days", L), ("available", L),
    ] + LINEAGE),
    "planner_forecasts": struct([
        ("forecast_id", S), ("plant_id", S), ("product_id", S), ("customer_id", S),
        ("date", D), ("demand_qty", L), ("capacity_hrs", F), ("planned_hrs", F),
    ] + LINEAGE),
    "plant_pnl": struct([
        ("record_id", S), ("plant_id", S), ("product_id", S), ("customer_id", S),
        ("date", D), ("revenue", F), ("cost", F), ("margin_pct", F),
    ] + LINEAGE),
}

FACT_FEEDS = tuple(BRONZE)

CALENDAR = struct([("date", D), ("year", L), ("quarter", L), ("month", L),
                   ("week", L), ("day_of_week", L), ("is_weekend", L)])

PREDICTIONS = struct([
    ("shipment_id", S), ("plant_id", S), ("customer_id", S), ("date", D),
    ("prediction", I), ("probability", F), ("model_version", S), ("scored_at", TS),
])

ALERTS = struct([("kpi", S), ("threshold", F), ("breach_count", L), ("action_link", S)])

MANIFEST = struct([("table_name", S), ("row_count", L)])
