"""Silver cleaning of the six raw fact feeds.

Every feed goes through the same three steps:

1. keep the current version per id (``latest_per_key``);
2. type the measures: quantities and flags become 32-bit integers, with
   values outside the 32-bit range becoming null instead of failing the job;
   other columns pass through untouched (no trimming, no case change);
3. evaluate the feed's quality rules on those rows, then drop the rows that
   fail a ``drop`` rule (only ``valid_date``: a row without a business date
   cannot be placed in any daily KPI). Warn rules never remove rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.operators.dedupe import latest_per_key
from plantops.operators.quality import DROP, WARN, Rule, expect_or_drop

VALID_DATE = Rule("valid_date", "date IS NOT NULL", DROP)
VALID_PLANT = Rule("valid_plant_id", "plant_id IS NOT NULL", WARN)


@dataclass(frozen=True)
class SilverSpec:
    feed: str          # raw feed name
    table: str         # silver table name
    key: str           # id kept once
    int_columns: tuple = ()
    double_columns: tuple = ()
    rules: tuple = field(default_factory=tuple)


SPECS = {
    "machine_events": SilverSpec(
        "machine_events", "silver_machine_events", "event_id",
        int_columns=("duration_min", "throughput_qty"),
        rules=(VALID_PLANT, Rule("valid_event_ts", "event_ts IS NOT NULL"), VALID_DATE)),
    "production_orders": SilverSpec(
        "production_orders", "silver_production_orders", "order_id",
        int_columns=("order_qty", "planned_qty"),
        rules=(VALID_PLANT, Rule("valid_order_id", "order_id IS NOT NULL"), VALID_DATE,
               Rule("order_qty_non_neg", "order_qty >= 0"))),
    "shipments": SilverSpec(
        "shipments", "silver_shipments", "shipment_id",
        int_columns=("qty", "transit_days", "on_time"),
        rules=(VALID_PLANT, Rule("valid_shipment_id", "shipment_id IS NOT NULL"), VALID_DATE,
               Rule("qty_non_neg", "qty >= 0"))),
    "material_availability": SilverSpec(
        "material_availability", "silver_material_availability", "record_id",
        int_columns=("asn_qty", "received_qty", "lead_time_days", "available"),
        rules=(VALID_PLANT, VALID_DATE, Rule("lead_time_non_neg", "lead_time_days >= 0"))),
    "planner_forecasts": SilverSpec(
        "planner_forecasts", "silver_planner_forecasts", "forecast_id",
        int_columns=("demand_qty",), double_columns=("capacity_hrs", "planned_hrs"),
        rules=(VALID_PLANT, VALID_DATE, Rule("demand_non_neg", "demand_qty >= 0"))),
    "plant_pnl": SilverSpec(
        "plant_pnl", "silver_plant_pnl", "record_id",
        double_columns=("revenue", "cost", "margin_pct"),
        rules=(VALID_PLANT, VALID_DATE,
               Rule("margin_reasonable", "margin_pct BETWEEN -100 AND 100"))),
}

SILVER_TABLES = {spec.table: spec for spec in SPECS.values()}


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns in place; out-of-range or unparsable values become null."""
    return df.withColumns({name: F.col(name).try_cast(dtype) for name, dtype in types.items()})


def typed(rows: DataFrame, spec: SilverSpec) -> DataFrame:
    """``rows`` of a feed with its measures in their silver types."""
    types = {c: "int" for c in spec.int_columns}
    types.update({c: "double" for c in spec.double_columns})
    return cast_columns(rows, types)


def typed_current(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """Current version per id with typed measures: the rows the rules are evaluated on."""
    return typed(latest_per_key(bronze, spec.key), spec)


def clean_feed(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """The silver table of one feed."""
    return expect_or_drop(typed_current(bronze, spec), list(spec.rules))


def current_versions_sql(feed: str, source: str = "", also_per: str = "") -> str:
    """DuckDB SQL of the typed current versions of a raw feed (before the drop rule).

    ``source`` replaces the feed's table; ``also_per`` is a column of it for whose
    values the current versions are taken one by one.

    Written independently of the Spark plan: a window ranks each id's rows
    by load time, then by the other columns in table order with nulls
    lowest, and the first row wins.
    """
    from plantops.schemas import BRONZE

    spec = SPECS[feed]
    columns = BRONZE[feed].fieldNames()
    order = ["_ingested_at DESC"] + [f"{c} DESC NULLS LAST" for c in columns if c != "_ingested_at"]
    typed = []
    for c in columns:
        if c in spec.int_columns:
            typed.append(f"TRY_CAST({c} AS INTEGER) AS {c}")
        elif c in spec.double_columns:
            typed.append(f"CAST({c} AS DOUBLE) AS {c}")
        else:
            typed.append(c)
    return (f"SELECT {', '.join(typed)} FROM (SELECT *, ROW_NUMBER() OVER "
            f"(PARTITION BY {also_per and also_per + ', '}{spec.key} ORDER BY {', '.join(order)}) AS rn "
            f"FROM {source or feed}) WHERE rn = 1")


def silver_sql(feed: str) -> str:
    """DuckDB SQL of one silver table over the raw feed."""
    return f"SELECT * FROM ({current_versions_sql(feed)}) WHERE date IS NOT NULL"


SILVER_MACHINE_EVENTS_SQL = silver_sql("machine_events")
SILVER_PRODUCTION_ORDERS_SQL = silver_sql("production_orders")
SILVER_SHIPMENTS_SQL = silver_sql("shipments")
SILVER_MATERIAL_AVAILABILITY_SQL = silver_sql("material_availability")
SILVER_PLANNER_FORECASTS_SQL = silver_sql("planner_forecasts")
SILVER_PLANT_PNL_SQL = silver_sql("plant_pnl")
