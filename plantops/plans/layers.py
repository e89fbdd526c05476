"""Lazily defined silver and gold frames over one set of raw inputs.

``Layers`` wires the cleaning and aggregation operators together. Nothing is
computed when a frame is first asked for: each property returns a lazy
DataFrame, and a report that needs two gold tables simply combines their
plans, so Catalyst prunes columns and pushes date filters through the gold
aggregates for the whole query at once. ``Layers.use`` swaps in stored
tables (for example after the daily job has written them) so reports read
them instead of recomputing. Layers with a ``lake`` do so by themselves: a gold
table that was stored from the present input files is read, any other is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantops.functions.dates import as_date
from plantops.operators import gold
from plantops.operators.silver import SPECS, clean_feed, typed_current
from plantops.session import apply_runtime_conf
from plantops.sources.bronze import BronzeSource, files_digest
from plantops.sources.lake import Lake

GOLD_BUILDERS = {
    "gold_plant_oee": lambda L: gold.gold_plant_oee(L.silver("machine_events")),
    "gold_on_time_delivery": lambda L: gold.gold_on_time_delivery(L.silver("shipments"), L.dimension("product")),
    "gold_plant_margin": lambda L: gold.gold_plant_margin(L.silver("plant_pnl")),
    "gold_inventory_lead_time": lambda L: gold.gold_inventory_lead_time(L.silver("material_availability")),
    "gold_capacity_utilization": lambda L: gold.gold_capacity_utilization(L.silver("planner_forecasts")),
}

GOLD_TABLES = tuple(GOLD_BUILDERS)

# The feeds and masters each gold table is made from.
GOLD_INPUTS = {
    "gold_plant_oee": ("machine_events",),
    "gold_on_time_delivery": ("shipments", "dim_product"),
    "gold_plant_margin": ("plant_pnl",),
    "gold_inventory_lead_time": ("material_availability",),
    "gold_capacity_utilization": ("planner_forecasts",),
}


class Layers:
    def __init__(self, spark: SparkSession, source_dir: str, loaded_before=None, lake: Lake | None = None):
        apply_runtime_conf(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.loaded_before = loaded_before
        self.lake = lake
        self.bronze = BronzeSource(spark, source_dir)
        self._frames: dict[str, DataFrame] = {}
        self._as_of: dt.date | None = None

    # -- stored replacements ------------------------------------------
    def use(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` (a silver, gold or dimension table name) from ``df``."""
        self._frames[name] = df

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    # -- inputs ---------------------------------------------------------
    def feed(self, name: str) -> DataFrame:
        """A raw feed; with ``loaded_before``, only the loads before that time (an earlier snapshot)."""
        df = self.bronze.feed(name)
        if self.loaded_before is not None:
            df = df.filter(F.col("_ingested_at") < F.lit(self.loaded_before).cast("timestamp"))
        return df

    def dimension(self, kind: str) -> DataFrame:
        name = kind if kind.startswith("dim_") else f"dim_{kind}"
        return self._memo(f"silver_{name}", lambda: self.bronze.dimension(name))

    # -- silver ---------------------------------------------------------
    def current(self, feed: str) -> DataFrame:
        """Deduplicated, typed rows before the drop rule (what the rules count)."""
        return self._memo(f"current_{feed}", lambda: typed_current(self.feed(feed), SPECS[feed]))

    def silver(self, feed: str) -> DataFrame:
        spec = SPECS[feed]
        return self._memo(spec.table, lambda: clean_feed(self.feed(feed), spec))

    # -- gold -----------------------------------------------------------
    def gold(self, name: str) -> DataFrame:
        return self._memo(name, lambda: self._stored(name) or GOLD_BUILDERS[name](self))

    def gold_digest(self, name: str) -> str:
        """A digest of the input files of a gold table."""
        return files_digest(self.spark, self.source_dir, GOLD_INPUTS[name])

    def _stored(self, name: str) -> DataFrame | None:
        if self.lake is None or self.loaded_before is not None or not self.lake.exists(name):
            return None
        return self.lake.current(name, self.gold_digest(name))

    # -- parameters -----------------------------------------------------
    def as_of(self, value=None) -> dt.date:
        """``value`` as a date, or by default the latest business date in the feeds (plans left out)."""
        if value is not None:
            return as_date(value)
        if self._as_of is None:
            self._as_of = self.bronze.latest_fact_date()
            if self._as_of is None:
                self._as_of = dt.date.today()
        return self._as_of
