"""The daily job: masters, silver, gold, model, scores, alerts and profiles, in order.

Each step replaces its tables whole and then appends a record to
``refresh_progress`` under the run's key (source, its files, as-of day and model
version). A run that stops midway and starts again skips the steps already
recorded, reading their stored tables instead, and redoes the rest: because
every step replaces whole tables from stored inputs, the final tables equal
those of an uninterrupted run and no row is duplicated. Repeating a finished
run changes nothing. New or changed input files start a new run, and a table that
another job has replaced since is written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.operators.profile import profile_tables
from plantops.operators.silver import SPECS
from plantops.plans import alerts, catalog, cleaning, dashboard, reports
from plantops.plans.layers import GOLD_TABLES, Layers
from plantops.plans.risk import PREDICTIONS_TABLE, RiskRun, utc_now
from plantops.schemas import DIMENSIONS, FACT_FEEDS
from plantops.sources.bronze import files_digest
from plantops.sources.lake import Lake

PROGRESS_TABLE = "refresh_progress"
PROFILE_TABLE = "monitoring_profiles"
ALERTS_TABLE = "alerts_kpi_breaches"


class Progress:
    """Completed steps of one run, kept in an append-only table."""

    def __init__(self, lake: Lake, run_key: str):
        self.lake = lake
        self.run_key = run_key
        self.done: dict[str, dict[str, tuple[int, str]]] = {}
        if lake.exists(PROGRESS_TABLE):
            rows = (lake.table(PROGRESS_TABLE).filter(F.col("run_key") == F.lit(run_key))
                    .orderBy("finished_at").collect())
            for r in rows:
                self.done.setdefault(r["step"], {})[r["table_name"]] = (r["row_count"], r["version"])

    def holds(self, step: str) -> bool:
        """Whether ``step`` is done and its tables are still those it wrote."""
        return step in self.done and all(
            version == self.lake.version(name) for name, (_, version) in self.done[step].items() if name)

    def record(self, step: str, tables: dict[str, int]) -> None:
        """Note a finished step; one without tables leaves a record with no table name."""
        written = {name: (int(count), self.lake.version(name)) for name, count in tables.items()} or {None: (0, None)}
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(self.run_key, step, name, count, version, now) for name, (count, version) in written.items()]
        df = self.lake.spark.createDataFrame(
            rows, "run_key string, step string, table_name string, row_count bigint, version string, "
                  "finished_at timestamp")
        self.lake.append(df, PROGRESS_TABLE)
        self.done[step] = written


def daily_refresh(L: Layers, lake: Lake, as_of=None, model_version: str = "1",
                  links: dict | None = None) -> DataFrame:
    """Run (or resume) the daily job; one row per written table with its row count."""
    spark = L.spark
    day = L.as_of(as_of)
    progress = Progress(lake, f"{L.source_dir}|{files_digest(spark, L.source_dir, (*FACT_FEEDS, *DIMENSIONS))}|{day.isoformat()}|{model_version}")
    run = RiskRun(L, lake, model_version)

    def step(name: str, tables: list[str], action) -> None:
        if progress.holds(name):
            for table in tables:
                L.use(table, lake.table(table))
            return
        written = action()
        progress.record(name, {t: written[t].count() for t in tables})

    step("load_dimensions", [f"silver_{d}" for d in DIMENSIONS],
         lambda: {f"silver_{d}": lake.replace(L.dimension(d), f"silver_{d}") for d in DIMENSIONS})
    for d in DIMENSIONS:
        if lake.exists(f"silver_{d}"):
            L.use(f"silver_{d}", lake.table(f"silver_{d}"))
    step("calendar_dim", ["silver_dim_date"],
         lambda: {"silver_dim_date": cleaning.calendar_dim(L, lake)})
    for feed in FACT_FEEDS:
        table = SPECS[feed].table
        step(table, [table], lambda feed=feed, table=table: {table: cleaning.write_silver(L, feed, lake)})
    for name in GOLD_TABLES:
        step(name, [name], lambda name=name: {name: cleaning.write_gold(L, name, lake)})

    def train() -> dict:
        run.save()
        run.record(run.evaluation(run.model))
        return {}
    step("train_risk_model", [], train)

    def score() -> dict:
        scored_at = dt.datetime.combine(day, dt.time(6, 0), dt.timezone.utc)
        return {PREDICTIONS_TABLE: run.score_and_write(scored_at)}
    step("score_shipments", [PREDICTIONS_TABLE], score)

    step("kpi_breach_summary", [ALERTS_TABLE],
         lambda: {ALERTS_TABLE: lake.replace(alerts.kpi_breach_summary(L, day, links), ALERTS_TABLE)})

    def profile() -> dict:
        tables = {name: L.gold(name) for name in GOLD_TABLES}
        tables[PREDICTIONS_TABLE] = lake.table(PREDICTIONS_TABLE)
        snapshot = profile_tables(tables).withColumn("profiled_at", F.lit(utc_now()))
        return {PROFILE_TABLE: lake.replace(snapshot, PROFILE_TABLE)}
    step("profile_tables", [PROFILE_TABLE], profile)

    catalog.apply_table_comments(lake)
    catalog.publish_metric_views(lake)
    manifest = [(name, count) for tables in progress.done.values() for name, (count, _) in tables.items() if name]
    return spark.createDataFrame(manifest, "table_name string, row_count bigint")


# The dashboard's datasets and the pages' reports, over stored KPI tables and predictions.
REPORTS = {
    "kpi_snapshot": dashboard.kpi_snapshot,
    "oee_by_plant": lambda L, _, day: dashboard.oee_by_plant(L, day),
    "on_time_by_plant": lambda L, _, day: dashboard.on_time_by_plant(L, day),
    "margin_by_plant": lambda L, _, day: dashboard.margin_by_plant(L, day),
    "plant_list": lambda L, _, day: dashboard.plant_list(L),
    "product_family_list": lambda L, _, day: dashboard.product_family_list(L),
    "oee_trend": lambda L, _, day: dashboard.oee_trend(L, day),
    "on_time_trend": lambda L, _, day: dashboard.on_time_trend(L, day),
    "filtered_oee": lambda L, _, day: dashboard.filtered_oee(L, day),
    "filtered_on_time": lambda L, _, day: dashboard.filtered_on_time(L, day),
    "filtered_margin": lambda L, _, day: dashboard.filtered_margin(L, day),
    "executive_summary": lambda L, _, day: reports.executive_summary(L, day),
    "top_plants_oee": lambda L, _, day: reports.top_plants_oee(L, day),
    "lead_time_alert": lambda L, _, day: reports.lead_time_alert(L, day),
    "riskiest_shipments": lambda L, predictions, day: reports.riskiest_shipments(predictions),
}


def refresh_reports(L: Layers, lake: Lake, as_of=None, model_version: str = "1") -> DataFrame:
    """Replace the table ``report_NAME`` of every report; one row per report with its row count.

    The daily job goes first: it writes what is missing or older than its input and
    skips the rest. All reports then read the same versions of the stored tables.
    """
    day = L.as_of(as_of)
    daily_refresh(L, lake, day, model_version)
    stored = Layers(L.spark, L.source_dir)
    for name in (*GOLD_TABLES, *(f"silver_{d}" for d in DIMENSIONS)):
        stored.use(name, lake.table(name))
    predictions = lake.table(PREDICTIONS_TABLE)
    counts = [(name, lake.replace(report(stored, predictions, day), f"report_{name}").count())
              for name, report in REPORTS.items()]
    return L.spark.createDataFrame(counts, "report_name string, row_count bigint")
