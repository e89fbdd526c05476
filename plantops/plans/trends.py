"""Longer views of the plants: forecast accuracy, drill-downs, reliability, restated months, key quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantops.operators.gold import GOLD_BODIES, gold_on_time_delivery, gold_plant_margin, gold_plant_oee, with_layers
from plantops.operators.silver import SPECS, current_versions_sql, silver_sql, typed
from plantops.plans.layers import Layers
from plantops.schemas import BRONZE, DIMENSIONS, FACT_FEEDS


def forecast_accuracy(L: Layers) -> DataFrame:
    """Planned demand against ordered quantities per plant and month: bias and weighted error."""
    month, none = F.trunc("date", "month").alias("month"), F.lit(0).cast("long")
    quantity = lambda column: F.coalesce(F.col(column), F.lit(0)).cast("long")
    planned = L.silver("planner_forecasts").select(
        month, "plant_id", "product_id", quantity("demand_qty").alias("forecast"), none.alias("ordered"))
    ordered = L.silver("production_orders").select(month, "plant_id", "product_id", none, quantity("order_qty"))
    products = planned.union(ordered).groupBy("month", "plant_id", "product_id").agg(
        F.sum("forecast").alias("forecast"), F.sum("ordered").alias("ordered"))
    plants = products.groupBy("month", "plant_id").agg(
        F.sum("forecast").alias("forecast_qty"), F.sum("ordered").alias("ordered_qty"),
        F.sum(F.abs(F.col("forecast") - F.col("ordered"))).alias("_missed"))
    share = lambda part: F.when(F.col("ordered_qty") > 0, F.lit(100.0) * part / F.col("ordered_qty"))
    return plants.select("month", "plant_id", "forecast_qty", "ordered_qty",
                         share(F.col("forecast_qty") - F.col("ordered_qty")).alias("bias_pct"),
                         share(F.col("_missed")).alias("wape_pct"))


# What the drill-down shows of each gold table: means of one column, sums of another.
_DRILLED = {
    "gold_plant_oee": ("oee_pct", "downtime_min"),
    "gold_on_time_delivery": ("on_time_pct", "total_shipments"),
    "gold_plant_margin": ("margin_pct", "revenue"),
}


def kpi_drilldown(L: Layers, period: str = "month") -> DataFrame:
    """OEE, delivery and margin per period for the company, its regions, countries and plants.

    ``period`` is ``week``, ``month`` or ``quarter``. Means are taken over all daily
    cells of a member; they are carried upwards as sums and counts per plant.
    """
    if period not in ("week", "month", "quarter"):
        raise ValueError(f"unknown period {period!r}")
    start = F.trunc("date", period).alias("period_start")
    tables = []
    for table, (rate, total) in _DRILLED.items():
        tables.append(L.gold(table).groupBy(start, "plant_id").agg(
            F.sum(rate).alias(f"_{rate}"), F.count(rate).alias(f"_n_{rate}"), F.sum(total).alias(total)))
    cells = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    cells = cells.join(L.dimension("plant").select("plant_id", "region", "country"), "plant_id")
    members = ["region", "country", "plant_id"]
    levels = [["period_start", *members[:depth]] for depth in range(4)]
    mean = lambda rate: F.try_divide(F.sum(f"_{rate}"), F.sum(f"_n_{rate}")).alias(rate)
    measures = [m for rate, total in _DRILLED.values() for m in (mean(rate), F.sum(total).alias(total))]
    # Each grouped-away column sets one bit, the last column the lowest.
    level = F.element_at(F.create_map(*[F.lit(x) for pair in ((7, "all"), (3, "region"), (1, "country"), (0, "plant"))
                                        for x in pair]), F.col("_away").cast("int"))
    return (cells.groupingSets(levels, "period_start", *members).agg(F.grouping_id().alias("_away"), *measures)
            .select(level.alias("level"), "period_start", *members,
                    *[c for pair in _DRILLED.values() for c in pair]))


MINUTE = 60_000_000


def _merged(stops: DataFrame, *keys: str) -> DataFrame:
    """Intervals ``_from, _to`` of each key with those that overlap or touch made one, their ``_stops`` added up."""
    earlier = Window.partitionBy(*keys).orderBy("_from", "_to")
    reached = F.max("_to").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("_from") > reached, F.lit(False)).cast("int")
    return (stops.withColumn("_apart", apart)
            .withColumn("_failure", F.sum("_apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_failure").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("_stops").alias("_stops"))
            .drop("_failure"))


def failures(events: DataFrame, *center: str) -> DataFrame:
    """``_from, _to, _stops`` in microseconds: the stops of each work center, those that overlap or touch as one.

    They are merged within each day first, so a work center with most of the events is
    spread over many tasks; what is left for the second merge grows with the time covered,
    not with the events.
    """
    start = F.unix_micros("event_ts")
    stops = (events.where("state = 'down' and event_ts is not null and duration_min > 0")
             .select(*center, start.alias("_from"), (start + F.col("duration_min").cast("long") * MINUTE).alias("_to"),
                     F.lit(1).cast("long").alias("_stops"), F.to_date("event_ts").alias("_day")))
    return _merged(_merged(stops, *center, "_day").drop("_day"), *center)


def work_center_reliability(L: Layers) -> DataFrame:
    """Failures, repair time and time between failures per work center; joined stops are one failure."""
    center = ["plant_id", "work_center_id"]
    length = F.col("_to") - F.col("_from")
    totals = failures(L.silver("machine_events"), *center).groupBy(*center).agg(
        F.count(F.lit(1)).alias("failures"), (F.sum(length) / MINUTE).alias("down_min"),
        (F.max(length) / MINUTE).alias("longest_min"),
        ((F.max("_to") - F.min("_from")) / MINUTE).alias("_span"))
    return totals.select(
        *center, "failures", "down_min", "longest_min", (F.col("down_min") / F.col("failures")).alias("mttr_min"),
        F.try_divide(F.col("_span") - F.col("down_min"), F.col("failures") - 1).alias("mtbf_min"))


def long_stoppages(events: DataFrame, limit_min: float = 120) -> DataFrame:
    """Failures of cleaned machine events that last longer than ``limit_min`` minutes."""
    minutes = (F.col("_to") - F.col("_from")) / MINUTE
    return failures(events, "plant_id", "work_center_id").where(minutes > limit_min).select(
        "plant_id", "work_center_id", F.timestamp_micros("_from").alias("started_at"),
        F.timestamp_micros("_to").alias("ended_at"), minutes.alias("stop_min"), F.col("_stops").alias("stops"))


def work_center_survival(L: Layers, hours: tuple[int, ...] = (8, 24, 72, 168, 336, 720)) -> DataFrame:
    """Share of work centers of each asset type that still run so many hours after a repair.

    A run goes from the end of a failure to the next one; the last one is unfinished and
    counts as far as the events reach (the Kaplan-Meier estimate). Runs are counted per
    length, and the runs still going at a length are summed over whole hours first,
    then within the hour, so no task sees all lengths of an asset type.
    """
    centers = L.dimension("work_center").select("work_center_id", "asset_type")
    events = L.silver("machine_events").join(centers.select("work_center_id"), "work_center_id", "left_semi")
    until = events.agg(F.unix_micros(F.max("event_ts")).alias("_until"))
    following = F.lead("_from").over(Window.partitionBy("work_center_id").orderBy("_from"))
    runs = (failures(events, "work_center_id").withColumn("_next", following).crossJoin(until)
            .select("work_center_id", F.col("_next").isNotNull().alias("_ended"),
                    (F.coalesce("_next", "_until") - F.col("_to")).alias("_length"))
            .where("_ended or _length > 0").join(centers, "work_center_id"))
    hour = 60 * MINUTE
    lengths = runs.groupBy("asset_type", (F.col("_length") / hour).cast("long").alias("_hour"), "_length").agg(
        F.count(F.lit(1)).alias("_runs"), F.count_if("_ended").alias("_finished"))
    longer = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(F.desc(keys[-1]))
    by_hour = lengths.groupBy("asset_type", "_hour").agg(F.sum("_runs").alias("_in_hour"))
    by_hour = by_hour.select("asset_type", "_hour", (F.sum("_in_hour").over(longer("asset_type", "_hour")) - F.col("_in_hour")).alias("_later"))
    reached = F.col("_later") + F.sum("_runs").over(longer("asset_type", "_hour", "_length"))
    steps = lengths.join(by_hour, ["asset_type", "_hour"]).withColumn("_kept", 1 - F.col("_finished") / reached)
    within = lambda h: F.col("_length") <= h * hour
    return steps.groupBy("asset_type").agg(F.array(*[F.struct(
        F.lit(h).cast("int").alias("hours"), F.sum("_runs").alias("runs"),
        F.coalesce(F.sum(F.when(F.col("_length") >= h * hour, F.col("_runs"))), F.lit(0)).cast("long").alias("at_risk"),
        F.coalesce(F.product(F.when(within(h), F.col("_kept"))), F.lit(1.0)).alias("running_share"))
        for h in hours]).alias("_shares")).select("asset_type", F.inline("_shares"))


def key_integrity(L: Layers) -> DataFrame:
    """Per silver table and id column: values that match the master, could be repaired, or can't.

    Values are counted before they meet the masters, so the join sees distinct values only.
    """
    masters = {f"{name.removeprefix('dim_')}_id": name for name in DIMENSIONS}
    counts = []
    for feed in FACT_FEEDS:
        columns = [c for c in BRONZE[feed].fieldNames() if c in masters]
        values = L.silver(feed).select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
        # A column of an empty table still gets its row.
        empty = L.spark.range(1).select(F.explode(F.array(*map(F.lit, columns))), F.lit(None).cast("string"), F.lit(0).cast("long"))
        found = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).union(empty)
        counts.append(found.select(F.lit(SPECS[feed].table).alias("table_name"), "*"))
    plain = lambda column: F.lower(F.trim(column))
    ids = reduce(DataFrame.union, [L.dimension(name).select(F.lit(column).alias("column_name"), F.col(column).alias("id"))
                                   for column, name in masters.items()])
    exact = ids.distinct().withColumnRenamed("id", "value").withColumn("_exact", F.lit(True))
    close = ids.select("column_name", plain("id").alias("_plain")).distinct().withColumn("_close", F.lit(True))
    judged = (reduce(DataFrame.union, counts).withColumn("_plain", plain("value"))
              .join(exact, ["column_name", "value"], "left").join(close, ["column_name", "_plain"], "left"))
    kind = (F.when(F.col("value").isNull(), "missing").when(F.col("_exact"), "matched")
            .when(F.col("_close"), "repairable").otherwise("unknown"))
    rows = lambda name: F.sum(F.when(kind == name, F.col("n")).otherwise(0)).alias(name)
    return judged.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), *map(rows, ("matched", "repairable", "unknown", "missing")))


def restated_kpis(L: Layers, close_days: int = 1) -> DataFrame:
    """How far late and corrected loads moved each plant's month since its first report.

    A month is first reported ``close_days`` after its end, from the loads there are by
    then. Between two such closes only an id's last version matters, so the feed is cut
    down to that; a version then belongs to the first report of its own month if it was
    loaded before that close and the next version wasn't.
    """
    def reports(feed: str) -> tuple[DataFrame, DataFrame]:
        spec = SPECS[feed]
        closes = F.trunc((F.col("_ingested_at") - F.make_dt_interval(F.lit(close_days))).cast("date"), "month")
        rows = L.feed(feed).withColumn("_close", closes)
        last = (rows.groupBy(spec.key, "_close")
                .agg(F.max(F.struct("_ingested_at", *[c for c in rows.columns if c != "_ingested_at"])).alias("_row"))
                .select("_row.*"))
        following = F.lead("_close").over(Window.partitionBy(spec.key).orderBy("_close"))
        last = last.withColumn("_next", following)
        month = F.trunc("date", "month")
        first = last.where((F.col("_close") <= month) & (F.col("_next").isNull() | (F.col("_next") > month)))
        return tuple(typed(report.drop("_close", "_next"), spec).where("date is not null")
                     for report in (first, last.where("_next is null")))

    products = L.dimension("product")
    kpis = {
        "oee": ("machine_events", gold_plant_oee, "oee_pct"),
        "on_time_delivery": ("shipments", lambda rows: gold_on_time_delivery(rows, products), "on_time_pct"),
        "margin": ("plant_pnl", gold_plant_margin, "margin_pct"),
    }
    parts = []
    for kpi, (feed, cells, rate) in kpis.items():
        for report, rows in zip(("first", "current"), reports(feed)):
            parts.append(cells(rows).select(
                F.trunc("date", "month").alias("month"), "plant_id", F.lit(kpi).alias("kpi"),
                F.lit(report).alias("_report"), F.col(rate).alias("_pct")))
    mean = lambda report: F.avg(F.when(F.col("_report") == report, F.col("_pct"))).alias(f"{report}_pct")
    return (reduce(DataFrame.union, parts).groupBy("month", "plant_id", "kpi").agg(mean("first"), mean("current"))
            .withColumn("change_pct", F.round(F.col("current_pct") - F.col("first_pct"), 6)))


FORECAST_ACCURACY_SQL = with_layers("""
, planned AS (SELECT date_trunc('month', date) AS month, plant_id, product_id, SUM(COALESCE(demand_qty, 0)) AS forecast
              FROM silver_planner_forecasts GROUP BY ALL),
ordered AS (SELECT date_trunc('month', date) AS month, plant_id, product_id, SUM(COALESCE(order_qty, 0)) AS ordered
            FROM silver_production_orders GROUP BY ALL),
products AS (
  SELECT COALESCE(p.month, o.month) AS month, COALESCE(p.plant_id, o.plant_id) AS plant_id,
         COALESCE(forecast, 0) AS forecast, COALESCE(ordered, 0) AS ordered
  FROM planned p FULL JOIN ordered o ON p.month = o.month AND p.plant_id IS NOT DISTINCT FROM o.plant_id
                                    AND p.product_id IS NOT DISTINCT FROM o.product_id)
SELECT CAST(month AS DATE) AS month, plant_id, CAST(SUM(forecast) AS BIGINT) AS forecast_qty,
       CAST(SUM(ordered) AS BIGINT) AS ordered_qty,
       CASE WHEN SUM(ordered) > 0 THEN 100.0::DOUBLE * (SUM(forecast) - SUM(ordered)) / SUM(ordered) END AS bias_pct,
       CASE WHEN SUM(ordered) > 0 THEN 100.0::DOUBLE * SUM(ABS(forecast - ordered)) / SUM(ordered) END AS wape_pct
FROM products GROUP BY month, plant_id""", silver=["planner_forecasts", "production_orders"])

KPI_DRILLDOWN_SQL = with_layers("""
, cells AS (
  SELECT plant_id, date, oee_pct, downtime_min, NULL AS on_time_pct, NULL AS total_shipments, NULL AS margin_pct,
         NULL AS revenue FROM gold_plant_oee
  UNION ALL SELECT plant_id, date, NULL, NULL, on_time_pct, total_shipments, NULL, NULL FROM gold_on_time_delivery
  UNION ALL SELECT plant_id, date, NULL, NULL, NULL, NULL, margin_pct, revenue FROM gold_plant_margin),
named AS (SELECT cells.*, region, country, CAST(date_trunc('month', date) AS DATE) AS period_start
          FROM cells JOIN dim_plant USING (plant_id)),
levels AS (
  SELECT 'all' AS level, period_start, NULL AS region, NULL AS country, NULL AS plant_id, COLUMNS('_pct|_min|total_|rev')
  FROM named
  UNION ALL SELECT 'region', period_start, region, NULL, NULL, COLUMNS('_pct|_min|total_|rev') FROM named
  UNION ALL SELECT 'country', period_start, region, country, NULL, COLUMNS('_pct|_min|total_|rev') FROM named
  UNION ALL SELECT 'plant', period_start, region, country, plant_id, COLUMNS('_pct|_min|total_|rev') FROM named)
SELECT level, period_start, region, country, plant_id, AVG(oee_pct) AS oee_pct,
       CAST(SUM(downtime_min) AS BIGINT) AS downtime_min, AVG(on_time_pct) AS on_time_pct,
       CAST(SUM(total_shipments) AS BIGINT) AS total_shipments, AVG(margin_pct) AS margin_pct, SUM(revenue) AS revenue
FROM levels GROUP BY level, period_start, region, country, plant_id""",
                                gold=["gold_plant_oee", "gold_on_time_delivery", "gold_plant_margin"])

WORK_CENTER_RELIABILITY_SQL = with_layers("""
, stops AS (SELECT plant_id, work_center_id, epoch_us(event_ts) / 6e7 AS s, epoch_us(event_ts) / 6e7 + duration_min AS e
            FROM silver_machine_events WHERE state = 'down' AND event_ts IS NOT NULL AND duration_min > 0),
begun AS (SELECT *, COALESCE(s > MAX(e) OVER (PARTITION BY plant_id, work_center_id ORDER BY s, e
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS begins FROM stops),
numbered AS (SELECT *, SUM(begins::INT) OVER (PARTITION BY plant_id, work_center_id ORDER BY s, e
                                    ROWS UNBOUNDED PRECEDING) AS failure FROM begun),
failures AS (SELECT plant_id, work_center_id, failure, MIN(s) AS s, MAX(e) AS e FROM numbered GROUP BY ALL),
gaps AS (SELECT *, LEAD(s) OVER (PARTITION BY plant_id, work_center_id ORDER BY s) - e AS gap FROM failures)
SELECT plant_id, work_center_id, COUNT(*) AS failures, SUM(e - s) AS down_min, MAX(e - s) AS longest_min,
       AVG(e - s) AS mttr_min, AVG(gap) AS mtbf_min
FROM gaps GROUP BY plant_id, work_center_id""", silver=["machine_events"])


WORK_CENTER_SURVIVAL_SQL = with_layers("""
, events AS (SELECT e.* FROM silver_machine_events e WHERE work_center_id IN (SELECT work_center_id FROM dim_work_center)),
stops AS (SELECT work_center_id, epoch_us(event_ts) AS s, epoch_us(event_ts) + duration_min::BIGINT * 60000000 AS e
          FROM events WHERE state = 'down' AND event_ts IS NOT NULL AND duration_min > 0),
begun AS (SELECT *, COALESCE(s > MAX(e) OVER (PARTITION BY work_center_id ORDER BY s, e
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS begins FROM stops),
numbered AS (SELECT *, SUM(begins::INT) OVER (PARTITION BY work_center_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS failure
             FROM begun),
merged AS (SELECT work_center_id, MIN(s) AS s, MAX(e) AS e FROM numbered GROUP BY work_center_id, failure),
runs AS (SELECT asset_type, n IS NOT NULL AS ended, COALESCE(n, (SELECT MAX(epoch_us(event_ts)) FROM events)) - e AS t
         FROM (SELECT *, LEAD(s) OVER (PARTITION BY work_center_id ORDER BY s) AS n FROM merged) JOIN dim_work_center USING (work_center_id)),
counted AS (SELECT * FROM runs WHERE ended OR t > 0),
steps AS (SELECT asset_type, t, 1 - COUNT(*) FILTER (ended) / (SELECT COUNT(*) FROM counted c WHERE c.asset_type = k.asset_type AND c.t >= k.t)::DOUBLE AS kept
          FROM counted k GROUP BY asset_type, t),
asked AS (SELECT UNNEST([8, 24, 72, 168, 336, 720]) AS hours)
SELECT c.asset_type, CAST(c.hours AS INTEGER) AS hours, runs, at_risk, COALESCE(share, 1.0) AS running_share
FROM (SELECT asset_type, hours, COUNT(*) AS runs, COUNT(*) FILTER (t >= hours * 3600000000) AS at_risk
      FROM counted, asked GROUP BY asset_type, hours) c
LEFT JOIN (SELECT asset_type, hours, PRODUCT(kept) AS share FROM steps, asked WHERE t <= hours * 3600000000
           GROUP BY asset_type, hours) s ON c.asset_type = s.asset_type AND c.hours = s.hours""", silver=["machine_events"])


def _key_counts_sql(feed: str, column: str) -> str:
    master = f"dim_{column.removesuffix('_id')}"
    matched = f"{column} IN (SELECT {column} FROM {master})"
    close = f"lower(trim({column})) IN (SELECT lower(trim({column})) FROM {master})"
    return f"""SELECT '{SPECS[feed].table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER ({matched}) AS matched, COUNT(*) FILTER ({close} AND NOT {matched}) AS repairable,
       COUNT(*) FILTER ({column} IS NOT NULL AND NOT {close}) AS unknown, COUNT(*) FILTER ({column} IS NULL) AS missing
FROM {SPECS[feed].table}"""


KEY_INTEGRITY_SQL = with_layers(" UNION ALL ".join(
    _key_counts_sql(feed, column) for feed in FACT_FEEDS for column in BRONZE[feed].fieldNames()
    if f"dim_{column.removesuffix('_id')}" in DIMENSIONS), silver=FACT_FEEDS)


def _restated_sql(feed: str, gold: str, rate: str, kpi: str) -> str:
    """The first report rebuilds every month on its own from the loads before its close."""
    closes = (f"(SELECT {feed}.*, m FROM {feed}, (SELECT DISTINCT date_trunc('month', date) AS m FROM {feed}"
              " WHERE date IS NOT NULL) WHERE _ingested_at < m + INTERVAL 1 MONTH + INTERVAL 1 DAY)")
    first = current_versions_sql(feed, closes, "m").replace("SELECT ", "SELECT m, ", 1)
    first = f"SELECT * EXCLUDE (m) FROM ({first}) WHERE date_trunc('month', date) = m"
    months = "SELECT date_trunc('month', date) AS month, plant_id, '{}' AS kpi, '{}' AS report, {} AS pct FROM {}"
    return " UNION ALL ".join(
        f"(WITH {SPECS[feed].table} AS ({rows}), cells AS ({GOLD_BODIES[gold]}) {months.format(kpi, report, rate, 'cells')})"
        for report, rows in (("first", first), ("current", silver_sql(feed))))


RESTATED_KPIS_SQL = f"""
WITH months AS ({_restated_sql("machine_events", "gold_plant_oee", "oee_pct", "oee")}
  UNION ALL {_restated_sql("shipments", "gold_on_time_delivery", "on_time_pct", "on_time_delivery")}
  UNION ALL {_restated_sql("plant_pnl", "gold_plant_margin", "margin_pct", "margin")})
SELECT CAST(month AS DATE) AS month, plant_id, kpi, AVG(pct) FILTER (report = 'first') AS first_pct,
       AVG(pct) FILTER (report = 'current') AS current_pct,
       ROUND(AVG(pct) FILTER (report = 'current') - AVG(pct) FILTER (report = 'first'), 6) AS change_pct
FROM months GROUP BY month, plant_id, kpi"""
