"""Landing, cleaning and publishing the base tables.

* ``write_silver`` / ``write_gold`` replace one table and record its rule
  counts, counted by an ``Observation`` during the write itself (no extra
  scan), in the append-only ``expectation_log`` table.
* ``expectation_report`` is the same counts as a lazy report.
* ``load_dimensions`` and ``calendar_dim`` publish the masters and the date
  dimension; ``stamp_ingest`` lands a raw load in bronze.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from plantops.functions.dates import as_date
from plantops.operators.gold import OEE_IN_RANGE, with_layers
from plantops.operators.quality import expect_or_drop, observation_rows, observe_rules, rule_counts
from plantops.operators.silver import SPECS
from plantops.plans.layers import Layers
from plantops.schemas import CALENDAR, DIMENSIONS, FACT_FEEDS
from plantops.sources.lake import Lake

log = logging.getLogger(__name__)

EXPECTATION_LOG = StructType([
    StructField("table_name", StringType()), StructField("rule", StringType()),
    StructField("action", StringType()), StructField("passed", LongType()),
    StructField("failed", LongType()), StructField("recorded_at", TimestampType()),
])


def _record(lake: Lake, rows: list[tuple]) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    df = lake.spark.createDataFrame([r + (now,) for r in rows], EXPECTATION_LOG)
    lake.append(df, "expectation_log")


def write_silver(L: Layers, feed: str, lake: Lake) -> DataFrame:
    """Replace the silver table of ``feed`` and record its rule counts."""
    spec = SPECS[feed]
    rules = list(spec.rules)
    observed, observation = observe_rules(L.current(feed), rules, spec.table)
    stored = lake.replace(expect_or_drop(observed, rules), spec.table)
    _record(lake, observation_rows(observation, rules, spec.table))
    L.use(spec.table, stored)
    return stored


def write_gold(L: Layers, name: str, lake: Lake) -> DataFrame:
    """Replace one gold table (OEE also records ``oee_in_range``) and return it.

    Rows are stored in order of their date, so reports on a window of days skip the
    files and row groups of all others.
    """
    made_from = L.gold_digest(name) if L.loaded_before is None else None
    df = L.gold(name).repartitionByRange("date").sortWithinPartitions("date")
    if name == "gold_plant_oee":
        df, observation = observe_rules(df, [OEE_IN_RANGE], name)
        stored = lake.replace(df, name, made_from)
        _record(lake, observation_rows(observation, [OEE_IN_RANGE], name))
    else:
        stored = lake.replace(df, name, made_from)
    L.use(name, stored)
    return stored


def expectation_report(L: Layers) -> DataFrame:
    """Pass and fail counts of every rule: the silver rules on deduplicated rows
    (before the drop) and ``oee_in_range`` on the OEE table."""
    parts = [rule_counts(L.current(feed), list(SPECS[feed].rules), SPECS[feed].table)
             for feed in FACT_FEEDS]
    parts.append(rule_counts(L.gold("gold_plant_oee"), [OEE_IN_RANGE], "gold_plant_oee"))
    return reduce(DataFrame.unionByName, parts)


def load_dimensions(L: Layers, lake: Lake) -> DataFrame:
    """Write the six masters unchanged as ``silver_dim_*``; return a manifest of row counts."""
    manifest = []
    for name in DIMENSIONS:
        stored = lake.replace(L.dimension(name), f"silver_{name}")
        L.use(f"silver_{name}", stored)
        manifest.append((f"silver_{name}", stored.count()))
    return L.spark.createDataFrame(manifest, "table_name string, row_count bigint")


def calendar_frame(spark, start="2023-01-01", end="2026-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with calendar attributes.

    ``week`` is the ISO-8601 week (2024-12-30 is week 1 of 2025 while its
    ``year`` stays 2024); ``day_of_week`` runs from 1 (Monday) to 7 (Sunday).
    """
    first, last = as_date(start), as_date(end)
    days = max((last - first).days + 1, 0)
    dates = spark.range(0, days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    dow = F.weekday("date") + 1
    return dates.select(
        "date",
        F.year("date").cast("bigint").alias("year"),
        F.quarter("date").cast("bigint").alias("quarter"),
        F.month("date").cast("bigint").alias("month"),
        F.weekofyear("date").cast("bigint").alias("week"),
        dow.cast("bigint").alias("day_of_week"),
        F.when(dow >= 6, 1).otherwise(0).cast("bigint").alias("is_weekend"),
    ).select([F.col(f.name).cast(f.dataType) for f in CALENDAR.fields])


def calendar_coverage(L: Layers, start, end) -> DataFrame:
    """Per feed, how many non-null fact dates fall outside the calendar."""
    first, last = F.lit(as_date(start)), F.lit(as_date(end))
    parts = [L.feed(feed).agg(F.count_if((F.col("date") < first) | (F.col("date") > last))
                              .cast("bigint").alias("outside"))
             .select(F.lit(feed).alias("feed"), "outside") for feed in FACT_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def calendar_dim(L: Layers, lake: Lake, start="2023-01-01", end="2026-12-31") -> DataFrame:
    """Replace ``silver_dim_date``; record fact dates outside it in ``calendar_coverage``."""
    stored = lake.replace(calendar_frame(L.spark, start, end), "silver_dim_date")
    coverage = lake.replace(calendar_coverage(L, start, end), "calendar_coverage")
    for row in coverage.filter("outside > 0").collect():
        log.warning("%s has %d dates outside %s..%s", row["feed"], row["outside"], start, end)
    return stored


def feed_freshness(L: Layers, late_after_days: int = 2) -> DataFrame:
    """Arrival quality of every raw feed per month of load time.

    Per feed and load month: loads (distinct batch ids), rows, rows without
    a business date, rows that arrived ``late_after_days`` or more days after
    their date, their share, and the mean and largest delay in days. One
    aggregate over the six feeds' lineage and date columns.
    """
    parts = [L.feed(feed).select(F.lit(feed).alias("feed"), "date", "_ingested_at", "_source_batch_id")
             for feed in FACT_FEEDS]
    rows = reduce(DataFrame.unionByName, parts)
    delay = F.datediff(F.to_date("_ingested_at"), F.col("date"))
    late = delay >= F.lit(late_after_days)
    return (rows.groupBy("feed", F.trunc(F.to_date("_ingested_at"), "month").alias("load_month"))
            .agg(F.countDistinct("_source_batch_id").cast("bigint").alias("loads"),
                 F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if(F.col("date").isNull()).cast("bigint").alias("dateless_rows"),
                 F.count_if(late).cast("bigint").alias("late_rows"),
                 (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
                 F.avg(delay).alias("mean_delay_days"),
                 F.max(delay).cast("int").alias("max_delay_days"))
            .orderBy("feed", "load_month"))


def resend_summary(L: Layers) -> DataFrame:
    """How much of each raw feed is re-sent, per feed.

    ``rows``; ``ids`` (distinct non-null ids); ``resent_ids``: ids loaded at
    more than one load time; ``date_moved_ids``: ids whose versions carry
    different non-null business dates. Per-id minima and maxima stand in for
    distinct counts, so each feed is one hash aggregate combined map-side.
    """
    parts = []
    for feed in FACT_FEEDS:
        key = SPECS[feed].key
        per_id = (L.feed(feed).filter(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("n"),
                       (F.min("_ingested_at") != F.max("_ingested_at")).alias("resent"),
                       F.coalesce(F.min("date") != F.max("date"), F.lit(False)).alias("moved")))
        counted = per_id.agg(F.sum("n").alias("keyed_rows"), F.count(F.lit(1)).cast("bigint").alias("ids"),
                             F.count_if("resent").cast("bigint").alias("resent_ids"),
                             F.count_if("moved").cast("bigint").alias("date_moved_ids"))
        total = L.feed(feed).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        parts.append(total.join(counted, how="left").select(
            F.lit(feed).alias("feed"), "rows", "ids", "resent_ids", "date_moved_ids"))
    return reduce(DataFrame.unionByName, parts).orderBy("feed")


def stamp_ingest(raw: DataFrame, ingested_at) -> DataFrame:
    """Add the load time and the batch id ``batch_YYYYMMDD_HHMMSS`` (UTC) to every row."""
    stamp = F.lit(ingested_at).cast("timestamp")
    return raw.withColumns({
        "_ingested_at": stamp,
        "_source_batch_id": F.concat(F.lit("batch_"), F.date_format(stamp, "yyyyMMdd_HHmmss")),
    })


def land_bronze(raw: DataFrame, feed: str, ingested_at, lake: Lake) -> DataFrame:
    """Stamp a raw load, append it to the bronze table of ``feed`` and return the stamped rows."""
    stamped = stamp_ingest(raw, ingested_at)
    lake.append(stamped, f"bronze_{feed}")
    return stamped


# DuckDB reference SQL over the raw tables.
def _rule_counts_sql(feed: str) -> str:
    from plantops.operators.silver import current_versions_sql

    spec = SPECS[feed]
    parts = [f"SELECT '{spec.table}' AS table_name, '{r.name}' AS rule, '{r.action}' AS action, "
             f"CAST(COUNT(*) FILTER (WHERE COALESCE({r.predicate}, FALSE)) AS BIGINT) AS passed, "
             f"CAST(COUNT(*) FILTER (WHERE NOT COALESCE({r.predicate}, FALSE)) AS BIGINT) AS failed "
             f"FROM ({current_versions_sql(feed)})" for r in spec.rules]
    return " UNION ALL ".join(parts)


EXPECTATION_REPORT_SQL = with_layers(
    " UNION ALL ".join([_rule_counts_sql(f) for f in FACT_FEEDS] + [
        "SELECT 'gold_plant_oee', 'oee_in_range', 'warn', "
        "CAST(COUNT(*) FILTER (WHERE COALESCE(oee_pct BETWEEN 0 AND 100, FALSE)) AS BIGINT), "
        "CAST(COUNT(*) FILTER (WHERE NOT COALESCE(oee_pct BETWEEN 0 AND 100, FALSE)) AS BIGINT) "
        "FROM gold_plant_oee"]),
    gold=["gold_plant_oee"])

CALENDAR_DIM_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter,
       CAST(month(d) AS BIGINT) AS month, CAST(weekofyear(d) AS BIGINT) AS week,
       CAST(isodow(d) AS BIGINT) AS day_of_week, CAST(CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend
FROM range(DATE '2023-01-01', DATE '2026-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"""

LOAD_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT 'silver_{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}" for name in DIMENSIONS)

FEED_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST(date_trunc('month', CAST(_ingested_at AS DATE)) AS DATE) AS load_month, "
    f"CAST(COUNT(DISTINCT _source_batch_id) AS BIGINT) AS loads, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) FILTER (WHERE date IS NULL) AS BIGINT) AS dateless_rows, "
    f"CAST(COUNT(*) FILTER (WHERE CAST(_ingested_at AS DATE) - date >= 2) AS BIGINT) AS late_rows, "
    f"COUNT(*) FILTER (WHERE CAST(_ingested_at AS DATE) - date >= 2) / COUNT(*) AS late_share, "
    f"AVG(CAST(_ingested_at AS DATE) - date) AS mean_delay_days, "
    f"CAST(MAX(CAST(_ingested_at AS DATE) - date) AS INTEGER) AS max_delay_days "
    f"FROM {feed} GROUP BY ALL" for feed in FACT_FEEDS) + " ORDER BY feed, load_month"

RESEND_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, (SELECT CAST(COUNT(*) AS BIGINT) FROM {feed}) AS rows, "
    f"CAST(COUNT(*) AS BIGINT) AS ids, "
    f"CAST(COUNT(*) FILTER (WHERE loads > 1) AS BIGINT) AS resent_ids, "
    f"CAST(COUNT(*) FILTER (WHERE dates > 1) AS BIGINT) AS date_moved_ids "
    f"FROM (SELECT {SPECS[feed].key}, COUNT(DISTINCT _ingested_at) AS loads, COUNT(DISTINCT date) AS dates "
    f"FROM {feed} WHERE {SPECS[feed].key} IS NOT NULL GROUP BY {SPECS[feed].key})"
    for feed in FACT_FEEDS) + " ORDER BY feed"
