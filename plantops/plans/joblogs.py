"""Reports over the logs that earlier runs left: refresh progress, rule counts, hold-out scores.

The logs only grow, repeat records and log again what was replayed. Each report keeps
the newest record of a key with a grouped maximum, which combines before the shuffle
and takes exact copies in its stride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def refresh_run_log(run_records: DataFrame) -> DataFrame:
    """Per run, step and table: the newest finished record, attempts and repeated finishes."""
    finished = F.col("finished_at").isNotNull()
    newest = F.max(F.when(finished, F.struct("finished_at", "record_id", "row_count")))
    tables = run_records.dropDuplicates(["record_id"]).groupBy("run_id", "step", "table_name").agg(
        newest.alias("_newest"), F.count_distinct("attempt").alias("attempts"),
        F.count("finished_at").alias("finishes"), F.min("attempt").alias("_first"), F.max("attempt").alias("_last"))
    run = Window.partitionBy("run_id")  # a run has one row per step and table
    return tables.select(
        "run_id", "step", "table_name", "_newest.row_count", "_newest.finished_at", "attempts", "finishes",
        (F.min("_first").over(run) < F.max("_last").over(run)).alias("resumed"))


def _change(column: str, before: Window) -> F.Column:
    return F.round(F.col(column) - F.lag(column).over(before), 6)


def expectation_trend(rule_counts: DataFrame) -> DataFrame:
    """Pass rate of every rule per table and day, and its change since the day before it.

    A replayed batch counts once, as it was logged last.
    """
    newest = F.max(F.struct("logged_at", "record_id", "passed", "failed")).alias("_newest")
    batches = (rule_counts.where("passed is not null and failed is not null")
               .groupBy("table_name", "rule", "batch_id").agg(newest))
    days = batches.groupBy("table_name", "rule", F.to_date("_newest.logged_at").alias("day")).agg(
        F.sum("_newest.passed").alias("passed"), F.sum("_newest.failed").alias("failed"))
    rated = days.withColumn("pass_pct", F.try_divide(F.lit(100.0) * F.col("passed"), F.col("passed") + F.col("failed")))
    return rated.withColumn("change_pct", _change("pass_pct", Window.partitionBy("table_name", "rule").orderBy("day")))


def model_run_history(holdout_scores: DataFrame, buckets: int = 1024) -> DataFrame:
    """Hold-out accuracy and exact ROC AUC of every model version in the log.

    The AUC comes from label counts per distinct probability. Counts below a
    probability are summed in two steps, over buckets and within each bucket, so no
    task orders all the scores of a version.
    """
    newest = F.max(F.struct("scored_at", "score_id", "late", "probability")).alias("_newest")
    shipments = (holdout_scores.groupBy("model_version", "shipment_id")
                 .agg(F.min("scored_at").alias("_first"), newest)
                 .select("model_version", "_first", "_newest.late", "_newest.probability"))
    counted = F.col("late").isNotNull() & F.col("probability").isNotNull()
    right = (F.col("probability") >= 0.5) == (F.col("late") == 1)
    versions = shipments.groupBy("model_version").agg(
        F.min("_first").alias("first_scored_at"), F.count_if(counted).alias("n_test"),
        F.avg(F.when(counted, right.cast("double"))).alias("accuracy"))

    bucket = F.floor(F.col("probability") * buckets).alias("_bucket")
    cells = shipments.where(counted).groupBy("model_version", bucket, "probability").agg(
        F.count_if(F.col("late") == 1).alias("_late"), F.count_if(F.col("late") == 0).alias("_on_time"))
    lower = Window.partitionBy("model_version").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = (Window.partitionBy("model_version", "_bucket").orderBy("probability")
              .rowsBetween(Window.unboundedPreceding, -1))
    below = (cells.groupBy("model_version", "_bucket").agg(F.sum("_on_time").alias("_n"))
             .select("model_version", "_bucket", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_below")))
    placed = cells.join(below, ["model_version", "_bucket"]).withColumn(
        "_below", F.col("_below") + F.coalesce(F.sum("_on_time").over(within), F.lit(0)))
    pairs = F.sum(F.col("_late").cast("double") * (F.col("_below") + F.col("_on_time") / 2))
    auc = placed.groupBy("model_version").agg(F.try_divide(
        pairs, F.sum("_late").cast("double") * F.sum("_on_time")).alias("roc_auc"))
    return versions.join(auc, "model_version", "left").select(
        "model_version", "first_scored_at", "n_test", "accuracy", "roc_auc")


REFRESH_RUN_LOG_SQL = """
WITH records AS (SELECT DISTINCT * FROM run_records),
runs AS (SELECT run_id, COUNT(DISTINCT attempt) > 1 AS resumed FROM records GROUP BY run_id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, step, table_name
                                        ORDER BY finished_at DESC NULLS LAST, record_id DESC) AS place FROM records)
SELECT run_id, step, table_name,
       MAX(row_count) FILTER (WHERE place = 1 AND finished_at IS NOT NULL) AS row_count,
       MAX(finished_at) AS finished_at, COUNT(DISTINCT attempt) AS attempts, COUNT(finished_at) AS finishes,
       ANY_VALUE(resumed) AS resumed
FROM ranked JOIN runs USING (run_id) GROUP BY run_id, step, table_name"""

EXPECTATION_TREND_SQL = """
WITH newest AS (
  SELECT * FROM rule_counts WHERE passed IS NOT NULL AND failed IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY table_name, rule, batch_id ORDER BY logged_at DESC, record_id DESC) = 1),
days AS (
  SELECT table_name, rule, CAST(logged_at AS DATE) AS day, CAST(SUM(passed) AS BIGINT) AS passed,
         CAST(SUM(failed) AS BIGINT) AS failed
  FROM newest GROUP BY ALL),
rated AS (SELECT *, 100.0::DOUBLE * passed / NULLIF(passed + failed, 0) AS pass_pct FROM days)
SELECT *, ROUND(pass_pct - LAG(pass_pct) OVER (PARTITION BY table_name, rule ORDER BY day), 6) AS change_pct
FROM rated"""

# Compares every late shipment with every punctual one, by their distinct probabilities.
MODEL_RUN_HISTORY_SQL = """
WITH newest AS (
  SELECT * FROM holdout_scores
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_version, shipment_id ORDER BY scored_at DESC, score_id DESC) = 1),
used AS (SELECT * FROM newest WHERE late IS NOT NULL AND probability IS NOT NULL),
cells AS (SELECT model_version, late, probability, COUNT(*) AS n FROM used GROUP BY ALL),
pairs AS (
  SELECT a.model_version, SUM(a.n * b.n * CASE WHEN a.probability > b.probability THEN 1.0
                                               WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END)
                          / SUM(a.n * b.n) AS roc_auc
  FROM cells a JOIN cells b ON a.model_version = b.model_version AND a.late = 1 AND b.late = 0
  GROUP BY a.model_version)
SELECT v.model_version, v.first_scored_at, COALESCE(u.n_test, 0) AS n_test, u.accuracy,
       CAST(p.roc_auc AS DOUBLE) AS roc_auc
FROM (SELECT model_version, MIN(scored_at) AS first_scored_at FROM holdout_scores GROUP BY model_version) v
LEFT JOIN (SELECT model_version, COUNT(*) AS n_test,
                  AVG(CASE WHEN (probability >= 0.5) = (late = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
           FROM used GROUP BY model_version) u USING (model_version)
LEFT JOIN pairs p USING (model_version)"""
