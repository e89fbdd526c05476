"""Late-delivery risk model: features, encodings, split, forest, scoring.

Everything stays distributed: features are grouped aggregates joined on
``(plant_id, date)``; the category encoders learn only the distinct id
lists (one per master, bounded by the masters' size); the split is exact
per class without a global sort; training and scoring are MLlib stages.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantops.functions.kpi import feature_utilization_pct
from plantops.sources.lake import cut_lineage

log = logging.getLogger(__name__)

CATEGORIES = ("plant_id", "customer_id", "carrier_id")
ENCODED = ("plant_enc", "customer_enc", "carrier_enc")
FEATURES = ("plant_enc", "customer_enc", "carrier_enc", "day_of_week", "month", "qty",
            "order_backlog", "order_qty_sum", "avg_lead_time", "avail_pct", "utilization_pct")
# Values used when a shipment's plant has no same-day record of that kind.
FEATURE_DEFAULTS = {"order_backlog": 0, "order_qty_sum": 0, "avg_lead_time": 7.0,
                    "avail_pct": 1.0, "utilization_pct": 80.0}
# What-if defaults for a scenario field left empty.
SCENARIO_DEFAULTS = {"plant_enc": 0, "customer_enc": 0, "carrier_enc": 0, "day_of_week": 2,
                     "month": 6, "qty": 500, "order_backlog": 50, "avg_lead_time": 7.0,
                     "avail_pct": 0.95, "utilization_pct": 85.0}
NUM_TREES, MAX_DEPTH, SEED = 50, 8, 42
HIGH_RISK = 0.5
# In this order of the training rows, neighbours mostly reach the same tree nodes: ids and days with few values come first.
FIT_ORDER = ("carrier_enc", "day_of_week", "plant_enc", "qty", "month", "customer_enc", "order_backlog",
             "order_qty_sum", "avg_lead_time", "avail_pct", "utilization_pct", "late")
# So many rows at most, about, does one task of the forest's fit hold.
ROWS_PER_TASK = 200_000


# -- features --------------------------------------------------------------

def risk_label_calendar(shipments: DataFrame) -> DataFrame:
    """``late`` = 1 when the carrier flagged the shipment not on time (null is not late);
    weekday 0 (Monday) to 6 and month 1-12 of the ship date."""
    return shipments.select(
        "shipment_id",
        F.when(F.col("on_time") == 0, 1).otherwise(0).cast("int").alias("late"),
        F.weekday("date").cast("int").alias("day_of_week"),
        F.month("date").cast("int").alias("month"),
        F.col("qty").cast("int").alias("qty"))


def order_backlog_features(orders: DataFrame) -> DataFrame:
    """Per plant and date: count of order ids (any status) and summed ordered quantity."""
    return (orders.filter(F.col("plant_id").isNotNull()).groupBy("plant_id", "date").agg(
        F.count("order_id").cast("bigint").alias("order_backlog"),
        F.coalesce(F.sum("order_qty"), F.lit(0)).cast("bigint").alias("order_qty_sum")))


def material_features(material: DataFrame) -> DataFrame:
    """Per plant and date: mean supplier lead time and availability share (0-1)."""
    return (material.filter(F.col("plant_id").isNotNull()).groupBy("plant_id", "date").agg(
        F.avg("lead_time_days").alias("avg_lead_time"),
        F.avg("available").alias("avail_pct")))


def capacity_features(forecasts: DataFrame) -> DataFrame:
    """Per plant and date: summed hours and utilization, a zero capacity dividing by one."""
    sums = (forecasts.filter(F.col("plant_id").isNotNull()).groupBy("plant_id", "date").agg(
        F.coalesce(F.sum("capacity_hrs"), F.lit(0.0)).alias("capacity_hrs"),
        F.coalesce(F.sum("planned_hrs"), F.lit(0.0)).alias("planned_hrs")))
    return sums.withColumn("utilization_pct",
                           feature_utilization_pct(F.col("planned_hrs"), F.col("capacity_hrs")))


def base_features(shipments: DataFrame, orders: DataFrame, material: DataFrame,
                  forecasts: DataFrame) -> DataFrame:
    """One row per shipment with its label, calendar and same-day plant features.

    The three feature frames hold one row per plant and day, so their size
    is bounded by plants x days whatever the fact volume; left joins keep
    every shipment exactly once, and a null plant matches nothing.
    """
    labelled = shipments.select(
        "shipment_id", "plant_id", "customer_id", "carrier_id", "date",
        F.when(F.col("on_time") == 0, 1).otherwise(0).cast("int").alias("late"),
        F.weekday("date").cast("int").alias("day_of_week"),
        F.month("date").cast("int").alias("month"),
        F.col("qty").cast("int").alias("qty"))
    keys = ["plant_id", "date"]
    joined = (labelled
              .join(order_backlog_features(orders), keys, "left")
              .join(material_features(material).select(*keys, "avg_lead_time", "avail_pct"), keys, "left")
              .join(capacity_features(forecasts).select(*keys, "utilization_pct"), keys, "left"))
    filled = joined.withColumns({
        name: F.coalesce(name, F.lit(value)).cast("bigint" if isinstance(value, int) else "double")
        for name, value in FEATURE_DEFAULTS.items()})
    return filled.select("shipment_id", "plant_id", "customer_id", "carrier_id", "date", "late",
                         "day_of_week", "month", "qty", "order_backlog", "order_qty_sum",
                         "avg_lead_time", "avail_pct", "utilization_pct")


def last_known_features(shipments: DataFrame, material: DataFrame, capacity: DataFrame) -> DataFrame:
    """Each shipment with its plant's last known features from before its date, and their age in days.

    ``material`` and ``capacity`` are the plants' daily features. What was known is worked
    out once for each plant and ship date, and shipments are joined to that by both, so
    a plant with most of the shipments is spread over many tasks. A measure without an
    earlier value has its default and no age.
    """
    measures = {"avg_lead_time": "lead_time_age", "avail_pct": "avail_age", "utilization_pct": "utilization_age"}
    daily = (shipments.where("plant_id is not null").select("plant_id", "date").distinct()
             .unionByName(material.select("plant_id", "date", "avg_lead_time", "avail_pct"), allowMissingColumns=True)
             .unionByName(capacity.select("plant_id", "date", "utilization_pct"), allowMissingColumns=True)
             .groupBy("plant_id", "date").agg(*[F.max(m).alias(m) for m in measures]))
    earlier = Window.partitionBy("plant_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select("plant_id", "date", *[
        F.last(F.when(F.col(m).isNotNull(), F.struct(F.col(m).alias("value"), F.col("date").alias("day"))), True)
        .over(earlier).alias(m) for m in measures])
    return shipments.select("shipment_id", "plant_id", "date").join(known, ["plant_id", "date"], "left").select(
        "shipment_id", "plant_id", "date",
        *[F.coalesce(f"{m}.value", F.lit(FEATURE_DEFAULTS[m])).alias(m) for m in measures],
        *[F.datediff("date", f"{m}.day").alias(age) for m, age in measures.items()])


# -- encodings -------------------------------------------------------------

def fit_encoder(rows: DataFrame) -> PipelineModel:
    """Codes for plant, customer and carrier ids: 0-based positions in byte-sorted order.

    A null (or an id first seen at scoring time) is one more value, coded
    after all others. The codes are plain integers with no category
    metadata, so the forest treats them as ordered numbers.
    """
    indexer = StringIndexer(inputCols=list(CATEGORIES), outputCols=[f"{c}__idx" for c in CATEGORIES],
                            stringOrderType="alphabetAsc", handleInvalid="keep").fit(rows.select(*CATEGORIES).distinct())
    cast = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CAST({c}__idx AS INT) AS {e}" for c, e in zip(CATEGORIES, ENCODED)) + " FROM __THIS__")
    return PipelineModel(stages=[indexer, cast])


def encode(encoder: PipelineModel, rows: DataFrame) -> DataFrame:
    return encoder.transform(rows).drop(*[f"{c}__idx" for c in CATEGORIES])


# -- split -----------------------------------------------------------------

def split_cuts(rows: DataFrame, label: str = "late", key: str = "shipment_id", test_fraction: float = 0.2,
               seed: int = SEED, bucket_bits: int = 12) -> DataFrame:
    """Where ``assign_split`` cuts each label's rows: one row a label, with the hash bucket and its rows for ``test``.

    A label whose rows all go to ``test`` has no bucket.
    """
    per_bucket = (rows.select(label, _bucket(key, seed, bucket_bits).alias("__b"))
                  .groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n")))
    by_label = Window.partitionBy(label)
    running = by_label.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    room = F.ceil(F.lit(float(test_fraction)) * F.sum("__n").over(by_label)) - F.sum("__n").over(running)
    return (per_bucket.withColumn("__room", room).groupBy(label)
            .agg(F.min(F.when(F.col("__room") < 0, F.struct("__b", (F.col("__room") + F.col("__n")).alias("room")))).alias("__cut"))
            .select(label, F.col("__cut.__b").alias("__at"), F.col("__cut.room").alias("__room")))


def _bucket(key: str, seed: int, bits: int):
    return F.shiftright(F.xxhash64(F.lit(seed), F.col(key)), 64 - bits)


def assign_split(rows: DataFrame, cuts: DataFrame, label: str = "late", key: str = "shipment_id", seed: int = SEED,
                 bucket_bits: int = 12) -> DataFrame:
    """``rows`` with their ``split``, ``test`` or ``train``; ``cuts`` come from ``split_cuts`` with the same settings.

    The cuts are a row per label, so rows are assigned where they are. Only the bucket in
    which a cut falls is ranked; it holds about ``n / 2**bucket_bits`` rows.
    """
    placed = (rows.withColumn("__b", _bucket(key, seed, bucket_bits)).join(F.broadcast(cuts), label))
    whole = placed.where(F.col("__at").isNull() | (F.col("__b") != F.col("__at"))).withColumn(
        "split", F.when(F.col("__at").isNull() | (F.col("__b") < F.col("__at")), "test").otherwise("train"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(F.lit(seed), F.col(key)), key))
    partial = placed.where(F.col("__b") == F.col("__at")).withColumn(
        "split", F.when(rank <= F.col("__room"), "test").otherwise("train"))
    return whole.unionByName(partial).select(*rows.columns, "split")


def stratified_split(rows: DataFrame, label: str = "late", key: str = "shipment_id",
                     test_fraction: float = 0.2, seed: int = SEED, bucket_bits: int = 12) -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` rows of each label value go to ``test``.

    Rows are ordered within their label by a seeded hash of the key (then
    the key), so the split is a fixed function of seed and key and never of
    partitioning.
    """
    cuts = split_cuts(rows, label, key, test_fraction, seed, bucket_bits)
    return assign_split(rows.select(key, label), cuts, label, key, seed, bucket_bits).select(
        F.col(key), F.col(label).cast("int"), F.col("split"))


# -- training and scoring ----------------------------------------------------

def assembler(handle_invalid: str = "keep") -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid=handle_invalid)


def train_forest(train_rows: DataFrame, encoder: PipelineModel, num_trees: int = NUM_TREES,
                 max_depth: int = MAX_DEPTH, seed: int = SEED) -> tuple[PipelineModel, int, int]:
    """Fit the forest on encoded training rows; return the full model, rows used and rows rejected.

    Rows without a quantity cannot be placed by the forest and are rejected
    from the fit (counted and logged as an error); every other row is used.
    """
    usable = train_rows.filter(F.col("qty").isNotNull())
    used, rejected = train_rows.agg(
        F.count_if(F.col("qty").isNotNull()).alias("u"), F.count_if(F.col("qty").isNull()).alias("r")).first()
    if rejected:
        log.error("rejected %d training rows without a quantity", rejected)
    # A larger histogram budget lets each pass over the data split more nodes at once. Node
    # ids aren't cached: with a number per row and tree, they take more room than the rows.
    forest = RandomForestClassifier(featuresCol="features", labelCol="late", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, maxMemoryInMB=512)
    # The forest reads its input several times (metadata, split candidates, binned
    # points); keep the assembled rows for the duration of the fit. They are kept on disk, as
    # the binned points, which every pass reads, need the memory.
    # Each task holds its rows with a weight for every tree, so their number per task is bounded.
    cores = usable.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-int(used) // ROWS_PER_TASK))
    if parts < 3 * cores:  # few tasks fill whole rounds: a last one with two of them would leave most cores idle
        parts = cores * -(-parts // cores)
    # Only what the forest reads is sent to other tasks, not the rows' ids and texts.
    spread = (usable.select(*FEATURES, "late", F.xxhash64(*usable.columns).alias("__deal"))
              .repartition(parts, "__deal").drop("__deal"))
    if used > ROWS_PER_TASK:
        # Sorted rows update the statistics of the same nodes one after another, which are then
        # still in the processor's cache. Few rows aren't worth the sort.
        spread = spread.sortWithinPartitions(*FIT_ORDER)
    inputs = (assembler("error").transform(spread.withColumn("late", F.col("late").cast("double")))
              .select("features", "late").persist(StorageLevel.DISK_ONLY))
    fitted = forest.fit(inputs)
    inputs.unpersist()
    # Keep a copy without the training summary: the summary holds the training
    # DataFrame, and scoring would otherwise ship it (and its session) to tasks.
    fitted = fitted.copy()
    model = PipelineModel(stages=list(encoder.stages) + [assembler(), fitted])
    return model, int(used), int(rejected)


def late_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``probability``: the model's probability of the late class.

    A forest that saw no late shipment knows one class only, so that probability is 0.
    """
    scored = model.transform(rows)
    late = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.withColumn("probability", late).drop(
        "features", "rawPrediction", "prediction", *[f"{c}__idx" for c in CATEGORIES])


def forest_only(model: PipelineModel) -> PipelineModel:
    """The stages that score already-encoded rows (what-if scenarios)."""
    return PipelineModel(stages=list(model.stages[-2:]))


def predictions(model: PipelineModel, rows: DataFrame, model_version: str, scored_at) -> DataFrame:
    """The predictions table: one row per shipment, prediction 1 at probability >= 0.5."""
    scored = late_probability(model, rows.drop(*ENCODED))
    return scored.select(
        "shipment_id", "plant_id", "customer_id", "date",
        F.when(F.col("probability") >= HIGH_RISK, 1).otherwise(0).cast("int").alias("prediction"),
        F.col("probability").cast("double").alias("probability"),
        F.lit(model_version).cast("string").alias("model_version"),
        F.lit(scored_at).cast("timestamp").alias("scored_at"))


def score_counts(scored: DataFrame, score: str = "probability", label: str = "late") -> DataFrame:
    """``s, pos, neg``: how many late and other rows have each score."""
    return scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def exact_roc_auc(scored: DataFrame, score: str = "probability", label: str = "late",
                  bucket_bits: int = 16) -> DataFrame:
    """Exact area under the ROC curve of scores in [0, 1], ties counted as one half, as a one-row frame."""
    return roc_auc_of_counts(score_counts(scored, score, label), bucket_bits)


def roc_auc_of_counts(per_score: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """``exact_roc_auc`` from ``score_counts``.

    ``AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (positives x negatives)``. The ``score_counts`` of scores
    in [0, 1] are split into ``2**bucket_bits`` value ranges: the
    negatives below a score are those of lower ranges (a running sum over at
    most ``2**bucket_bits`` range totals) plus the lower scores of its own
    range (a running sum within the range). No step sees all scores at once.
    """
    buckets = float(2 ** bucket_bits)
    per_score = per_score.withColumn("b", F.least(F.floor(F.col("s") * buckets), F.lit(buckets - 1)))
    per_bucket = per_score.groupBy("b").agg(F.sum("neg").alias("bneg"))
    earlier = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("neg_before", F.coalesce(F.sum("bneg").over(earlier), F.lit(0)))
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per_score.withColumn("neg_below_in_bucket", F.coalesce(F.sum("neg").over(within), F.lit(0)))
              .join(per_bucket.select("b", "neg_before"), "b"))
    wins = F.col("pos") * (F.col("neg_before") + F.col("neg_below_in_bucket") + F.lit(0.5) * F.col("neg"))
    totals = ranked.agg(F.sum(wins).alias("w"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return totals.select(F.when((F.col("p") > 0) & (F.col("n") > 0),
                                F.col("w") / (F.col("p") * F.col("n"))).alias("roc_auc"))


def evaluate(model: PipelineModel, test_rows: DataFrame) -> DataFrame:
    """Hold-out ``n_test``, accuracy at the 0.5 cut and exact ROC AUC (no binning)."""
    # All measures come from the counts per score, so the rows are scored once.
    per_score = cut_lineage(score_counts(late_probability(model, test_rows.drop(*ENCODED))))
    n = F.coalesce(F.sum(F.col("pos") + F.col("neg")), F.lit(0))
    right = F.sum(F.when(F.col("s") >= HIGH_RISK, F.col("pos")).otherwise(F.col("neg")))
    summary = per_score.agg(n.cast("bigint").alias("n_test"), F.when(n > 0, right / n).alias("accuracy"))
    return summary.join(roc_auc_of_counts(per_score), how="left")


def score_scenarios(model: PipelineModel, scenarios: DataFrame) -> DataFrame:
    """Score what-if scenarios; empty fields take their defaults, ``order_qty_sum`` is backlog x 10."""
    filled = scenarios.withColumns({
        name: F.coalesce(F.col(name), F.lit(value)).cast("int" if isinstance(value, int) else "double")
        for name, value in SCENARIO_DEFAULTS.items()})
    filled = filled.withColumn("order_qty_sum", (F.col("order_backlog") * 10).cast("bigint"))
    scored = late_probability(forest_only(model), filled)
    return scored.select(
        "scenario_id", "order_qty_sum", "probability",
        F.when(F.col("probability") >= HIGH_RISK, "High risk").otherwise("Lower risk").alias("risk_label"))


# DuckDB reference SQL of the feature frames over silver relations named like the silver tables.
RISK_LABEL_CALENDAR_BODY = """
SELECT shipment_id, CASE WHEN on_time = 0 THEN 1 ELSE 0 END AS late, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(date) AS INTEGER) AS month, qty FROM silver_shipments"""

ORDER_BACKLOG_FEATURES_BODY = """
SELECT plant_id, date, CAST(COUNT(order_id) AS BIGINT) AS order_backlog,
       CAST(COALESCE(SUM(order_qty), 0) AS BIGINT) AS order_qty_sum
FROM silver_production_orders WHERE plant_id IS NOT NULL GROUP BY plant_id, date"""

MATERIAL_FEATURES_BODY = """
SELECT plant_id, date, AVG(lead_time_days) AS avg_lead_time, AVG(available) AS avail_pct
FROM silver_material_availability WHERE plant_id IS NOT NULL GROUP BY plant_id, date"""

CAPACITY_FEATURES_BODY = """
SELECT plant_id, date, capacity_hrs, planned_hrs,
       100.0::DOUBLE * planned_hrs / CASE WHEN capacity_hrs = 0 THEN 1.0 ELSE capacity_hrs END AS utilization_pct
FROM (SELECT plant_id, date, COALESCE(SUM(capacity_hrs), 0.0) AS capacity_hrs,
             COALESCE(SUM(planned_hrs), 0.0) AS planned_hrs
      FROM silver_planner_forecasts WHERE plant_id IS NOT NULL GROUP BY plant_id, date)"""

ENCODE_CATEGORIES_BODY = """
SELECT s.shipment_id,
       CAST(COALESCE(p.code, (SELECT COUNT(DISTINCT plant_id) FROM silver_shipments)) AS INTEGER) AS plant_enc,
       CAST(COALESCE(c.code, (SELECT COUNT(DISTINCT customer_id) FROM silver_shipments)) AS INTEGER) AS customer_enc,
       CAST(COALESCE(k.code, (SELECT COUNT(DISTINCT carrier_id) FROM silver_shipments)) AS INTEGER) AS carrier_enc
FROM silver_shipments s
LEFT JOIN (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code
           FROM (SELECT DISTINCT plant_id AS v FROM silver_shipments WHERE plant_id IS NOT NULL)) p ON s.plant_id = p.v
LEFT JOIN (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code
           FROM (SELECT DISTINCT customer_id AS v FROM silver_shipments WHERE customer_id IS NOT NULL)) c
  ON s.customer_id = c.v
LEFT JOIN (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code
           FROM (SELECT DISTINCT carrier_id AS v FROM silver_shipments WHERE carrier_id IS NOT NULL)) k
  ON s.carrier_id = k.v"""


def _feature_sql(body: str, *feeds: str) -> str:
    from plantops.operators.gold import with_layers
    return with_layers(body, silver=list(feeds))


RISK_LABEL_CALENDAR_SQL = _feature_sql(RISK_LABEL_CALENDAR_BODY, "shipments")
ORDER_BACKLOG_FEATURES_SQL = _feature_sql(ORDER_BACKLOG_FEATURES_BODY, "production_orders")
MATERIAL_FEATURES_SQL = _feature_sql(MATERIAL_FEATURES_BODY, "material_availability")
CAPACITY_FEATURES_SQL = _feature_sql(CAPACITY_FEATURES_BODY, "planner_forecasts")
ENCODE_CATEGORIES_SQL = _feature_sql(ENCODE_CATEGORIES_BODY, "shipments")
RISK_FEATURES_SQL = _feature_sql(f"""
SELECT s.shipment_id, s.plant_id, s.customer_id, s.carrier_id, s.date, l.late, l.day_of_week, l.month, s.qty,
       CAST(COALESCE(o.order_backlog, 0) AS BIGINT) AS order_backlog,
       CAST(COALESCE(o.order_qty_sum, 0) AS BIGINT) AS order_qty_sum,
       COALESCE(m.avg_lead_time, 7.0) AS avg_lead_time, COALESCE(m.avail_pct, 1.0) AS avail_pct,
       COALESCE(c.utilization_pct, 80.0) AS utilization_pct, e.plant_enc, e.customer_enc, e.carrier_enc
FROM silver_shipments s
JOIN ({RISK_LABEL_CALENDAR_BODY}) l ON l.shipment_id IS NOT DISTINCT FROM s.shipment_id
JOIN ({ENCODE_CATEGORIES_BODY}) e ON e.shipment_id IS NOT DISTINCT FROM s.shipment_id
LEFT JOIN ({ORDER_BACKLOG_FEATURES_BODY}) o ON o.plant_id = s.plant_id AND o.date = s.date
LEFT JOIN ({MATERIAL_FEATURES_BODY}) m ON m.plant_id = s.plant_id AND m.date = s.date
LEFT JOIN ({CAPACITY_FEATURES_BODY}) c ON c.plant_id = s.plant_id AND c.date = s.date""",
    "shipments", "production_orders", "material_availability", "planner_forecasts")


def _last_known_sql(measure: str, features: str) -> str:
    return f"""
SELECT s.shipment_id, f.{measure} AS value, CAST(s.date - f.date AS INTEGER) AS age
FROM silver_shipments s ASOF JOIN (SELECT * FROM ({features}) WHERE {measure} IS NOT NULL) f
  ON s.plant_id = f.plant_id AND s.date > f.date"""


LAST_KNOWN_FEATURES_SQL = _feature_sql(f"""
SELECT s.shipment_id, s.plant_id, s.date, COALESCE(l.value, 7.0) AS avg_lead_time, COALESCE(a.value, 1.0) AS avail_pct,
       COALESCE(u.value, 80.0) AS utilization_pct, l.age AS lead_time_age, a.age AS avail_age, u.age AS utilization_age
FROM silver_shipments s
LEFT JOIN ({_last_known_sql("avg_lead_time", MATERIAL_FEATURES_BODY)}) l ON l.shipment_id IS NOT DISTINCT FROM s.shipment_id
LEFT JOIN ({_last_known_sql("avail_pct", MATERIAL_FEATURES_BODY)}) a ON a.shipment_id IS NOT DISTINCT FROM s.shipment_id
LEFT JOIN ({_last_known_sql("utilization_pct", CAPACITY_FEATURES_BODY)}) u ON u.shipment_id IS NOT DISTINCT FROM s.shipment_id""",
    "shipments", "material_availability", "planner_forecasts")
