"""Training, evaluating, saving and scoring the late-delivery model.

``RiskRun`` holds one run's frames: the feature table is written to the
shared checkpoint folder once, so the codes, the split, the fit, the evaluation and the
scoring all restart from it instead of re-cleaning four feeds, and a lost
executor costs a task retry rather than the whole lineage. The saved model
carries its category encoders, so scoring uses the training-time codes. Only
training fits a model; every other job loads the newest one saved for its version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.operators import risk
from plantops.plans.layers import Layers
from plantops.sources.bronze import files_digest
from plantops.sources.lake import Lake, cut_lineage

PREDICTIONS_TABLE = "ml_delivery_risk_predictions"
RUNS_TABLE = "ml_risk_model_runs"
REGISTRY_TABLE = "ml_model_registry"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


class RiskRun:
    def __init__(self, L: Layers, lake: Lake, model_version: str = "1"):
        self.L = L
        self.lake = lake
        self.model_version = model_version
        self.model_path: str | None = None

    # -- inputs ---------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        L = self.L
        return risk.base_features(L.silver("shipments"), L.silver("production_orders"),
                                  L.silver("material_availability"), L.silver("planner_forecasts"))

    @cached_property
    def stored(self) -> DataFrame:
        """All feature rows before their codes, materialised once for the run."""
        return cut_lineage(self.base)

    @cached_property
    def encoder(self) -> PipelineModel:
        return risk.fit_encoder(self.stored.select(*risk.CATEGORIES))

    @cached_property
    def features(self) -> DataFrame:
        """All feature rows with their codes."""
        return risk.encode(self.encoder, self.stored)

    @cached_property
    def cuts(self) -> DataFrame:
        return cut_lineage(risk.split_cuts(self.stored))

    @property
    def split(self) -> DataFrame:
        return risk.assign_split(self.stored.select("shipment_id", "late"), self.cuts)

    def rows(self, part: str) -> DataFrame:
        return risk.assign_split(self.features, self.cuts).where(F.col("split") == part).drop("split")

    # -- model ----------------------------------------------------------
    @cached_property
    def fitted(self) -> tuple[PipelineModel, int, int]:
        return risk.train_forest(self.rows("train"), self.encoder)

    @property
    def model(self) -> PipelineModel:
        return self.fitted[0]

    def save(self) -> PipelineModel:
        """Save this run's fit as its version's newest model and return the copy read back."""
        path = f"{self.lake.path('_models')}/delivery_risk/{self.model_version}/{uuid.uuid4().hex}"
        self.model.write().save(path)
        entry = self.L.spark.createDataFrame([(self.model_version, self.L.source_dir, path, dt.datetime.now(dt.timezone.utc))],
                                             "model_version string, source string, model_path string, saved_at timestamp")
        self.lake.append(entry, REGISTRY_TABLE)
        self.model_path = path
        return PipelineModel.load(path)

    def newest_model(self) -> str | None:
        """Where the newest saved model of this run's version and source is."""
        if self.model_path is None and self.lake.exists(REGISTRY_TABLE):
            newest = (self.lake.table(REGISTRY_TABLE)
                      .where((F.col("model_version") == self.model_version) & (F.col("source") == self.L.source_dir))
                      .agg(F.max_by("model_path", "saved_at").alias("path")).first())
            self.model_path = newest["path"]
        return self.model_path

    def saved_model(self) -> PipelineModel:
        """The newest saved model; fits one only if there is none."""
        path = self.newest_model()
        return self.save() if path is None else PipelineModel.load(path)

    # -- results --------------------------------------------------------
    def row_counts(self) -> tuple[int, int]:
        """Training rows used by the fit and rows rejected for lack of a quantity."""
        row = self.rows("train").agg(F.count_if(F.col("qty").isNotNull()).alias("u"),
                                     F.count_if(F.col("qty").isNull()).alias("r")).first()
        return int(row["u"]), int(row["r"])

    def train_summary(self) -> DataFrame:
        used, _ = self.row_counts()
        return self.L.spark.createDataFrame(
            [(used, risk.NUM_TREES, risk.MAX_DEPTH, list(risk.FEATURES))],
            "n_train bigint, num_trees int, max_depth int, features array<string>")

    def evaluation(self, model: PipelineModel | None = None) -> DataFrame:
        return risk.evaluate(model or self.saved_model(), self.rows("test"))

    def record(self, evaluation: DataFrame | None = None) -> None:
        """Append the run's parameters and hold-out metrics to ``ml_risk_model_runs``."""
        used, rejected = self.row_counts()
        metrics = (evaluation if evaluation is not None else self.evaluation()).first()
        row = [(self.model_version, utc_now(), self.model_path, used, rejected, risk.NUM_TREES,
                risk.MAX_DEPTH, risk.SEED, list(risk.FEATURES), metrics["n_test"],
                float(metrics["accuracy"]) if metrics["accuracy"] is not None else None,
                float(metrics["roc_auc"]) if metrics["roc_auc"] is not None else None)]
        schema = ("model_version string, trained_at timestamp, model_path string, n_train bigint, "
                  "rejected_null_qty bigint, num_trees int, max_depth int, seed int, "
                  "features array<string>, n_test bigint, accuracy double, roc_auc double")
        self.lake.append(self.L.spark.createDataFrame(row, schema), RUNS_TABLE)

    def predictions(self, model: PipelineModel | None = None, scored_at=None) -> DataFrame:
        return risk.predictions(model or self.saved_model(), self.stored, self.model_version,
                                scored_at or utc_now())

    def scored_from(self) -> str:
        """Names the input files and the model that predictions come from."""
        feeds = ("shipments", "production_orders", "material_availability", "planner_forecasts")
        return f"{files_digest(self.L.spark, self.L.source_dir, feeds)}-{self.newest_model().rsplit('/', 1)[-1]}"

    def current_predictions(self) -> DataFrame:
        """The stored predictions if they are those of the present input and model, else new ones."""
        if self.newest_model() is not None and self.lake.exists(PREDICTIONS_TABLE):
            stored = self.lake.current(PREDICTIONS_TABLE, self.scored_from())
            if stored is not None:
                return stored
        return self.predictions()

    def roundtrip(self) -> DataFrame:
        """Probabilities of the in-memory model and of its saved-and-reloaded copy."""
        rows = self.stored
        before = risk.late_probability(self.model, rows).select(
            "shipment_id", F.col("probability").alias("probability_saved"))
        before = cut_lineage(before)
        after = risk.late_probability(self.save(), rows).select(
            F.col("shipment_id").alias("__id"), F.col("probability").alias("probability_loaded"))
        joined = before.join(after, before["shipment_id"].eqNullSafe(after["__id"]), "inner")
        return joined.select("shipment_id", "probability_saved", "probability_loaded")

    def score_and_write(self, scored_at=None) -> DataFrame:
        """Score every shipment with the saved model and replace the predictions table."""
        scored = self.predictions(self.saved_model(), scored_at)
        return self.lake.replace(scored, PREDICTIONS_TABLE, self.scored_from())


def backtest(L: Layers) -> DataFrame:
    """Accuracy and ROC AUC of each calendar quarter, scored by a model of the time before it.

    A quarter's forest and category codes come only from shipments dated earlier. A
    quarter with nothing to train on has no measures.
    """
    base = cut_lineage(risk.base_features(L.silver("shipments"), L.silver("production_orders"),
                                          L.silver("material_availability"), L.silver("planner_forecasts")))
    quarter = F.trunc("date", "quarter")
    starts = sorted(row[0] for row in base.select(quarter).distinct().collect())
    results = []
    for start in starts[1:]:
        earlier, rows = base.where(F.col("date") < F.lit(start)), base.where(quarter == F.lit(start))
        if earlier.where("qty is not null").isEmpty():
            results.append((start, 0, rows.count(), None, None))
            continue
        encoder = risk.fit_encoder(earlier.select(*risk.CATEGORIES))
        model, n_train, _ = risk.train_forest(risk.encode(encoder, earlier), encoder)
        measured = risk.evaluate(model, rows).first()
        results.append((start, n_train, measured["n_test"], measured["accuracy"], measured["roc_auc"]))
    return L.spark.createDataFrame(
        results, "quarter_start date, n_train bigint, n_test bigint, accuracy double, roc_auc double")
