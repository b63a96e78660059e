"""Training, tuning, scoring and persistence of the delay decision tree.

Training flow (all Spark jobs, the driver only holds the fitted model):

  training file --fit--> featurizer (indexers on the whole file)
  training file --hash sample--> rebalanced sample --hash folds--> featurized, persisted
  sample --CrossValidator(maxDepth in 4,5,6; 3 folds; parallel)--> best depth, refit
  featurizer stages + best tree --> one PipelineModel, saved with overwrite

The class label is computed outside the model, so scoring never needs the
actual delay: flights without one are still scored, with a null label.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ontime.functions.columns import delay_class
from ontime.ml.features import CATEGORICAL, category_labels, featurizer, slot_names, training_columns
from ontime.ml.sampling import stratified_sample, with_folds
from ontime.schemas import FLIGHT_COLUMNS
from ontime.session import work_path

DEPTHS = (4, 5, 6)
MAX_BINS = 7000
SAMPLE_SEED = 36
FOLD_SEED = 11
TREE_SEED = 36


@dataclass
class DelayModel:
    """A fitted delay model: featurizer stages followed by the tree."""

    pipeline: PipelineModel
    depth: int
    cv_accuracy: list[tuple[int, float]] = field(default_factory=list)
    path: str | None = None

    @property
    def tree(self):
        return self.pipeline.stages[-1]

    def categories(self) -> dict[str, list[str]]:
        return category_labels(PipelineModel(stages=self.pipeline.stages[:-1]))

    def known_categories(self) -> Column:
        """True when every categorical value of the row was seen in training."""
        cond = F.lit(True)
        for col, labels in self.categories().items():
            cond = cond & F.col(col).cast("string").isin(labels)
        return F.coalesce(cond, F.lit(False))

    def score(self, flights: DataFrame) -> DataFrame:
        """Add rawPrediction, probability and prediction to flights with known categories."""
        return self.pipeline.transform(flights)

    def save(self, path: str) -> str:
        """Save the fitted pipeline, replacing any earlier copy."""
        self.pipeline.write().overwrite().save(path)
        return path

    def importances(self, spark: SparkSession) -> DataFrame:
        """Importance of each feature slot, named by feature and category."""
        names = slot_names(PipelineModel(stages=self.pipeline.stages[:-1]))
        values = self.tree.featureImportances.toArray().tolist()
        rows = [(i, names[i], float(values[i])) for i in range(len(names))]
        return spark.createDataFrame(rows, "slot int, feature string, importance double")


def load_model(path: str) -> DelayModel:
    """Load a model saved by ``DelayModel.save``."""
    pipeline = PipelineModel.load(path)
    return DelayModel(pipeline=pipeline, depth=pipeline.stages[-1].getMaxDepth(), path=path)


def labelled(flights: DataFrame, out: str = "label") -> DataFrame:
    """Flights with their delay class (null where the delay is unknown)."""
    return flights.withColumn(out, delay_class("depdelay"))


def prepared_sample(train: DataFrame, feat: PipelineModel, folds: int | None = None) -> DataFrame:
    """The rebalanced sample, featurized, with ``label`` (and ``fold``)."""
    sample = stratified_sample(train.select(*FLIGHT_COLUMNS), seed=SAMPLE_SEED, label="label")
    if folds:
        sample = with_folds(sample, folds, seed=FOLD_SEED, columns=FLIGHT_COLUMNS)
    cols = ["features", "label"] + (["fold"] if folds else [])
    return feat.transform(training_columns(sample)).select(*cols)


def _tree(depth: int = 5, max_bins: int = MAX_BINS) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=depth,
                                  maxBins=max_bins, impurity="gini", seed=TREE_SEED)


def train_tree(train: DataFrame, depth: int = 5, max_bins: int = MAX_BINS) -> DelayModel:
    """Fit the tree of one depth on the rebalanced sample of the training flights."""
    feat = featurizer().fit(train)
    sample = prepared_sample(train, feat).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tree = _tree(depth, max_bins).fit(sample)
    finally:
        sample.unpersist()
    return DelayModel(PipelineModel(stages=feat.stages + [tree]), depth)


def tune_tree(train: DataFrame, depths=DEPTHS, folds: int = 3, max_bins: int = MAX_BINS,
              parallelism: int | None = None) -> DelayModel:
    """Pick the depth with the best cross-validated accuracy, then refit on the whole sample.

    Folds come from a hash of each row, so they do not depend on partitioning;
    ties go to the smaller depth.  By default all depth-and-fold fits are
    submitted at once: each is a distributed job, and running them together
    hides the per-job overhead that dominates small trees.
    """
    parallelism = parallelism or len(depths) * folds
    feat = featurizer().fit(train)
    sample = prepared_sample(train, feat, folds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tree = _tree(max_bins=max_bins)
        grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
        cv = CrossValidator(estimator=tree, estimatorParamMaps=grid,
                            evaluator=MulticlassClassificationEvaluator(
                                labelCol="label", predictionCol="prediction", metricName="accuracy"),
                            numFolds=folds, foldCol="fold", parallelism=parallelism, seed=TREE_SEED)
        fitted = cv.fit(sample)
    finally:
        sample.unpersist()
    scores = [(int(pm[tree.maxDepth]), float(m)) for pm, m in zip(grid, fitted.avgMetrics)]
    best = max(scores, key=lambda s: (s[1], -s[0]))[0]
    best_tree = fitted.bestModel
    if best_tree.getMaxDepth() != best:
        best_tree = _tree(best, max_bins).fit(prepared_sample(train, feat))
    return DelayModel(PipelineModel(stages=feat.stages + [best_tree]), best, scores)


def predictions(model: DelayModel, flights: DataFrame) -> DataFrame:
    """_id, label, probability (array), prediction for every flight."""
    scored = model.score(labelled(flights))
    return scored.select("_id", "label", vector_to_array("probability").alias("probability"), "prediction")


# ---------------------------------------------------------------- one model per session and input

_MODELS: dict[tuple, DelayModel] = {}
_MODELS_LOCK = threading.Lock()


def model_path(spark: SparkSession, train_path: str) -> str:
    """The usual folder of the model trained on a training file (the training job saves here)."""
    digest = hashlib.sha1(train_path.encode()).hexdigest()[:12]
    return work_path(spark, "models", f"delay-{digest}")


def tuned_model(spark: SparkSession, train: DataFrame, train_path: str) -> DelayModel:
    """The tuned model for a training file, fitted once per session and saved.

    Each fit is saved to a folder of its own, so sessions fitting at the same
    time never write into each other's model.
    """
    key = (spark.sparkContext.applicationId, train_path, "tuned")
    with _MODELS_LOCK:
        model = _MODELS.get(key)
        if model is None:
            model = tune_tree(train)
            model.path = model.save(f"{model_path(spark, train_path)}-{uuid.uuid4().hex[:12]}")
            _MODELS[key] = model
    return model


def depth_model(spark: SparkSession, train: DataFrame, train_path: str, depth: int = 5) -> DelayModel:
    """The tree of a fixed depth for a training file, fitted once per session."""
    key = (spark.sparkContext.applicationId, train_path, depth)
    with _MODELS_LOCK:
        model = _MODELS.get(key)
        if model is None:
            model = train_tree(train, depth)
            _MODELS[key] = model
    return model


__all__ = ["CATEGORICAL", "DelayModel", "load_model", "predictions", "train_tree", "tune_tree",
           "tuned_model", "depth_model", "labelled"]
