"""The training job: explore, rebalance, tune, evaluate and save the delay model.

Steps, in order:
  1. delay reports over the training flights (average delay by weekday; late
     departures by origin, destination, route, weekday, hour and carrier)
  2. class counts before and after rebalancing
  3. tune the tree depth by cross-validation and refit (``ontime.ml.model``)
  4. save the model, replacing any earlier copy
  5. score the test flights; prediction reports by hour, origin,
     destination, route, weekday and carrier
  6. one summary row: chosen depth, accuracy and the confusion shares

Reports are written as Parquet under the run's report folder, one folder per
report, so they can be inspected after the run.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ontime.ml import model as delay_model
from ontime.ml.sampling import stratified_sample
from ontime.operators import metrics, reports
from ontime.schemas import FLIGHT_COLUMNS

log = logging.getLogger("ontime.training")


@dataclass
class TrainingRun:
    model: delay_model.DelayModel
    model_path: str
    report_dir: str
    summary: DataFrame


def prediction_reports(scored: DataFrame) -> dict[str, DataFrame]:
    """Prediction reports over scored test flights, by name."""
    out = {}
    for name, keys in reports.PREDICTION_REPORT_KEYS.items():
        out[f"predicted_by_{name}"] = reports.predicted_by(scored, *keys, pred="prediction")
    return out


def write_reports(named: dict[str, DataFrame], folder: str, concurrency: int = 4) -> None:
    """Write each report to ``folder/<name>``; independent reports run as concurrent Spark jobs."""
    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        list(pool.map(write, named.items()))


def summary(scored: DataFrame, depth: int) -> DataFrame:
    """Chosen depth, accuracy over labelled rows, and the four confusion shares of all rows."""
    q = metrics.quality_metrics(scored, pred="prediction", label="label")
    return q.select(
        F.lit(int(depth)).cast("int").alias("best_depth"),
        F.try_divide(F.col("correct").cast("double"),
                     (F.col("correct") + F.col("wrong")).cast("double")).alias("accuracy"),
        "truep", "truen", "falsep", "falsen")


def run_training(spark: SparkSession, train: DataFrame, test: DataFrame, train_path: str,
                 model_path: str, report_dir: str) -> TrainingRun:
    """Run the whole training job; see the module docstring."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = reports.delay_totals(train).persist(StorageLevel.MEMORY_AND_DISK)
        sample = stratified_sample(train.select(*FLIGHT_COLUMNS), seed=delay_model.SAMPLE_SEED).drop("delayed")
        write_reports({**reports.delay_reports(totals), "class_balance_after": reports.class_balance(sample)}, report_dir)
        totals.unpersist()
        model = delay_model.tune_tree(train)
        log.info("tree depth %d chosen; cross-validated accuracy by depth: %s", model.depth,
                 ", ".join(f"{d}: {a:.4f}" for d, a in model.cv_accuracy))
        model.path = model.save(model_path)
    finally:
        train.unpersist()
    scored = (model.score(delay_model.labelled(test))
              .select(*FLIGHT_COLUMNS, "label", "prediction")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        write_reports(prediction_reports(scored), report_dir)
        result = summary(scored, model.depth)
        result.write.mode("errorifexists").parquet(f"{report_dir}/summary")
    finally:
        scored.unpersist()
    return TrainingRun(model, model_path, report_dir,
                       spark.read.parquet(f"{report_dir}/summary"))
