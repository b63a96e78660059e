"""The whole project in one run: from a raw export to delay reports over a stored table.

    export -> cleaned JSON -> training and test files (keyed JSON)
    training file -> tuned model, saved
    test flights -> flights topic -> scoring stream -> scored topic -> keyed table -> reports
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.functions.messages import encode_messages
from ontime.ml.model import tune_tree
from ontime.operators import lookups, reports
from ontime.plans import cleaning_job, stream_jobs
from ontime.plans.training_files import read_training_file, write_training_files
from ontime.sources.topics import Topic, publish_values


def run_project(spark: SparkSession, raw: DataFrame, folder: str, airport: str = "ATL") -> DataFrame:
    """Run every step under ``folder``, which must be new; returns the report per origin.

    Next to it, ``folder`` keeps each step's output: ``clean``, ``flights``,
    ``model``, ``flights_topic``, ``scored_topic``, the rejects, ``scored_table``,
    and under ``reports`` the report and the flights predicted late from ``airport``.
    """
    clean = cleaning_job.clean_to_json(raw, f"{folder}/clean")
    files = write_training_files(cleaning_job.read_clean(spark, clean.path), f"{folder}/flights")
    model = tune_tree(read_training_file(spark, files, "train")).save(f"{folder}/model")

    test = read_training_file(spark, files, "test")
    flights = Topic(path=f"{folder}/flights_topic")
    publish_values(test.select(encode_messages(test).alias("value")), flights)
    folders = stream_jobs.Folders(folder)
    table = stream_jobs.persist_topic(spark, stream_jobs.score_topic(spark, flights, model, folders), folders).read()
    reports.predictions_by_origin(table).write.parquet(f"{folder}/reports/by_origin")
    lookups.find_late_by_origin(table, airport).write.parquet(f"{folder}/reports/late_from_{airport}")
    return spark.read.parquet(f"{folder}/reports/by_origin")
