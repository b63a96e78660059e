"""The files that the training job reads, made from cleaned exports.

The months that an export's rows fall in decide whether they are for training or
for testing, whatever file they came in.  One pass over the rows writes both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators.cleaning import to_flight_records
from ontime.schemas import FLIGHT
from ontime.sources import fs
from ontime.sources.files import scan_json, write_json

SPLITS = {"train": ("2017-01", "2017-02"), "test": ("2017-03", "2017-04")}


def file_path(folder: str, split: str) -> str:
    """Where ``write_training_files`` puts the flights of a split."""
    return f"{folder.rstrip('/')}/split={split}"


def write_training_files(clean: DataFrame, folder: str, splits: Mapping[str, Sequence[str]] = SPLITS) -> str:
    """Key the cleaned flights of the given months and write them as JSON lines, one folder per split.

    ``folder`` must not exist.  Flights of other months are left out; a split
    without flights gets a folder without rows.
    """
    month = F.left("fldate", F.lit(7))
    split = F.coalesce(*[F.when(month.isin(list(months)), F.lit(name)) for name, months in splits.items()])
    flights = to_flight_records(clean.withColumn("split", split).where(F.isnotnull("split")), keep=["split"])
    flights.write.mode("errorifexists").partitionBy("split").json(folder)
    spark = clean.sparkSession
    for name in splits:
        if not fs.exists(spark, file_path(folder, name)):
            write_json(spark.createDataFrame([], FLIGHT), file_path(folder, name))
    return folder


def read_training_file(spark: SparkSession, folder: str, split: str) -> DataFrame:
    return scan_json(spark, file_path(folder, split), FLIGHT)
