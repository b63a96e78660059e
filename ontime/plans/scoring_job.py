"""Batch scoring of a whole raw export with a saved model.

raw export -> clean, scope and key (narrow) -> score (narrow, model shipped
with the plan) -> SCORED rows, written once; the keyed table is then built
from the written rows, the row that comes last in the export winning for a
repeated key.  Writing the rows first cuts the lineage, so the model runs
once however many outputs are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.columns import late_flag
from ontime.ml.model import DelayModel
from ontime.operators import cleaning
from ontime.schemas import SCORED_COLUMNS
from ontime.sources.keyed_table import KeyedTable

# Position of a row in the export: its file, then its row within the file.
POSITION = ("_file", "_row")


def score_export(raw: DataFrame, model: DelayModel) -> DataFrame:
    """SCORED rows (plus their export position) for every complete, in-scope raw row."""
    positioned = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    flights = cleaning.to_flight_records(cleaning.clean_flights(positioned, keep=POSITION), keep=POSITION)
    scored = model.score(flights.withColumn("label", late_flag("depdelay")))
    return scored.select(*[F.col("prediction").alias(c) if c == "pred_dtree" else F.col(c)
                           for c in SCORED_COLUMNS], *POSITION)


def store_scores(spark: SparkSession, scored: DataFrame, rows_path: str, table_root: str) -> KeyedTable:
    """Write the scored rows, then save them into the keyed table (latest in the export wins)."""
    scored.write.mode("errorifexists").parquet(rows_path)
    table = KeyedTable(spark, table_root)
    table.save(spark.read.parquet(rows_path), order=POSITION)
    return table
