"""Per-batch streams: prediction reports and message counts of each micro-batch.

Reports never accumulate across batches; each batch's rows are written to
its own folder, tagged with the batch id.  Summing over batch ids gives the
totals over the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.columns import utc_day
from ontime.functions.messages import FLIGHT_MESSAGE, SCORED_MESSAGE, VALID, decode_messages, parse_messages
from ontime.operators.reports import prediction_reports
from ontime.sources import fs
from ontime.operators.partitioning import spread
from ontime.streaming.common import Trigger, UNTIL_CAUGHT_UP, batch_folder, start

REPORT_KEYS = ["report", "k1", "k2", "label", "pred_dtree"]


def start_batch_reports(messages: DataFrame, out_path: str, checkpoint: str,
                        trigger: Trigger = UNTIL_CAUGHT_UP) -> StreamingQuery:
    """The eight prediction reports of each micro-batch of scored messages, per UTC day of the messages."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = prediction_reports(parse_messages(spread(batch), SCORED_MESSAGE).withColumn("day", utc_day("ts")), by=["day"])
        (rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").parquet(batch_folder(out_path, batch_id)))

    return start(messages, each_batch, checkpoint, trigger)


REPORT_SCHEMA = ("day date, report string, k1 string, k2 string, label double, pred_dtree double, "
                 "countp bigint, countl bigint, batch_id bigint")
COUNT_SCHEMA = "batch_id bigint, messages bigint, valid bigint, rejected bigint"


def _per_batch(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """All per-batch rows written under ``out_path`` (none if no batch has run)."""
    if not fs.exists(spark, out_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_path)


def daily_reports(spark: SparkSession, out_path: str) -> DataFrame:
    """The reports of each day, whichever micro-batches its messages came in; ``batch_id`` numbers the days."""
    rows = _per_batch(spark, out_path, REPORT_SCHEMA)
    return (rows.groupBy("day", *REPORT_KEYS).agg(F.sum("countp").alias("countp"), F.sum("countl").alias("countl"))
            .select(F.unix_date("day").cast("long").alias("batch_id"), "day", *REPORT_KEYS, "countp", "countl"))


def report_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Per-batch report rows summed over all batches."""
    rows = _per_batch(spark, out_path, REPORT_SCHEMA)
    return rows.groupBy(*REPORT_KEYS).agg(
        F.sum("countp").cast("long").alias("countp"), F.sum("countl").cast("long").alias("countl"))


def start_batch_counts(messages: DataFrame, out_path: str, checkpoint: str,
                       trigger: Trigger = UNTIL_CAUGHT_UP) -> StreamingQuery:
    """Messages, valid messages and rejected messages of each non-empty micro-batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = decode_messages(spread(batch), FLIGHT_MESSAGE).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(F.col(VALID)).alias("valid"))
        counts = counts.select(F.lit(int(batch_id)).cast("long").alias("batch_id"), "messages", "valid",
                               (F.col("messages") - F.col("valid")).alias("rejected"))
        counts.where(F.col("messages") > 0).write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    return start(messages, each_batch, checkpoint, trigger)


def count_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Per-batch message counts summed over all batches (zeros if no batch has run)."""
    rows = _per_batch(spark, out_path, COUNT_SCHEMA)
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                      for c in ("messages", "valid", "rejected")])
