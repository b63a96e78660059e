"""Alerts when a flight's prediction changes, kept right when messages arrive late.

The stream remembers the predictions of every batch, a few columns per message.
For each new batch it puts the flights concerned in order of time, old
messages and new ones together, and compares neighbours.  A late message can thus
cause an alert of its own, and create or withdraw the alert of the message after it.

Each micro-batch writes the alerts that it creates or withdraws to its own
folder.  The newest entry of a message counts, so a repeated batch changes nothing
and the result doesn't depend on how the topic was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.messages import SCORED_MESSAGE, parse_messages
from ontime.operators.partitioning import spread
from ontime.schemas import MESSAGE_ORDER
from ontime.sources import fs
from ontime.streaming.common import Trigger, UNTIL_CAUGHT_UP, start

_PREDICTION = "partition int, offset bigint, ts timestamp, _id string, origin string, dest string, pred_dtree double"
_ALERT = ("partition int, offset bigint, ts timestamp, _id string, origin string, dest string, "
          "previous_pred double, pred_dtree double")


def changes(earlier: DataFrame, new: DataFrame, remember: str | None = None) -> DataFrame:
    """Alerts that ``new`` predictions create, or change among the ``earlier`` ones (``alert`` false: withdrawn)."""
    known = earlier.join(new.select("_id").distinct(), "_id", "left_semi")
    if remember:
        oldest = new.agg(F.min("ts").alias("oldest"))
        known = known.join(F.broadcast(oldest), F.col("ts") >= F.col("oldest") - F.expr(f"interval {remember}")).drop("oldest")
    rows = known.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    order = Window.partitionBy("_id").orderBy(*MESSAGE_ORDER)
    before = F.lag(F.struct("ts", "pred_dtree", "new")).over(order)
    alert = F.coalesce(F.col("before.pred_dtree") != F.col("pred_dtree"), F.lit(False))
    if remember:
        alert = alert & (F.col("before.ts") >= F.col("ts") - F.expr(f"interval {remember}"))
    touched = F.col("new") | F.coalesce(F.col("before.new"), F.lit(False))
    return (rows.withColumn("before", before).withColumn("alert", alert)
            .where(touched & (F.col("alert") | ~F.col("new")))  # a new message has no alert to withdraw
            .select("partition", "offset", "ts", "_id", "origin", "dest", F.col("before.pred_dtree").alias("previous_pred"),
                    "pred_dtree", "alert"))


def start_change_alerts(messages: DataFrame, out_path: str, checkpoint: str, trigger: Trigger = UNTIL_CAUGHT_UP,
                        remember: str | None = None) -> StreamingQuery:
    """Watch the scored topic; ``prediction_changes`` reads the alerts.

    With ``remember`` (such as ``"30 days"``), only predictions at most so far
    apart are compared, and a batch reads no older ones.  ``out_path`` belongs
    to the checkpoint: a new checkpoint needs a new path.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark, history = batch.sparkSession, f"{out_path}/predictions"
        own = f"{history}/batch_id={int(batch_id)}"
        scored = parse_messages(spread(batch), SCORED_MESSAGE)
        scored.select("partition", "offset", "ts", "_id", "origin", "dest", "pred_dtree").write.mode("overwrite").parquet(own)
        every = spark.read.schema(_PREDICTION + ", batch_id bigint").parquet(history)
        found = changes(every.where(F.col("batch_id") < batch_id).drop("batch_id"), spark.read.schema(_PREDICTION).parquet(own), remember)
        found.write.mode("overwrite").parquet(f"{out_path}/alerts/batch_id={int(batch_id)}")

    return start(messages, each_batch, checkpoint, trigger)


def prediction_changes(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts that stand: one row per message whose prediction differs from the one before it."""
    if not fs.exists(spark, f"{out_path}/alerts"):
        return spark.createDataFrame([], _ALERT)
    entries = spark.read.schema(_ALERT + ", alert boolean, batch_id bigint").parquet(f"{out_path}/alerts")
    newest = entries.groupBy("partition", "offset").agg(
        F.max_by(F.struct("ts", "_id", "origin", "dest", "previous_pred", "pred_dtree", "alert"), "batch_id").alias("entry"))
    return newest.where("entry.alert").select("partition", "offset", "entry.*").drop("alert")
