"""Scoring stream: flight messages in, scored messages out.

Per micro-batch: decode the messages, set aside those that are invalid or
name a category the model never saw, score the rest with the model loaded
once at start, and publish each scored flight as a SCORED JSON message at
the position (partition, offset, ts) of the flight message it scores.
Scoring is a narrow map over the batch: no shuffle, the fitted tree is
shipped to the tasks with the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from ontime.functions.columns import late_flag
from ontime.functions.messages import FLIGHT_MESSAGE, VALID, decode_messages, encode_messages
from ontime.ml.model import DelayModel
from ontime.operators.partitioning import spread
from ontime.schemas import FLIGHT_COLUMNS, SCORED_COLUMNS
from ontime.sources.topics import Topic, batch_publisher
from ontime.streaming.common import Trigger, UNTIL_CAUGHT_UP, batch_folder, start


def project_scored(scored: DataFrame, *positions: str) -> DataFrame:
    """The position columns and the SCORED columns, the model's prediction named ``pred_dtree``."""
    return scored.select(*positions, *[F.col("prediction").alias(c) if c == "pred_dtree" else F.col(c)
                                       for c in SCORED_COLUMNS])


def score_messages(messages: DataFrame, model: DelayModel) -> tuple[DataFrame, DataFrame]:
    """(scored rows with their positions, rejected messages with a reason)."""
    return score_decoded(decode_messages(messages, FLIGHT_MESSAGE), model)


def score_decoded(decoded: DataFrame, model: DelayModel) -> tuple[DataFrame, DataFrame]:
    """``score_messages`` for messages already decoded with ``decode_messages``."""
    known = model.known_categories()
    ok = F.col(VALID) & known
    flights = decoded.where(ok).select("partition", "offset", "ts", *FLIGHT_COLUMNS)
    scored = model.score(flights.withColumn("label", late_flag("depdelay")))
    out = project_scored(scored, "partition", "offset", "ts")
    rejects = decoded.where(~ok).select(
        "partition", "offset", "ts", "value",
        F.when(~F.col(VALID), F.lit("invalid message")).otherwise(F.lit("unseen category")).alias("reason"))
    return out, rejects


def start_scoring(messages: DataFrame, model: DelayModel, scored_topic: Topic, rejects_path: str,
                  checkpoint: str, trigger: Trigger = UNTIL_CAUGHT_UP) -> StreamingQuery:
    """Start the scoring stream; see the module docstring."""

    publish = batch_publisher(scored_topic)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(spread(batch), FLIGHT_MESSAGE).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored, rejects = score_decoded(decoded, model)
            published = scored.select("partition", "offset", "ts",
                                      encode_messages(scored, SCORED_COLUMNS).alias("value"))
            publish(published, batch_id)
            rejects.write.mode("overwrite").parquet(batch_folder(rejects_path, batch_id))
        finally:
            decoded.unpersist()

    return start(messages, each_batch, checkpoint, trigger, None)
