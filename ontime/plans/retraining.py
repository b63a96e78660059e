"""Retrain the delay model on all flights known by now; keep the result only if it predicts newer flights better."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ontime.functions.columns import late_flag
from ontime.functions.messages import FLIGHT_MESSAGE, parse_messages
from ontime.ml.model import DelayModel, load_model, tune_tree
from ontime.operators.latest import latest_per_key
from ontime.schemas import FLIGHT_COLUMNS, MESSAGE_ORDER

RESULT = "model string, training_rows bigint, flights bigint, late bigint, caught bigint, accuracy double, promoted boolean"


def newest_flights(messages: DataFrame) -> DataFrame:
    """The latest valid record of each flight on the flights topic."""
    return latest_per_key(parse_messages(messages, FLIGHT_MESSAGE), "_id", MESSAGE_ORDER, FLIGHT_COLUMNS)


def _judge(model: DelayModel, flights: DataFrame) -> tuple[int, int, int, float | None]:
    """Flights, late ones, late ones predicted late, and the share predicted correctly."""
    late, predicted = F.col("label") == 1, F.col("prediction") == 1
    return tuple(model.score(flights).agg(F.count(F.lit(1)), F.count_if(late), F.count_if(late & predicted),
                                          F.avg((late == predicted).cast("double"))).first())


def retrain_and_promote(model_path: str, train: DataFrame, known: DataFrame, newest: DataFrame) -> DataFrame:
    """Judge the model saved at ``model_path`` and one trained on ``known``; the better one is saved there afterwards.

    ``train`` is what the saved model was trained on.  Both are judged on the same
    flights: those of ``newest`` with a delay whose carrier, airports and weekday the
    saved model knows.  On a tie, or without such flights, the saved model stays.
    Returns a row for each of the two.
    """
    current = load_model(model_path)
    known = known.where(F.col("depdelay").isNotNull())
    retrained = tune_tree(known)
    flights = (newest.withColumn("label", late_flag("depdelay")).where(F.col("label").isNotNull() & current.known_categories())
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        before, after = _judge(current, flights), _judge(retrained, flights)
    finally:
        flights.unpersist()
    better = before[-1] is not None and after[-1] > before[-1]
    if better:
        retrained.save(model_path)
    return train.sparkSession.createDataFrame(
        [("current", train.count(), *before, not better), ("retrained", known.count(), *after, better)], RESULT)
