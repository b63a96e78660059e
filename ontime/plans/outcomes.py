"""Predict flights before they leave, and enter later whether they really were late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.columns import is_complete, late_flag
from ontime.ml.model import DelayModel
from ontime.operators.cleaning import normalize_columns, raw_in_scope, to_flight_records
from ontime.schemas import RAW, SCORED_COLUMNS
from ontime.sources.keyed_table import KeyedTable

DELAYS = ("DEP_DELAY_NEW", "ARR_DELAY_NEW")


def scheduled_flights(raw: DataFrame) -> DataFrame:
    """FLIGHT records of the RAW rows in scope as they stand before departure: complete but for their delays, which are null."""
    types = {f.name: f.dataType.simpleString() for f in RAW.fields if f.name not in DELAYS}
    planned = raw.where(is_complete(list(types), types) & raw_in_scope())
    return to_flight_records(normalize_columns(planned.withColumns({c: F.lit(None).cast("double") for c in DELAYS})))


def store_predictions(table: KeyedTable, scheduled: DataFrame, model: DelayModel) -> None:
    """Store each scheduled flight with its predicted class and no label.

    Flights with a carrier, airport or weekday that the model does not know are left out.
    """
    scored = model.score(scheduled.where(model.known_categories()))
    table.save(scored.withColumns({"label": F.lit(None).cast("double"), "pred_dtree": F.col("prediction")}).select(*SCORED_COLUMNS))


def enter_outcomes(table: KeyedTable, flown: DataFrame) -> None:
    """Set the label of the stored flights that ``flown`` (FLIGHT records) holds; predictions stay.

    If a flight's records differ, the greatest delay counts.  Flights that are not
    stored add nothing, and entering the same outcomes again changes nothing.  Rows
    that a stream wrote keep the label of their message.
    """
    outcomes = flown.groupBy("_id").agg(late_flag(F.max("depdelay")).alias("outcome")).where(F.col("outcome").isNotNull())
    table.save(table.read().join(outcomes, "_id").withColumn("label", F.col("outcome")).select(*SCORED_COLUMNS))
