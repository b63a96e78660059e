"""Repair flight messages that could not be scored, and return them to the flights topic.

    rejected messages --repair--> valid:   published again, to be scored
                                  invalid: kept in quarantine, unchanged
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.messages import FLIGHT_MESSAGE, VALID, decode_messages, encode_messages
from ontime.schemas import FLIGHT_COLUMNS
from ontime.sources.topics import Topic, publish_values

# A text that is exactly one JSON number.
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_STRINGS = FLIGHT_MESSAGE.strings
_NUMBERS = FLIGHT_MESSAGE.whole_numbers + FLIGHT_MESSAGE.numbers + FLIGHT_MESSAGE.optional_numbers


def usual_distances(flights: DataFrame) -> DataFrame:
    """Per origin and dest the distance that most flights have (on ties, the smaller), as ``usual_dist``."""
    return (flights.where(F.col("dist").isNotNull()).groupBy("origin", "dest", "dist").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("origin", "dest").agg(F.max_by("dist", F.struct("n", -F.col("dist"))).alias("usual_dist")))


def _object_text(value: Column) -> Column:
    """The text itself, or the only object of an array."""
    text = F.trim(value, F.lit(" \t\r\n"))
    inner = F.trim(F.substring(text, F.lit(2), F.length(text) - 2), F.lit(" \t\r\n"))
    one_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    alone = text.startswith("[") & text.endswith("]") & inner.startswith("{") & one_array & (F.json_array_length(text) == 1)
    return F.when(alone, inner).otherwise(text)


def repair_messages(messages: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``repaired`` to each message: its text with every field mended that can be, null if it is no JSON object.

    Numbers written as text count as numbers; a missing departure hour follows from
    the departure time, a missing distance from other ``flights`` on the route.
    """
    schema = "struct<" + ", ".join(f"`{c}`: variant" for c in _STRINGS + _NUMBERS) + ">"
    text = _object_text(F.col("value"))
    whole = text.startswith("{") & text.endswith("}") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    fields = F.from_json(F.when(whole, text), schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def kind(c: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.col("fields")[c]), F.lit("VOID"))

    def content(c: str, type_name: str) -> Column:
        return F.try_variant_get(F.col("fields")[c], "$", type_name)

    def number(c: str) -> Column:
        as_text = content(c, "string")
        return (F.when(kind(c) == "STRING", F.when(as_text.rlike(JSON_NUMBER), as_text.try_cast("double")))
                .when(~kind(c).isin("VOID", "BOOLEAN"), content(c, "double")))

    read = messages.withColumn("fields", fields).select(
        "partition", "offset", "ts", "value", F.col("fields").isNotNull().alias("readable"),
        *[F.when(kind(c) == "STRING", content(c, "string")).alias(c) for c in _STRINGS], *[number(c).alias(c) for c in _NUMBERS],
        *[(kind(c) == "VOID").alias(f"no_{c}") for c in ("crsdephour", "dist")])
    mended = read.join(usual_distances(flights), ["origin", "dest"], "left").withColumns({
        "crsdephour": F.when(F.col("no_crsdephour"), F.round(F.col("crsdeptime") / 100)).otherwise(F.col("crsdephour")),
        "dist": F.when(F.col("no_dist"), F.col("usual_dist")).otherwise(F.col("dist"))})
    return mended.select("partition", "offset", "ts", "value",
                         F.when(F.col("readable"), F.to_json(F.struct(*_STRINGS, *_NUMBERS))).alias("repaired"))


def recover_flights(rejected: DataFrame, flights: DataFrame, topic: Topic, folder: str) -> DataFrame:
    """Publish what can be repaired to ``topic``, keep the rest in ``folder``/quarantine; return the repaired records.

    They keep the position of the message they came from.  ``folder`` must be new.
    """
    spark = rejected.sparkSession
    decode_messages(repair_messages(rejected, flights), FLIGHT_MESSAGE, "repaired").write.parquet(f"{folder}/repairs")
    repairs = spark.read.parquet(f"{folder}/repairs")
    repairs.where(~F.col(VALID)).select("partition", "offset", "ts", "value").write.parquet(f"{folder}/quarantine")
    repaired = repairs.where(VALID).select("partition", "offset", "ts", *FLIGHT_COLUMNS)
    publish_values(repaired.select(encode_messages(repaired, FLIGHT_COLUMNS).alias("value")), topic)
    return repaired
