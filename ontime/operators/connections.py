"""Connections between flights of one airline, and how many of them late arrivals broke."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.operators.cleaning import drop_incomplete

_DAY = 24 * 60


def _minutes(hhmm: str) -> Column:
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def missed_connections(raw: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport and carrier of a RAW export: connections, those missed, and their share.

    A connection is a flight and a later one of the same carrier from where the
    first lands, but not back to where it came from, that leaves ``shortest`` to
    ``longest`` minutes after the scheduled arrival.  It is missed if the first
    really lands after the second has left.  Incomplete rows are left out, and
    repeated rows count once.

    Times are cut into blocks as long as the allowed wait, so a flight meets only
    the departures of two blocks.  Flights that agree in route and times are
    compared once and counted by their number.
    """
    flights = drop_incomplete(raw).distinct()
    midnight = F.unix_date("FL_DATE").cast("long") * _DAY
    leaves = midnight + _minutes("CRS_DEP_TIME")
    lands = midnight + _minutes("CRS_ARR_TIME") + F.when(F.col("CRS_ARR_TIME") < F.col("CRS_DEP_TIME"), _DAY).otherwise(0)

    def block(minute: Column) -> Column:
        return F.floor(minute / (longest - shortest + 1))

    arrivals = (flights.groupBy(F.col("CARRIER").alias("carrier"), F.col("DEST").alias("airport"), F.col("ORIGIN").alias("came_from"),
                                lands.alias("lands"), (lands + F.col("ARR_DELAY_NEW")).alias("landed"))
                .agg(F.count(F.lit(1)).alias("arrivals"))
                .withColumn("block", F.explode(F.sequence(block(F.col("lands") + shortest), block(F.col("lands") + longest)))))
    departures = (flights.groupBy(F.col("CARRIER").alias("carrier"), F.col("ORIGIN").alias("airport"), F.col("DEST").alias("goes_to"),
                                  leaves.alias("leaves"), (leaves + F.col("DEP_DELAY_NEW")).alias("left"))
                  .agg(F.count(F.lit(1)).alias("departures")).withColumn("block", block(F.col("leaves"))))
    pairs = arrivals.join(departures, ["carrier", "airport", "block"]).where(
        (F.col("goes_to") != F.col("came_from")) & (F.col("leaves") - F.col("lands")).between(shortest, longest))
    number = F.col("arrivals") * F.col("departures")
    return (pairs.groupBy("airport", "carrier")
            .agg(F.sum(number).alias("connections"), F.sum(F.when(F.col("landed") > F.col("left"), number).otherwise(0)).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("connections")))
