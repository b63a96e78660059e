"""Cleaning of the monthly on-time export.

raw export -> complete rows -> lower-case CLEAN columns -> scope filter
           -> keyed FLIGHT records

All steps are native projections and filters, so Catalyst pushes the scope
and null filters into the Parquet scan and keeps the whole chain in one
code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.columns import departure_hour, flight_date, flight_id, is_complete
from ontime.schemas import CARRIERS, HUB_AIRPORTS, RAW, RAW_COLUMNS

_RAW_TYPES = {f.name: f.dataType.simpleString() for f in RAW.fields}


def raw_is_complete() -> Column:
    """True for a RAW row with no null in any of the 13 columns and no NaN."""
    return is_complete(RAW_COLUMNS, _RAW_TYPES)


def raw_in_scope(airports: Iterable[str] = HUB_AIRPORTS,
                 carriers: Iterable[str] = CARRIERS) -> Column:
    """True when both airports and the carrier are in scope (exact, case-sensitive match)."""
    airports, carriers = list(airports), list(carriers)
    return (F.col("ORIGIN").isin(airports) & F.col("DEST").isin(airports)
            & F.col("CARRIER").isin(carriers))


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop RAW rows with a null or NaN in any column."""
    return raw.where(raw_is_complete())


def normalize_columns(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Rename RAW to the 14 CLEAN columns and add the departure hour; ``keep`` passes columns through."""
    return raw.select(
        F.col("DAY_OF_MONTH").alias("dofM"),
        F.col("DAY_OF_WEEK").alias("dofW"),
        flight_date("FL_DATE").alias("fldate"),
        F.col("CARRIER").alias("carrier"),
        F.col("FL_NUM").alias("flnum"),
        F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("dest"),
        departure_hour("CRS_DEP_TIME").alias("crsdephour"),
        F.col("CRS_DEP_TIME").alias("crsdeptime"),
        F.col("DEP_DELAY_NEW").alias("depdelay"),
        F.col("CRS_ARR_TIME").alias("crsarrtime"),
        F.col("ARR_DELAY_NEW").alias("arrdelay"),
        F.col("CRS_ELAPSED_TIME").alias("crselapsedtime"),
        F.col("DISTANCE").alias("dist"),
        *keep,
    )


def clean_flights(raw: DataFrame, airports: Iterable[str] = HUB_AIRPORTS,
                  carriers: Iterable[str] = CARRIERS, keep: Iterable[str] = ()) -> DataFrame:
    """RAW -> CLEAN: complete rows in scope, renamed, with the departure hour.

    The scope test runs on the RAW columns before the projection so that it
    reaches the Parquet scan as pushed filters.
    """
    kept = raw.where(raw_is_complete() & raw_in_scope(airports, carriers))
    return normalize_columns(kept, keep)


def to_flight_records(clean: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """CLEAN -> FLIGHT: prepend the key; drop day of month, date and flight number."""
    return clean.select(
        flight_id("carrier", "fldate", "origin", "dest", "flnum").alias("_id"),
        F.col("dofW").cast("int").alias("dofW"),
        "carrier", "origin", "dest",
        F.col("crsdephour").cast("int").alias("crsdephour"),
        F.col("crsdeptime").cast("double").alias("crsdeptime"),
        F.col("depdelay").cast("double").alias("depdelay"),
        F.col("crsarrtime").cast("double").alias("crsarrtime"),
        F.col("arrdelay").cast("double").alias("arrdelay"),
        F.col("crselapsedtime").cast("double").alias("crselapsedtime"),
        F.col("dist").cast("double").alias("dist"),
        *keep,
    )


def raw_flight_ids(raw: DataFrame) -> DataFrame:
    """The key of every RAW row, null when a part is missing; the key's parts copied."""
    return raw.select(
        flight_id("CARRIER", flight_date("FL_DATE"), "ORIGIN", "DEST", "FL_NUM").alias("_id"),
        "CARRIER", "FL_DATE", "ORIGIN", "DEST", "FL_NUM",
    )


def cleaning_counts(raw: DataFrame, airports: Iterable[str] = HUB_AIRPORTS,
                    carriers: Iterable[str] = CARRIERS) -> DataFrame:
    """Rows read, complete, and complete and in scope, in one aggregate pass."""
    complete = raw_is_complete()
    return raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(complete).alias("rows_complete"),
        F.count_if(complete & raw_in_scope(airports, carriers)).alias("rows_in_scope"),
    )
