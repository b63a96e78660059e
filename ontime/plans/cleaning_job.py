"""The cleaning jobs: raw export -> cleaned JSON lines -> keyed flight JSON lines.

Each job writes to a new folder and fails if it exists, so a rerun never
mixes two runs' output.  The cleaning job reports how many rows it read,
how many were complete and how many were in scope; the counts are gathered
by ``observe`` during the single write, with no extra pass over the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ontime.operators import cleaning
from ontime.schemas import CARRIERS, CLEAN, FLIGHT, HUB_AIRPORTS
from ontime.sources.files import scan_json, write_json

log = logging.getLogger("ontime.cleaning")


@dataclass(frozen=True)
class CleaningReport:
    path: str
    rows_read: int
    rows_complete: int
    rows_in_scope: int


def clean_to_json(raw: DataFrame, out_path: str, airports=HUB_AIRPORTS,
                  carriers=CARRIERS) -> CleaningReport:
    """Clean a RAW export and write it as JSON lines to a new folder."""
    read_obs, complete_obs, scope_obs = (Observation("rows_read"), Observation("rows_complete"),
                                         Observation("rows_in_scope"))
    counted = raw.observe(read_obs, F.count(F.lit(1)).alias("n"))
    complete = cleaning.drop_incomplete(counted).observe(complete_obs, F.count(F.lit(1)).alias("n"))
    scoped = complete.where(cleaning.raw_in_scope(airports, carriers)).observe(
        scope_obs, F.count(F.lit(1)).alias("n"))
    write_json(cleaning.normalize_columns(scoped), out_path)
    report = CleaningReport(out_path, read_obs.get["n"], complete_obs.get["n"], scope_obs.get["n"])
    log.info("cleaned %s: %d rows read, %d complete, %d in scope", out_path, report.rows_read,
             report.rows_complete, report.rows_in_scope)
    return report


def key_json(spark: SparkSession, clean_path: str, out_path: str) -> str:
    """Read cleaned JSON with the CLEAN schema, add keys and write FLIGHT JSON lines to a new folder."""
    write_json(cleaning.to_flight_records(scan_json(spark, clean_path, CLEAN)), out_path)
    return out_path


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return scan_json(spark, path, CLEAN)


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    return scan_json(spark, path, FLIGHT)
