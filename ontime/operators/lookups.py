"""Lookups over the keyed table of scored flights.

"Late" means predicted late (``pred_dtree = 1.0``).  Matching is exact and
case-sensitive.  Equality and prefix conditions reach the Parquet scan as
pushed filters; on a table laid out by origin (``cluster_table``) an origin
condition also prunes whole directories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _late(pred: str = "pred_dtree") -> Column:
    return F.col(pred) == F.lit(1.0)


def find_by_origin(df: DataFrame, origin: str = "ATL") -> DataFrame:
    """Flights leaving ``origin``: _id, origin, dest, pred_dtree."""
    return df.where(F.col("origin") == F.lit(origin)).select("_id", "origin", "dest", "pred_dtree")


def find_late_by_airport(df: DataFrame, code: str = "ATL") -> DataFrame:
    """Late flights whose key mentions ``code`` anywhere (either end): _id, pred_dtree."""
    return df.where(_late() & F.col("_id").contains(F.lit(code))).select("_id", "pred_dtree")


def find_late_by_route(df: DataFrame, origin: str = "SFO", dest: str = "DEN") -> DataFrame:
    """Late flights whose key matches ``%origin_dest%``, where ``_`` is any one character."""
    pattern = f"%{origin}_{dest}%"
    return (df.where(_late() & F.col("_id").like(pattern))
            .select("_id", "pred_dtree", "dofW", "crsdephour"))


def find_late_by_carrier(df: DataFrame, carrier: str = "AA") -> DataFrame:
    """Late flights whose key starts with the carrier code."""
    return (df.where(_late() & F.col("_id").startswith(F.lit(carrier)))
            .select("_id", "pred_dtree", "dofW", "crsdephour"))


def find_late_by_origin(df: DataFrame, origin: str = "ATL") -> DataFrame:
    """Late flights leaving ``origin``: _id, pred_dtree."""
    return df.where(_late() & (F.col("origin") == F.lit(origin))).select("_id", "pred_dtree")


def find_late_by_prefix_and_day(df: DataFrame, prefix: str = "A", dow: int = 6) -> DataFrame:
    """Late flights from origins starting with ``prefix`` on weekday ``dow``."""
    return (df.where(_late() & F.col("origin").startswith(F.lit(prefix))
                     & (F.col("dofW") == F.lit(int(dow))))
            .select("_id", "pred_dtree", "dofW", "crsdephour"))
