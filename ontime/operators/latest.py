"""Latest row per key.

``max_by`` over a struct of the ordering columns is an aggregate, so Spark
combines rows of the same key inside each task before the shuffle: a key
repeated millions of times (a replayed or re-scored flight, a hot key) sends
one row per task across the network, never a whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple; returns ``columns``.

    Rows whose key is null are dropped: they cannot be addressed.
    """
    columns = list(columns or [c for c in df.columns if c not in order])
    payload = [c for c in columns if c != key]
    latest = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest")))
    return latest.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in columns])


def replace_keys(base: DataFrame, latest: DataFrame, key: str, columns: Sequence[str],
                 broadcast_keys: bool = False) -> DataFrame:
    """``base`` rows whose key is not in ``latest``, plus all of ``latest`` (both one row per key).

    The base is never shuffled for an aggregate: it is only filtered by a
    left-anti join on the replaced keys.  Pass ``broadcast_keys`` only when
    the size of ``latest`` has been checked; otherwise Spark chooses the join
    (adaptive execution broadcasts a side that turns out small).
    """
    columns = list(columns)
    keys = latest.select(key)
    if broadcast_keys:
        keys = F.broadcast(keys)
    kept = base.join(keys, on=key, how="left_anti")
    return kept.select(*columns).unionByName(latest.select(*columns))


def merge_by_order(base: DataFrame, latest: DataFrame, key: str, order: Sequence[str],
                   columns: Sequence[str], broadcast_keys: bool = False) -> DataFrame:
    """Per key, the row of ``base`` or ``latest`` with the greatest ``order``.

    Both inputs hold one row per key and carry the ``order`` columns; a base
    row whose order is null is older than any ordered row.  Only the base rows
    whose key ``latest`` touches are compared (found by a semi join, the rest
    kept by an anti join), so the base is scanned but never shuffled for an
    aggregate.  Returns ``columns`` followed by ``order``.
    """
    columns, order = list(columns), list(order)
    stored = columns + [c for c in order if c not in columns]
    keys = latest.select(key)
    if broadcast_keys:
        keys = F.broadcast(keys)
    untouched = base.join(keys, on=key, how="left_anti").select(*stored)
    touched = base.join(keys, on=key, how="left_semi")
    both = (touched.select(*stored, F.col(order[0]).isNotNull().alias("_ordered"))
            .unionByName(latest.select(*stored, F.lit(True).alias("_ordered"))))
    winners = latest_per_key(both, key, ("_ordered", *order), stored)
    return untouched.unionByName(winners)
