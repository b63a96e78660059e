"""Repeatable stratified sampling and fold assignment.

``DataFrame.sampleBy`` draws per row from a generator seeded per partition,
so its result changes when the input is partitioned differently.  Here each
row's draw is a hash of its content and a seed: the same rows give the same
sample on any cluster and partitioning, identical rows are decided together,
and the work is a narrow filter with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.columns import delay_class

_BUCKETS = 1 << 30


def content_uniform(df: DataFrame, seed: int, columns: list[str] | None = None) -> Column:
    """A number in [0, 1) drawn from the row's content and ``seed``."""
    cols = [F.col(c) for c in (columns or df.columns)]
    return F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(_BUCKETS)).cast("double") / F.lit(float(_BUCKETS))


def stratified_sample(df: DataFrame, fractions: Mapping[float, float] | None = None, seed: int = 36,
                      label: str = "delayed", source: str = "depdelay") -> DataFrame:
    """Keep each row with the probability of its delay class; add the class as ``label``.

    Default fractions keep every delayed flight and 29% of on-time flights.
    Rows whose class has no fraction (a null delay) are dropped.
    """
    fractions = dict(fractions or {0.0: 0.29, 1.0: 1.0})
    columns = list(df.columns)
    u = content_uniform(df, seed, columns)
    labelled = df.withColumn(label, delay_class(source))
    keep = F.lit(False)
    for cls, frac in fractions.items():
        keep = keep | ((F.col(label) == F.lit(float(cls))) & (u < F.lit(float(frac))))
    return labelled.where(keep)


def with_folds(df: DataFrame, folds: int = 3, seed: int = 7, out: str = "fold",
               columns: list[str] | None = None) -> DataFrame:
    """Add a fold number in [0, folds) drawn from the row's content."""
    cols = [F.col(c) for c in (columns or df.columns)]
    return df.withColumn(out, F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(int(folds))).cast("int"))
