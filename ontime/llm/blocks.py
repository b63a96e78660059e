"""Comparing all members of a group in tasks of bounded size.

A group is cut into blocks, and each pair of blocks is a task of its own, so a
group that holds much of the table spreads over many tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.shared import stored


def with_block_pairs(rows: DataFrame, group: str, node: str | Column, size: int, counts: DataFrame | None = None,
                     load: Column | None = None) -> DataFrame:
    """Repeat each row for every pair of blocks that it takes part in.

    Adds ``_low`` and ``_high``, the pair's blocks, and ``_block``, the row's
    own.  Groups of up to ``size`` rows have one block.  The result is dealt out
    by group and pair; otherwise Spark could keep all pairs of a large group in
    the task that joined its count.

    ``load`` is a row's share of a block that is full with ``size`` rows of load
    1; by default every row counts as 1.  Where a row stands for several
    members, ``counts`` has the ``members`` of each group instead.  Only groups
    with several blocks are stored and joined: while they are few, Spark sees
    their size and broadcasts them, so that ``rows`` are shuffled only once.
    """
    if counts is None:
        counts = rows.groupBy(group).agg(F.sum(F.lit(1) if load is None else load).alias("members"))
    large = counts.select(group, F.ceil(F.col("members") / size).cast("int").alias("_blocks")).where("_blocks > 1")
    return (rows.join(stored(large, "large-groups"), group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
            .withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), node), "_blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("_low", F.least("_block", "_other")).withColumn("_high", F.greatest("_block", "_other"))
            .drop("_blocks", "_other").repartition(group, "_low", "_high"))


class Groups:
    """Merges numbered members; each group is known by its smallest member."""

    def __init__(self, count: int) -> None:
        self.root = np.arange(count)

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return int(i)

    def merge(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.root[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        while (above := self.root[self.root] != self.root).any():
            self.root[above] = self.root[self.root[above]]
        return self.root
