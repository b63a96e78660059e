"""Helpers shared by the corpus operators: reading tables and keeping intermediate results."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.session import fresh_path

# A word is a run of characters other than a space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def _bytes(size: str) -> int:
    """A size setting such as ``64m`` in bytes."""
    number = size.lower().rstrip("b")
    return int(number) if number[-1].isdigit() else int(number[:-1]) << 10 * ("kmgt".index(number[-1]) + 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table.

    Its rows hold whole texts, so this also lowers the session's limit for
    Arrow batches: at Spark's own limit, the batches that a task holds on both
    sides of a Python function take hundreds of megabytes.
    """
    if _bytes(spark.conf.get(BATCH_SETTING)) > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    This computes an intermediate result once and cuts its lineage; a lost
    executor costs a reread of shared files, not the work that made them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_hub(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with a summary that has one row for each value of the bigint ``key``.

    One value may hold much of ``rows``.  Adaptive execution splits such a
    partition only where the join itself shuffles both sides, and an aggregate
    by the same key needs no shuffle of its own.  Joining on the key's
    complement makes Spark shuffle both.
    """
    summary = summary.withColumn("_complement", F.bitwise_not(key)).drop(key)
    return rows.join(summary, F.bitwise_not(rows[key]) == summary["_complement"]).drop("_complement")


def unused(name: str, df: DataFrame) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


_KEPT: dict = {}


def release_memory() -> None:
    """Hand memory that this worker has freed back to the system; both Arrow and the C library hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # in the GNU C library only
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, after which the worker waits for its next task without the memory of this one."""
    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return run_and_release


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What an operator's tasks keep in a Python worker, made when first needed.

    A worker serves one operator after another.  It keeps the tables of the
    latest one only, so those of earlier steps don't add up.
    """
    if key not in _KEPT:
        _KEPT.clear()
        release_memory()
        _KEPT[key] = make()
    return _KEPT[key]


def text_or_empty(column: str):
    return F.coalesce(F.col(column), F.lit(""))
