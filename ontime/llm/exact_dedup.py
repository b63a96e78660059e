"""Exact duplicates, found with a two-pass Bloom filter.

The first pass hashes every text and records which hashes may repeat.  In the
second, rows with a hash that is certainly unique pass straight through; only
the others are shuffled and grouped by their full SHA-256 digest.

Texts are equal when they agree after each run of spaces, tabs and line breaks
is replaced by one space; a null text counts as empty.  Of equal texts the row
with the smallest id stays; rows with a null id come last, and of rows that
share the smallest id exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.repeat_filter import bits_for, may_repeat, repeated_bits
from ontime.llm.shared import BLANKS, stored, table, text_or_empty


def text_digest(text: str) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(text_or_empty(text), BLANKS, " "), 256))


def _split(rows: DataFrame, digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``_digest`` is unique for certain, and the others."""
    hashes = digests.select(F.xxhash64("_digest").alias("hash"))
    flagged = rows.withColumn("_maybe", may_repeat(rows, repeated_bits(hashes, bits_for(digests.count())),
                                                   F.xxhash64("_digest")))
    return flagged.where("not _maybe").drop("_maybe"), flagged.where("_maybe").drop("_maybe")


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id`` (the id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``.  Other columns are not read."""
    rows = stored(docs.select(F.col(id_column).alias("_id"), text_digest(text).alias("_digest"))
                  .withColumn("_row", F.monotonically_increasing_id()), "digests")
    unique, maybe = _split(rows, rows)
    # Stored, so that adaptive execution can split the rows of a large group in the join.
    groups = stored(maybe.groupBy("_digest").agg(
        F.min(F.struct(F.isnull("_id").alias("last"), "_id", "_row")).alias("first"), F.count("*").alias("group_size")), "groups")
    shared = maybe.join(groups, "_digest").select(
        "_id", F.col("first._id").alias("keep_id"), "group_size", (F.col("_row") == F.col("first._row")).alias("kept"),
        "_digest")
    alone = unique.select("_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                          F.lit(True).alias("kept"), "_digest")
    return alone.unionByName(shared).select(
        F.col("_id").alias(id_column), "keep_id", "group_size", "kept",
        F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, with the columns of ``docs``.

    Rows are combined within each task before the shuffle, so a text that
    fills much of the table is sent once per task.
    """
    # Whole rows in one column, so that no column of theirs can clash with a helper.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), text_digest(text).alias("_digest"))
    unique, maybe = _split(rows, stored(rows.select("_digest"), "digests"))
    own_id = F.col("_row")[id_column]
    order = F.struct(F.isnull(own_id), own_id, F.xxhash64("_row"))
    first = maybe.groupBy("_digest").agg(F.min_by("_row", order).alias("_row"))
    return unique.select("_row.*").unionByName(first.select("_row.*"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all stored documents."""
    return mark_duplicates(table(spark, folder, "documents"))
