"""Balanced shards that keep linked documents together.

Documents that share a link key (here: the same text) are neighbours.  They
start in shards chosen by hash.  In each round of label propagation, every link
key finds the shard that holds most of its bytes, and its documents elsewhere
move there as far as that shard's quota allows.  Documents without neighbours
then fill the shards up to equal sizes, in hash buckets dealt out from the
largest to the smallest.

Only counts per shard and bucket reach the driver; their number is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontime.llm.shared import stored, table, text_or_empty

SHARDS = 8
ROUNDS = 6
BUCKETS = 256  # of link keys that move together or not at all
FILL_BUCKETS = 8192


def _propagate(linked: DataFrame, shards: int, quota: float) -> DataFrame:
    """Move linked rows (row, link, size) towards their neighbours' shards; adds ``shard``."""
    state = stored(linked.withColumn("shard", F.pmod(F.xxhash64(F.lit("start"), "row"), F.lit(shards)).cast("int")), "shards")
    for _ in range(ROUNDS):
        held = state.groupBy("link", "shard").agg(F.sum("size").alias("size"))
        best = stored(held.groupBy("link").agg(F.max_by("shard", F.struct("size", -F.col("shard"))).alias("best")), "shard-votes")
        wish = (state.join(best, "link").withColumn("moves", F.col("best") != F.col("shard"))
                .withColumn("bucket", F.pmod(F.xxhash64(F.lit("bucket"), "link"), F.lit(BUCKETS)).cast("int")))
        load = {r.shard: r["size"] for r in state.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
        room = {s: max(0.0, quota - load.get(s, 0)) for s in range(shards)}
        # Whole buckets move while there is room; of the first that doesn't fit, a share of its rows.
        limits, moved = {}, False
        for r in wish.where("moves").groupBy("best", "bucket").agg(F.sum("size").alias("size")).orderBy("best", "bucket").collect():
            share = min(1.0, room[r.best] / r["size"])
            room[r.best] -= share * r["size"]
            limits[r.best, r.bucket] = share
            moved |= share > 0.001
        if not moved:
            break
        share = F.broadcast(state.sparkSession.createDataFrame([(*k, v) for k, v in limits.items()], "best int, bucket int, share double"))
        draw = F.pmod(F.xxhash64(F.lit("share"), "row"), F.lit(1_000_000)) / 1_000_000
        goes = F.col("moves") & (draw < F.coalesce("share", F.lit(0.0)))
        state = stored(wish.join(share, ["best", "bucket"], "left").withColumn("shard", F.when(goes, F.col("best")).otherwise(F.col("shard")))
                       .select(*state.columns), "shards")
    return state


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` (UTF-8 bytes of the text plus
    one), ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, without gaps).

    The shards' sizes are near equal, and equal texts share a shard as far as
    that allows.  A null text counts as empty.  Repeated rows are placed one by
    one.  Other columns are not read.
    """
    data = text_or_empty(text).cast("binary")
    rows = stored(docs.select(F.col(id_column).alias("id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                              F.crc32(data).alias("text_crc32"), F.xxhash64(data, F.crc32(data)).alias("link"))
                  .withColumn("row", F.monotonically_increasing_id()), "sized")
    groups = stored(rows.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link"), "linked")
    total = rows.agg(F.sum("size")).first()[0] or 0
    placed = _propagate(rows.join(groups, "link", "left_semi"), shards, total / shards)

    # A row alone has no neighbours to follow and goes where room is left.
    free = (rows.join(groups, "link", "left_anti")
            .withColumn("bucket", F.pmod(F.xxhash64(F.lit("fill"), "row"), F.lit(FILL_BUCKETS)).cast("int")))
    load = dict.fromkeys(range(shards), 0) | {r.shard: r["size"] for r in placed.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    home = []
    for r in sorted(free.groupBy("bucket").agg(F.sum("size").alias("size")).collect(), key=lambda r: (-r["size"], r.bucket)):
        shard = min(load, key=lambda s: (load[s], s))
        load[shard] += r["size"]
        home.append((r.bucket, shard))
    homes = F.broadcast(docs.sparkSession.createDataFrame(home, "bucket int, shard int"))
    every = stored(placed.unionByName(free.join(homes, "bucket").select(*placed.columns)), "placed")

    # Numbers within a shard: within each input partition first, then the partitions one after another.
    every = every.withColumn("part", F.shiftright("row", 33))
    in_part = Window.partitionBy("shard", "part").orderBy("row")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (every.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (every.withColumn("place", F.row_number().over(in_part) - 1).join(before, ["shard", "part"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents in eight shards of near-equal bytes, equal texts together."""
    return assign_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
