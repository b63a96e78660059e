"""Mixing sources to target weights, in whole documents.

Each source is divided into blocks of documents by a hash.  A source whose
target is r times its size is taken whole floor(r) times; the rest comes from
randomly ordered blocks until its words are used up, where the last block is
taken document by document.  How many of a source's blocks each output shard
gets is drawn by a splitting tree: the counts are divided between two halves of
the shards by a multivariate hypergeometric draw, and each half again, so
every block is used exactly as often as planned.  Each shard then takes the
next blocks in the source's random order and shuffles its documents.

The plan has one row per block; its size is bounded by ``MAX_BLOCKS`` and the
number of sources.  All draws come from a fixed seed and hashes, so reruns
agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.shared import WORD, stored, table, text_or_empty

WEIGHTS = (5.0, 2.0, 1.0)  # given to the sources in code-point order, again and again
MAX_REPEATS = 3
BLOCK_DOCUMENTS = 64
MAX_BLOCKS = 1 << 13
EXTRAS = 16  # single documents that a source may take beyond the hash limit in its last block


def targets(sizes: Sequence[int], weights: Sequence[float], repeats: int = MAX_REPEATS) -> list[float]:
    """Shares of the total size by weight, none above ``repeats`` times its source; the excess is shared again."""
    found, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = sum(sizes) - sum(found[i] for i in range(len(sizes)) if i not in open_)
        total = sum(weights[i] for i in open_)
        for i in open_:
            found[i] = left * weights[i] / total
        over = {i for i in open_ if found[i] > repeats * sizes[i]}
        if not over:
            break
        for i in over:
            found[i] = float(repeats * sizes[i])
        open_ -= over
    return found


def split_counts(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Divide exact counts per source among shards at random; one row per shard."""
    if shards == 1:
        return counts[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(counts, int(counts.sum()) * half // shards, method="marginals")
    return np.vstack([split_counts(left, half, rng), split_counts(counts - left, shards - half, rng)])


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    """Which documents of a source's last block come nearest to the words still wanted.

    In hash order: all up to a limit, then single ones that still fit, then one
    that overshoots by less than would be missing.
    """
    sizes = group.groupby("key")["size"].sum().sort_index()
    left = float(group["wanted"].iloc[0])
    n = int(np.searchsorted(np.cumsum(sizes.to_numpy()), left, side="right"))
    limit = int(sizes.index[n - 1]) if n else None
    left -= float(sizes.iloc[:n].sum())
    rest, extras = sizes.iloc[n:], []
    for key, size in rest.items():
        if size <= left and len(extras) < EXTRAS:
            extras.append(int(key))
            left -= size
    others = rest[~rest.index.isin(extras) & (rest > 0)]
    if len(others) and abs(others - left).min() < left:
        extras.append(int(abs(others - left).idxmin()))
    return pd.DataFrame({"number": [group["number"].iloc[0]], "limit": pd.array([limit], "Int64"), "extras": [extras]})


def _draw(docs: DataFrame, weights: Sequence[float], shards: int | None, seed: int, id_column: str, text: str,
          source: str) -> DataFrame:
    """Each row of ``docs`` as ``_row``, with its id and the columns that ``draw_documents`` adds."""
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rng = np.random.default_rng(seed)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col(id_column).alias("_id"),
                       F.col(source).alias("_source"), F.xxhash64(F.lit(seed), id_column, text).alias("_key"),
                       F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long").alias("size"))
    sizes = stored(rows.select("_source", "_key", "size"), "sizes")

    found = sizes.groupBy("_source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r._source is None, r._source or ""))
    if not found:
        return rows.select("_row", "_id", "size",
                           F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                           F.array().cast("array<int>").alias("draws"))
    aims = targets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))])
    per_block = max(BLOCK_DOCUMENTS, sum(r.rows for r in found) / MAX_BLOCKS)
    info = F.broadcast(spark.createDataFrame(
        [(i, r._source, math.ceil(r.rows / per_block), r["size"], aim) for i, (r, aim) in enumerate(zip(found, aims, strict=True))],
        "number int, _name string, blocks int, source_size bigint, target double"))

    def with_block(df: DataFrame) -> DataFrame:
        return (df.join(info, F.col("_source").eqNullSafe(F.col("_name")))
                .withColumn("block", F.pmod("_key", "blocks").cast("int")))

    words = [np.zeros(math.ceil(r.rows / per_block)) for r in found]
    for r in with_block(sizes).groupBy("number", "block").agg(F.sum("size").alias("size")).collect():
        words[r.number][r.block] = r["size"]

    sequences, edges = [], []  # per source: its blocks in the order they are drawn; its last block and the words wanted of it
    for number, (size, aim) in enumerate(zip(words, aims, strict=True)):
        whole, left = divmod(aim, size.sum()) if size.sum() else (0, 0)
        order = [rng.permutation(len(size)) for _ in range(int(whole) + 1)]
        fits = int(np.searchsorted(np.cumsum(size[order[-1]]), left, side="right")) if left else 0
        if left and fits < len(size):
            edges.append((number, int(order[-1][fits]), float(left - size[order[-1][:fits]].sum())))
            fits += 1
        sequences.append(np.concatenate([*order[:-1], order[-1][:fits]]).astype(int))

    wanted = F.broadcast(spark.createDataFrame(edges, "number int, block int, wanted double"))
    last = {r.number: r for r in with_block(sizes).join(wanted, ["number", "block"])
            .select("number", F.col("_key").alias("key"), "size", "wanted")
            .groupBy("number").applyInPandas(_fit, "number int, limit bigint, extras array<bigint>").collect()}

    quotas = split_counts(np.array([len(s) for s in sequences]), shards, rng)
    plan: dict[tuple[int, int], list] = {(n, b): [n, b, [], None, None, []] for n, size in enumerate(words) for b in range(len(size))}
    for number, sequence in enumerate(sequences):
        shard_of = np.repeat(np.arange(shards), quotas[:, number]).tolist()
        for place, (block, shard) in enumerate(zip(sequence.tolist(), shard_of, strict=True)):
            entry = plan[number, block]
            if number in last and place == len(sequence) - 1:
                entry[3:] = shard, last[number].limit, last[number].extras
            else:
                entry[2].append(shard)
    blocks = F.broadcast(spark.createDataFrame(
        [tuple(e) for e in plan.values()],
        "number int, block int, draws array<int>, last_shard int, last_limit bigint, last_extras array<bigint>"))
    in_last = F.coalesce(F.col("_key") <= F.col("last_limit"), F.lit(False)) | F.array_contains("last_extras", F.col("_key"))
    return (with_block(rows).join(blocks, ["number", "block"])
            .withColumn("draws", F.when(F.col("last_shard").isNotNull() & in_last,
                                        F.concat("draws", F.array("last_shard"))).otherwise(F.col("draws")))
            .select("_row", "_id", "size", "source_size", "target", "draws"))


def draw_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int | None = None, seed: int = 7,
                   id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The columns of ``docs`` with ``size`` (words), ``source_size``, ``target``
    and ``draws``: the output shard of each copy of the row that the mix takes.

    A null text has no words; a null source is a source of its own, the last
    one.  Rows without words follow their block and add nothing.  Rows that
    repeat both id and text are taken or left together.  New columns replace
    input columns of the same name.
    """
    new = ["size", "source_size", "target", "draws"]
    return (_draw(docs, weights, shards, seed, id_column, text, source)
            .select(*(F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c not in new), *new))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int | None = None, seed: int = 7,
                  id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed rows with the columns of ``docs``: repeated or left out as drawn,
    one partition per output shard, in random order within it."""
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_draw(docs, weights, shards, seed, id_column, text, source)
            .select("_row", "_id", F.posexplode("draws").alias("_copy", "_shard"))
            .repartitionById(shards, F.col("_shard"))
            .sortWithinPartitions("_shard", F.xxhash64(F.lit(seed), "_id", "_copy")).select("_row.*"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each stored document, in words."""
    return draw_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "draws")
