"""Near-duplicate embeddings: k-means cells, blocked cosine products, one representative per group.

Equal vectors are collapsed first and counted.  Spark's k-means with cosine
distance divides the unit vectors into cells.  Each vector belongs to the cell
of its nearest centre and also visits every cell whose boundary is near.  Two
vectors of at least the wanted similarity are ``sqrt(2 - 2 * similarity)`` apart
at most, so if they lie in different cells, one of them is within half that
distance of the boundary between them.  With this margin every pair meets.

A task holds a block of a cell's own vectors and lets the cell's visitors pass by,
comparing them by matrix products in double precision.  It returns one row
per linked vector, never the pairs.

Where vectors fill many dimensions evenly, most of them are near most boundaries,
and the number of comparisons nears that of all pairs.  Cells are therefore
large, so that a vector is sent to few of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.blocks import Groups
from ontime.llm.components import components
from ontime.llm.shared import join_hub, stored, table

SIMILARITY = 0.9
CELL_VECTORS = 4096
MAX_CELLS = 8192
TRAINING_VECTORS = 200_000  # the centres are fitted to about so many vectors, chosen by hash
BLOCK = 4096  # own vectors of a cell that a task holds
PART = 1024  # vectors compared with them at a time


def _cells(nodes: DataFrame, count: int) -> np.ndarray:
    """Unit centres of the cells."""
    step = -(-count // TRAINING_VECTORS)
    sample = nodes.where(F.pmod("a", F.lit(step)) == 0).select(array_to_vector("vector").alias("features"))
    k = min(MAX_CELLS, max(1, count // CELL_VECTORS))
    if k == 1:
        return np.ones((1, 1))
    centres = np.array(KMeans(k=k, distanceMeasure="cosine", initMode="random", maxIter=6, seed=1).fit(sample).clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit rows in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Cells:
    """The centres, and which cells a vector belongs to or visits."""

    def __init__(self, centres: np.ndarray, similarity: float) -> None:
        self.centres, self.margin = centres, np.sqrt(2 - 2 * similarity) / 2

    def near(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.centres.T if len(self.centres) > 1 else np.zeros((len(vectors), 1))

    def reach(self, home: np.ndarray, other: np.ndarray | slice) -> np.ndarray:
        """How much closer to its own centre than to another one a vector may be and still visit that cell."""
        own, others = self.centres[home], self.centres[other]
        products = own @ others.T if isinstance(other, slice) else (own * others).sum(axis=1)
        return self.margin * np.sqrt(np.maximum(2 - 2 * products, 0)) + 1e-7  # more than rounding can take away


def _with_home(nodes: DataFrame, cells) -> DataFrame:
    """Each distinct vector with the cell of its nearest centre."""
    def assign(batches):
        for batch in batches:
            home = [cells.value.near(_matrix(part.column("vector"))).argmax(axis=1) for part in _parts(batch)]
            yield batch.append_column("home", pa.array(np.concatenate(home).astype(np.int32)))

    return nodes.select("node", "copies", "vector").mapInArrow(assign, "node bigint, copies bigint, vector array<float>, home int")


def _parts(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [batch.slice(i, PART) for i in range(0, batch.num_rows, PART)] or [batch]


def _visits(nodes: DataFrame, cells, blocks: np.ndarray) -> DataFrame:
    """A row per vector and block of a cell that it belongs to or visits; ``blocks`` has each cell's number of blocks."""
    def visit(batches):
        for batch in batches:
            for part in _parts(batch):
                home, near = part.column("home").to_numpy(), cells.value.near(_matrix(part.column("vector")))
                gap = near[np.arange(len(home)), home][:, None] - near
                row, cell = np.nonzero(gap <= cells.value.reach(home, slice(None)))
                own = part.column("node").to_numpy() % blocks[home]
                # In its own cell, a vector also visits the blocks before its own, so that two blocks meet once.
                times = np.where(cell == home[row], own[row] + 1, blocks[cell])
                block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, cell = np.repeat(row, times), np.repeat(cell, times)
                visitor = (cell != home[row]) | (block != own[row])
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.astype(np.int32)), pa.array(block.astype(np.int32)), pa.array(visitor), *out.columns],
                    ["cell", "block", "visitor", *out.schema.names])

    return nodes.mapInArrow(visit, "cell int, block int, visitor boolean, node bigint, copies bigint, vector array<float>, home int")


def _connect(groups: Groups, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of all pairs; most are connected after one pair for each member."""
    for x, y in ((i, j), (j, i)):
        _, first = np.unique(y, return_index=True)
        for a, b in zip(x[first].tolist(), y[first].tolist(), strict=True):
            groups.merge(a, b)
    roots = groups.roots()
    apart = roots[i] != roots[j]
    for a, b in set(zip(roots[i[apart]].tolist(), roots[j[apart]].tolist(), strict=True)):
        groups.merge(a, b)


class Block:
    """Own vectors of one cell, with the links found so far."""

    def __init__(self, rows: pa.Table, cells: Cells, similarity: float) -> None:
        self.cells, self.similarity, self.cell = cells, similarity, rows.column("cell")[0].as_py()
        self.node, self.copies = (rows.column(c).to_numpy() for c in ("node", "copies"))
        self.vectors = _matrix(rows.column("vector").combine_chunks())
        self.links, self.groups = np.zeros(len(self.node), np.int64), Groups(len(self.node))
        for start in range(0, len(self.node), PART):
            i, j = np.nonzero(self.vectors[start:start + PART] @ self.vectors.T >= similarity)
            i, j = i[i + start != j] + start, j[i + start != j]
            self.links += np.bincount(i, self.copies[j], len(self.node)).astype(np.int64)
            _connect(self.groups, i, j)

    def visit(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Links of visitors, each with one own vector that it is linked to."""
        node, copies, home = (rows.column(c).to_numpy() for c in ("node", "copies", "home"))
        i, j = np.nonzero(self.vectors @ _matrix(rows.column("vector")).T >= self.similarity)
        # Two vectors that visit each other's cells meet twice; the smaller cell counts.
        other = home[j]
        gap = (self.vectors[i] * (self.cells.centres[self.cell] - self.cells.centres[other])).sum(axis=1)
        twice = (other < self.cell) & (gap <= self.cells.reach(np.full(len(i), self.cell), other))
        i, j = i[~twice], j[~twice]
        self.links += np.bincount(i, copies[j], len(self.node)).astype(np.int64)
        found, first, position = np.unique(j, return_index=True, return_inverse=True)
        _connect(self.groups, i[first][position], i)
        return _linked(node[found], np.bincount(position, self.copies[i], len(found)), self.node[i[first]])

    def own_links(self) -> pa.RecordBatch:
        used = self.links > 0
        return _linked(self.node[used], self.links[used], self.node[self.groups.roots()[used]])


def _linked(node: np.ndarray, links: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links.astype(np.int64)), pa.array(root)], ["node", "links", "root"])


def _compare(cells, similarity: float):
    """Compare rows that come by cell and block, own vectors first."""
    def compare(batches):
        waiting, key, block = [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "block", "visitor")]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in ids], axis=0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
                part, at = batch.slice(start, end - start), (ids[0][start], ids[1][start])
                if at != key:
                    if waiting:
                        block = Block(pa.Table.from_batches(waiting), cells.value, similarity)
                    if block:
                        yield block.own_links()
                    waiting, key, block = [], at, None
                if not ids[2][start]:
                    waiting.append(part)
                    continue
                if waiting:
                    block, waiting = Block(pa.Table.from_batches(waiting), cells.value, similarity), []
                if block:  # else no vector belongs here
                    yield from map(block.visit, _parts(part))
        if waiting:
            block = Block(pa.Table.from_batches(waiting), cells.value, similarity)
        if block:
            yield block.own_links()

    return compare


def link_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: its id, ``n_links`` (other vectors at least this
    similar), ``component_id`` (the smallest id reachable by links) and ``kept``.

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing.  Shorter vectors count as filled up with zeros.  A
    component without any id keeps a null ``component_id``.  Other columns are
    not read.
    """
    value = F.col(vector).cast("array<float>")
    usable = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) &
                        F.exists(value, lambda x: x != 0), F.lit(False))
    length = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    filled = F.when(usable, F.concat(F.transform(value, lambda x: x + F.lit(0.0).cast("float")),
                                     F.array_repeat(F.lit(0.0).cast("float"), F.lit(length) - F.size(value))))
    # Adding zero makes -0.0 equal to 0.0.
    rows = stored(vectors.select(F.col(id_column).alias("id"), filled.alias("vector"))
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("a", F.when(F.isnotnull("vector"), F.xxhash64("vector")))
                  .withColumn("b", F.xxhash64(F.lit(1), "vector")), "vectors")
    nodes = stored(rows.where("vector is not null").groupBy("a", "b").agg(
        F.min("row").alias("node"), F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors")
    count = nodes.count()
    alone = rows.where("a is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if count:
        centres = _cells(nodes, count)
        cells = nodes.sparkSession.sparkContext.broadcast(Cells(centres, similarity))
        homes = stored(_with_home(nodes, cells), "vector-cells")
        blocks = np.ones(len(centres), np.int64)
        for r in homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).collect():
            blocks[r.home] = r.blocks
        place = ["cell", "block"]
        met = stored(_visits(homes, cells, blocks).repartition(4 * int(blocks.sum()), *place).sortWithinPartitions(*place, "visitor")
                     .mapInArrow(_compare(cells, similarity), "node bigint, links bigint, root bigint"), "vector-links")
        roots = components(met.select("node", "root"))
        known = (nodes.drop("vector").join(met.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                 .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        smallest = known.groupBy("root").agg(F.min("id").alias("component_id"))
        known = stored(join_hub(known, smallest, "root").select("a", "b", "component_id",
                                                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
                       "vector-groups")
        alone = alone.unionByName(rows.where("a is not null").join(known, ["a", "b"]).select("id", "n_links", "component_id"))
    return alone.select(F.col("id").alias(id_column), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all stored embeddings."""
    return link_embeddings(table(spark, folder, "embeddings"))
