"""Hard negatives for contrastive training, found by a vertical scan of the embeddings.

For each anchor, its positives are the most similar rows of its own label.  For
each positive, the hard negatives are the most similar rows of other labels whose
score is close below the positive's.

A task turns its vectors into columns, one per dimension, and reads them in
the order of the anchor's largest components.  After some dimensions, the
smallest and largest values of the unread columns bound what is still to come,
so most rows are ruled out before their score is complete.  What is left has
exact scores.  Anchors are sent to the tasks in blocks of limited size, and a
task returns a few rows per anchor, so no pairs of rows are ever stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.shared import stored

SCALE = 256  # components are rounded down to multiples of 1/256, so that scores are exact whole numbers
LARGEST = 1 << 17  # rows with a component beyond this take no part: their scores could pass 64 bits
POSITIVES, NEGATIVES = 5, 5
CLOSEST, FARTHEST = 100, 80  # a negative's score in per cent of the positive's
ANCHORS = 8192  # sent to the tasks at a time
ROWS = 32768  # compared with an anchor at a time
DIMENSIONS = 16  # read between two looks at the bounds


def _best(score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores; of equal ones, the smaller ids come first."""
    if len(score) > 4 * count:
        least = np.partition(score, -count)[-count]
        near = np.flatnonzero(score >= least)
        return near[np.lexsort((ids[near], -score[near]))[:count]]
    return np.lexsort((ids, -score))[:count]


class Columns:
    """A block of rows by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.values = ids, labels, np.ascontiguousarray(vectors.T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, windows: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best ``count`` rows within each window of scores, among the rows that are ``alive``."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        rest_low, rest_high = (np.r_[np.cumsum(e[::-1])[::-1], 0] for e in (ends.min(axis=0), ends.max(axis=0)))
        rows = np.flatnonzero(alive)
        score = np.zeros(len(rows), anchor.dtype)
        for start in range(0, len(order), DIMENSIONS):
            read = order[start:start + DIMENSIONS]
            score += anchor[read] @ self.values[np.ix_(read, rows)]
            done = min(start + DIMENSIONS, len(order))
            low, high = score + rest_low[done], score + rest_high[done]
            needed = np.zeros(len(rows), bool)
            for least, most in windows:
                possible = (high >= least) & (low <= most)
                certain = low[(low >= least) & (high <= most)]
                if len(certain) >= count:
                    possible &= high >= np.partition(certain, -count)[-count]
                needed |= possible
            if not needed.all():
                rows, score = rows[needed], score[needed]
        found = []
        for least, most in windows:
            inside = np.flatnonzero((score >= least) & (score <= most))
            top = inside[_best(score[inside], self.ids[rows[inside]], count)]
            found.append((self.ids[rows[top]], score[top]))
        return found


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _blocks(batches: Iterator[pa.RecordBatch], width: int, dtype: type) -> Iterator[Columns]:
    waiting, rows = [], 0
    for batch in batches:
        for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
            if rows + part.num_rows > ROWS:
                yield _columns(waiting, width, dtype)
                waiting, rows = [], 0
            waiting.append(part)
            rows += part.num_rows
    if rows:
        yield _columns(waiting, width, dtype)


def _columns(batches: list[pa.RecordBatch], width: int, dtype: type) -> Columns:
    block = pa.Table.from_batches(batches).combine_chunks()
    return Columns(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"].combine_chunks(), width, dtype))


def _search(rows: DataFrame, anchors: pa.Table, windows: list[np.ndarray], same_label: bool, count: int, width: int,
            exact_doubles: bool) -> DataFrame:
    """The best rows for each anchor and window: ``anchor_id``, ``window``, ``id``, ``score``."""
    dtype = np.float64 if exact_doubles else np.int64
    shared = rows.sparkSession.sparkContext.broadcast(
        (anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"].combine_chunks(), width, dtype), windows))

    def search(batches):
        ids, labels, vectors, wanted = shared.value
        best = {}
        for block in _blocks(batches, width, dtype):
            for a in range(len(ids)):
                if not len(wanted[a]):
                    continue
                same = block.labels == labels[a]
                found = block.scan(vectors[a], same & (block.ids != ids[a]) if same_label else ~same, wanted[a], count)
                for w, (found_ids, score) in enumerate(found):
                    if (a, w) in best:
                        found_ids, score = (np.concatenate(x) for x in zip(best[a, w], (found_ids, score), strict=True))
                        top = _best(score, found_ids, count)
                        found_ids, score = found_ids[top], score[top]
                    if len(found_ids):
                        best[a, w] = found_ids, score
        if best:
            sizes = [len(found) for found, _ in best.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([ids[a] for a, _ in best], sizes)), pa.array(np.repeat([w for _, w in best], sizes).astype(np.int32)),
                 pa.array(np.concatenate([x for x, _ in best.values()])),
                 pa.array(np.concatenate([s for _, s in best.values()]).astype(np.int64))],
                ["anchor_id", "window", "id", "score"])

    found = rows.mapInArrow(search, "anchor_id bigint, window int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchor: str = "vec_id % 100 = 0", id_column: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """Hard negatives for the rows that meet the condition ``anchor``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Scores are inner products of
    the components in steps of 1/256; of equal scores the smaller id comes first.

    Rows with a null id, label or vector, and those with a null, non-finite or
    huge component take no part.  Of rows with the same id, the one with the
    smallest label and vector counts.  Short vectors count as filled up with
    zeros.  An anchor without positives or without negatives gives no rows.
    """
    value = F.col(vector).cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = stored(vectors.where(F.isnotnull(id_column) & F.isnotnull(label) & usable)
                  .select(F.col(id_column).cast("long").alias("id"), F.expr(anchor).alias("anchor"),
                          F.struct(F.col(label).cast("long").alias("label"),
                                   F.transform(value, lambda x: F.floor(x * SCALE).cast("long")).alias("vector")).alias("row"))
                  .groupBy("id").agg(F.max("anchor").alias("anchor"), F.min("row").alias("row")).select("id", "anchor", "row.*"), "mining-vectors")
    found = rows.agg(F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width"),
                     F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("peak")).first()
    width = found.width or 0
    exact = (found.peak or 0) ** 2 * width < 1 << 53
    chosen, blocks = rows.where("anchor").drop("anchor"), -(-found.anchors // ANCHORS)
    results = []
    for block in range(blocks):  # each pass compares all rows with one block of anchors
        anchors = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        everything = [np.array([[-np.inf, np.inf]])] * anchors.num_rows
        search = rows.select("id", "label", "vector")
        positives = _search(search, anchors, everything, True, POSITIVES, width, exact).toArrow().to_pylist()
        scores: dict[int, list[tuple[int, int]]] = {}
        for p in sorted(positives, key=lambda p: p["rank"]):
            scores.setdefault(p["anchor_id"], []).append((p["id"], p["score"]))
        windows = [np.array([[-(-FARTHEST * s // 100), CLOSEST * s // 100] for _, s in scores.get(a, [])]).reshape(-1, 2)
                   for a in anchors["id"].to_pylist()]
        negatives = _search(search, anchors, windows, False, NEGATIVES, width, exact)
        pairs = search.sparkSession.createDataFrame(
            [(a, w, i, s) for a, own in scores.items() for w, (i, s) in enumerate(own)],
            "anchor_id bigint, window int, positive_id bigint, positive_score bigint")
        results.append(stored(negatives.join(pairs, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    if not results:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionByName(part)
    return whole
