"""A quality classifier over whole documents.

Numbers that describe a text (shares of kinds of characters, words and lines)
feed gradient-boosted trees, trained by Spark on histograms of the labelled
documents.  For scoring, the nodes of all trees are laid out in flat arrays,
and each batch of documents walks them together in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.shared import kept, releasing, stored, table
from ontime.session import fresh_path

TREES, DEPTH, STEP = 25, 4, 0.25
THRESHOLD = 0.3
FOLDS = 5  # fold 0 is held out
MAX_TRAINING_ROWS = 200_000

# Kinds of bytes whose shares are counted; bytes of 128 and above belong to letters beyond ASCII.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:?'\"-()",
         b"!", b"|/\\_=+", b"#$%&*@^~", b"<>{}[]`", bytes(range(128, 256))]
_KIND = np.full(256, len(KINDS), np.uint8)
for _i, _kind in enumerate(KINDS):
    _KIND[list(_kind)] = _i


def statistics(text: str) -> list[float]:
    """Numbers that describe a whole text; all defined for an empty one."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND[data], minlength=len(KINDS) + 1) / max(1, len(data))
    words, lines = text.split(), text.splitlines()
    n, distinct = max(1, len(words)), set(words)
    return [*kinds, float(np.log1p(len(data))), float(np.log1p(len(words))), float(np.log1p(len(lines))),
            sum(map(len, words)) / n, len(distinct) / n, len(distinct) / n ** 0.7, sum(map(len, distinct)) / max(1, len(distinct)),
            len(set(lines)) / max(1, len(lines)), max(map(len, lines), default=0) / max(1, len(text)),
            sum(map(str.isalpha, distinct)) / max(1, len(distinct)), sum(map(str.istitle, distinct)) / max(1, len(distinct)),
            sum(map(str.isupper, distinct)) / max(1, len(distinct))]


def with_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and ``features`` of each row."""
    kind = docs.schema[id_column].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([statistics(t.as_py() or "") for t in batch.column(1)], pa.list_(pa.float64()))],
                [id_column, "features"])

    return docs.select(id_column, text).mapInArrow(releasing(describe), f"`{id_column}` {kind}, features array<double>")


@dataclass(frozen=True)
class FlatTrees:
    """All trees' nodes in arrays; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # of a leaf, times the weight of its tree
    depth: int

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for each row."""
        rows, at = np.arange(len(features))[:, None], np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            at = np.where(features[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def flatten(model: GBTClassificationModel, spark: SparkSession) -> FlatTrees:
    path = fresh_path(spark, "quality-model")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    place = {(n.treeID, n.id): i for i, n in enumerate(nodes)}
    inner = [n.leftChild >= 0 for n in nodes]
    return FlatTrees(
        roots=np.array([place[t, 0] for t in range(model.getNumTrees)]),
        feature=np.array([n.split.featureIndex if i else 0 for n, i in zip(nodes, inner, strict=True)]),
        threshold=np.array([n.split.leftCategoriesOrThreshold[0] if i else 0.0 for n, i in zip(nodes, inner, strict=True)]),
        left=np.array([place[n.treeID, n.leftChild] if i else k for k, (n, i) in enumerate(zip(nodes, inner, strict=True))]),
        right=np.array([place[n.treeID, n.rightChild] if i else k for k, (n, i) in enumerate(zip(nodes, inner, strict=True))]),
        value=np.array([n.prediction * model.treeWeights[n.treeID] for n in nodes]),
        depth=max(t.depth for t in model.trees))


def train(features: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "quality") -> FlatTrees | float:
    """Fit the trees to the labelled rows, at most about ``MAX_TRAINING_ROWS`` of them chosen by hash.

    Labels other than 0 and 1 are left out, and an id with several labels
    counts by their mean, rounded.  With fewer than two classes there is
    nothing to learn, and the share of label 1 (0.5 without labels) stands for
    every score.
    """
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(id_column).agg(F.round(F.avg(label)).alias("label")))
    rows = stored(features.join(known, id_column).select(id_column, "features", "label"), "labelled")
    count, mean = rows.agg(F.count("*"), F.avg("label")).first()
    if mean in (None, 0.0, 1.0):
        return 0.5 if mean is None else mean
    step = -(-count // MAX_TRAINING_ROWS)
    sample = rows.where(F.pmod(F.xxhash64(F.lit("training"), id_column), F.lit(step)) == 0)
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, maxBins=64,
                          minInstancesPerNode=5, seed=1)
    return flatten(trees.fit(sample.withColumn("vector", array_to_vector("features"))), features.sparkSession)


def quality_score(spark: SparkSession, model: FlatTrees | float, features: Column) -> Column:
    if isinstance(model, float):
        return F.lit(model)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        flat = values.flatten().to_numpy(zero_copy_only=False)
        return pa.array(shared.value.score(flat.reshape(len(values), -1)) if len(values) else [], pa.float64())

    return score(features)


def held_out(id_column: str = "doc_id") -> Column:
    """Rows that are never learnt from: the CRC-32 of the id's text is a multiple of ``FOLDS``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % FOLDS == 0, F.lit(True))


def score_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                    label: str = "quality") -> DataFrame:
    """One row per row of ``docs``: the id, ``held_out``, ``score`` (0 to 1,
    higher for better texts) and ``predicted`` (1 from ``THRESHOLD``).

    A null text is scored as an empty one.  Rows without an id are scored and
    held out.  Only ids, texts and labels are read.
    """
    features = stored(with_statistics(docs, id_column, text), "statistics")
    model = train(features.where(~held_out(id_column)), labels, id_column, label)
    return (features.select(id_column, held_out(id_column).alias("held_out"),
                            quality_score(docs.sparkSession, model, F.col("features")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                        label: str = "quality") -> DataFrame:
    """The rows of ``docs`` whose texts score at least ``THRESHOLD``; trained as in ``score_documents``."""
    model = train(with_statistics(docs.where(~held_out(id_column)), id_column, text), labels, id_column, label)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        kept("nothing", dict)  # lets go of what earlier operators kept in this worker
        return pa.array([statistics(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return docs.where(quality_score(docs.sparkSession, model, features(F.col(text))) >= THRESHOLD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all stored documents, learnt from the stored labels."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
