"""Feature vector of the delay model.

carrier, dest, origin and dofW are indexed by frequency (most frequent first,
ties by text) and one-hot encoded with the last category dropped; the
encoded blocks are followed by crsdephour, crselapsedtime, crsarrtime,
crsdeptime and dist.  The indexers are fitted on the whole training file,
not on a sample or a fold, so every fold sees the same encoding.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ("carrier", "dest", "origin", "dofW")
NUMERIC = ("crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist")


def featurizer(handle_invalid: str = "error") -> Pipeline:
    """Indexer, encoder and assembler as one unfitted pipeline.

    ``handle_invalid="keep"`` gives unseen categories their own slot instead
    of failing.
    """
    indexed = [f"{c}Indexed" for c in CATEGORICAL]
    encoded = [f"{c}Enc" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed,
                      stringOrderType="frequencyDesc", handleInvalid=handle_invalid),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True,
                      handleInvalid="error" if handle_invalid == "error" else "keep"),
        VectorAssembler(inputCols=encoded + list(NUMERIC), outputCol="features"),
    ])


def training_columns(df: DataFrame) -> DataFrame:
    """Drop the columns the model must not learn from: the class column and the arrival delay."""
    return df.drop("delayed", "arrdelay")


def category_labels(model: PipelineModel) -> dict[str, list[str]]:
    """Categories of each feature in index order, from a fitted featurizer."""
    indexer = model.stages[0]
    return dict(zip(CATEGORICAL, (list(x) for x in indexer.labelsArray)))


def slot_names(model: PipelineModel) -> list[str]:
    """Name of each slot of the feature vector: ``<column>_<category>`` or the column."""
    names = []
    for col, labels in category_labels(model).items():
        names.extend(f"{col}_{label}" for label in labels[:-1])
    names.extend(NUMERIC)
    return names


def category_index(df: DataFrame) -> DataFrame:
    """The index each category gets: feature, category, idx, count.

    Counted by one aggregate over the training file; the rank runs per
    feature over the distinct categories only, never over flights.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"))
        for c in CATEGORICAL])).alias("fc")).select("fc.feature", "fc.category")
    counts = (stacked.where(F.col("category").isNotNull())
              .groupBy("feature", "category").agg(F.count(F.lit(1)).alias("count")))
    order = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("category").asc())
    return counts.select("feature", "category", (F.row_number().over(order) - 1).cast("int").alias("idx"),
                         "count")


def one_hot_arrays(encoded: DataFrame) -> DataFrame:
    """_id and the four one-hot blocks as arrays of doubles."""
    return encoded.select("_id", *[vector_to_array(F.col(f"{c}Enc")).alias(f"{c}Enc") for c in CATEGORICAL])
