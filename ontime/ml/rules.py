"""The delay tree in words: its rules, and the probability from which a flight is announced as late."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.columns import late_flag
from ontime.ml.features import NUMERIC
from ontime.ml.model import DelayModel

_RULE = "leaf double, conditions array<struct<feature: string, op: string, category: string, value: double>>, prediction double"


def _slots(model: DelayModel) -> list[tuple[str, str | None]]:
    """Feature and category of each slot of the feature vector; numbers have no category."""
    encoded = [(feature, category) for feature, categories in model.categories().items() for category in categories[:-1]]
    return encoded + [(feature, None) for feature in NUMERIC]


def _leaves(node, slots: list[tuple[str, str | None]], path: dict) -> list[tuple[list[tuple], float]]:
    """Conditions and prediction of each leaf below ``node``, from left to right.

    ``path`` maps (feature, op, category) to the bound; further down, bounds only get tighter.
    """
    if node.numDescendants() == 0:
        return [([(*condition, bound) for condition, bound in path.items()], node.prediction())]
    split = node.split()
    feature, category = slots[split.featureIndex()]
    if category is None:
        left, right, bound = "<=", ">", split.threshold()
    else:
        left, right = ("is", "is not") if 1.0 in list(split.leftCategories()) else ("is not", "is")
        bound = None
    return (_leaves(node.leftChild(), slots, path | {(feature, left, category): bound})
            + _leaves(node.rightChild(), slots, path | {(feature, right, category): bound}))


def delay_rules(model: DelayModel, flights: DataFrame) -> DataFrame:
    """One row per leaf of the tree: conditions, prediction, flights that meet them all, and how many of these were late.

    Every flight meets exactly one rule.  Rules that none meets stay, with 0.
    """
    leaves = _leaves(model.tree._java_obj.rootNode(), _slots(model), {})
    rules = flights.sparkSession.createDataFrame([(float(i), *leaf) for i, leaf in enumerate(leaves)], _RULE)
    tree = model.tree.copy({model.tree.leafCol: "leaf"})
    met = (PipelineModel(stages=[*model.pipeline.stages[:-1], tree]).transform(flights)
           .groupBy("leaf").agg(F.count(F.lit(1)).alias("flights"), F.count_if(late_flag("depdelay") == 1).alias("late")))
    return rules.join(met, "leaf", "left").select(
        "conditions", "prediction", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("flights", "late")])


def alert_thresholds(predictions: DataFrame) -> DataFrame:
    """What announcing flights as late from each predicted probability on would catch, and how often it would be wrong.

    ``predictions`` has ``probability`` (an array) and ``label``; rows without a
    label are left out.  One row per distinct probability of being late, so at most
    one per leaf of the tree.  The chosen one has the greatest F1 score (on ties, the
    higher threshold).
    """
    found = (predictions.where(F.col("label").isNotNull()).groupBy(F.col("probability")[1].alias("threshold"))
             .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("label") == 1).alias("late")))
    from_here = Window.orderBy(F.desc("threshold"))
    counts = found.select("threshold", F.sum("flights").over(from_here).alias("alerts"), F.sum("late").over(from_here).alias("caught"),
                          F.sum("late").over(Window.partitionBy()).alias("late"))
    f1 = 2 * F.col("caught") / (F.col("alerts") + F.col("late"))
    best = Window.orderBy(f1.desc(), F.desc("threshold"))
    return counts.select("threshold", "alerts", "caught", (F.col("caught") / F.col("alerts")).alias("precision"),
                         F.try_divide(F.col("caught").cast("double"), F.col("late").cast("double")).alias("recall"),
                         (F.row_number().over(best) == 1).alias("chosen"))
