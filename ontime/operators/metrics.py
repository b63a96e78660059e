"""Model-quality metrics over predictions and actual classes.

Each metric is one global aggregate of conditional counts (``count_if``), so
the input is scanned once however many counts a metric needs.  Ratios use
``try_divide``: on an empty input they are null instead of an error.

"Positive" in the confusion shares means on time (class 0.0) by default:
truep = predicted 0 and actual 0, truen = 1 and 1, falsep = predicted 0 and
actual 1, falsen = predicted 1 and actual 0, each divided by all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is(col: str, value: float) -> Column:
    return F.col(col) == F.lit(float(value))


def _share(count: Column, total: Column) -> Column:
    return F.try_divide(count.cast("double"), total.cast("double"))


def _counts(pred: str, label: str, positive: float) -> list[Column]:
    neg = 1.0 - positive
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is(label, 0.0)).alias("label0"),
        F.count_if(_is(label, 1.0)).alias("label1"),
        F.count_if(_is(pred, 0.0)).alias("pred0"),
        F.count_if(_is(pred, 1.0)).alias("pred1"),
        F.count_if(F.col(pred) == F.col(label)).alias("correct"),
        F.count_if(F.col(pred) != F.col(label)).alias("wrong"),
        F.count_if(_is(pred, positive) & _is(label, positive)).alias("_tp"),
        F.count_if(_is(pred, neg) & _is(label, neg)).alias("_tn"),
        F.count_if(_is(pred, positive) & _is(label, neg)).alias("_fp"),
        F.count_if(_is(pred, neg) & _is(label, positive)).alias("_fn"),
    ]


def quality_metrics(df: DataFrame, pred: str = "pred_dtree", label: str = "label",
                    positive: float = 0.0) -> DataFrame:
    """One row: class totals, correct/wrong counts and shares, confusion shares."""
    total = F.col("total")
    return df.agg(*_counts(pred, label, positive)).select(
        "total", "label0", "label1", "pred0", "pred1", "correct", "wrong",
        _share(F.col("correct"), total).alias("ratio_correct"),
        _share(F.col("wrong"), total).alias("ratio_wrong"),
        _share(F.col("_tp"), total).alias("truep"),
        _share(F.col("_tn"), total).alias("truen"),
        _share(F.col("_fp"), total).alias("falsep"),
        _share(F.col("_fn"), total).alias("falsen"),
    )


def class_marginals(df: DataFrame, pred: str = "pred_dtree", label: str = "label") -> DataFrame:
    """Total rows and rows per actual and per predicted class."""
    return quality_metrics(df, pred, label).select("total", "label0", "label1", "pred0", "pred1")


def correct_wrong_ratios(df: DataFrame, pred: str = "pred_dtree", label: str = "label") -> DataFrame:
    """Correct and wrong predictions and their shares of all rows (null labels count in neither)."""
    return quality_metrics(df, pred, label).select(
        "total", "correct", "wrong", "ratio_correct", "ratio_wrong")


def confusion_ratios(df: DataFrame, pred: str = "pred_dtree", label: str = "label",
                     positive: float = 0.0) -> DataFrame:
    """The four confusion shares of all rows, with ``positive`` as the positive class."""
    return quality_metrics(df, pred, label, positive).select("truep", "truen", "falsep", "falsen")


def accuracy(df: DataFrame, pred: str = "prediction", label: str = "label") -> DataFrame:
    """Share of rows with a label whose prediction equals it."""
    return df.agg(
        F.try_divide(F.count_if(F.col(pred) == F.col(label)).cast("double"),
                     F.count(label).cast("double")).alias("accuracy"))
