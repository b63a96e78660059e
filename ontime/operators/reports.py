"""Delay reports over historical flights and prediction reports over scored flights.

Every report is one grouped aggregate: Spark plans a partial aggregate before
the shuffle, so each task sends at most one row per group it saw and a hot key
(one airport holding a large share of flights) costs no more than any other.
Reports return all their groups, totally ordered by their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.columns import delay_class
from ontime.schemas import DELAY_THRESHOLD

# Grouping keys of the prediction reports, by report name.
PREDICTION_REPORT_KEYS = {
    "hour": ("crsdephour",),
    "origin": ("origin",),
    "dest": ("dest",),
    "route": ("origin", "dest"),
    "weekday": ("dofW",),
    "carrier": ("carrier",),
}


def sort_report(df: DataFrame, *keys: str) -> DataFrame:
    """Total ascending sort on the keys, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def first_rows(df: DataFrame, n: int = 5, order_by: str = "_id") -> DataFrame:
    """The n rows with the smallest ``order_by`` values, in order (a top-k, not a full sort)."""
    return df.orderBy(F.col(order_by).asc_nulls_first()).limit(n)


def with_delay_class(df: DataFrame, out: str = "delayed", threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Add the delay class of ``depdelay``: 1.0 at ``threshold`` minutes or more, 0.0 below."""
    return df.withColumn(out, delay_class("depdelay", threshold))


# ---------------------------------------------------------------- historical flights

def avg_delay_by_dow(df: DataFrame) -> DataFrame:
    """Mean departure delay per weekday, highest first."""
    return (df.groupBy("dofW").agg(F.avg("depdelay").alias("avgdelay"))
            .orderBy(F.col("avgdelay").desc_nulls_last(), F.col("dofW").asc_nulls_first()))


def long_delays_by_origin(df: DataFrame, minutes: float = DELAY_THRESHOLD) -> DataFrame:
    """Departures more than ``minutes`` late (strictly) per origin, most first."""
    return (df.where(F.col("depdelay") > F.lit(float(minutes)))
            .groupBy("origin").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("origin").asc_nulls_first()))


def class_balance(df: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Rows per delay class (null class for a null delay)."""
    return sort_report(
        with_delay_class(df, threshold=threshold).groupBy("delayed").agg(F.count(F.lit(1)).alias("count")),
        "delayed")


def delay_split_by_origin(df: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Count of each delay class per origin; the null class counts 0."""
    return sort_report(
        with_delay_class(df, threshold=threshold)
        .groupBy("origin", "delayed").agg(F.count("delayed").alias("count")),
        "origin", "delayed")


def delayed_by(df: DataFrame, *keys: str, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Departures ``threshold`` or more minutes late per key, ordered by the key.

    The filter is written on ``depdelay`` so that it reaches the scan; the class
    column is computed after it, which still rejects a NaN delay.
    """
    late = df.where(F.col("depdelay") >= F.lit(float(threshold)))
    return sort_report(
        with_delay_class(late, threshold=threshold)
        .groupBy(*keys, "delayed").agg(F.count(F.lit(1)).alias("count")),
        *keys)


def late_share_by(df: DataFrame, *keys: str, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Per key: flights with a known delay, those ``threshold`` or more minutes late, and their share."""
    classed = with_delay_class(df, threshold=threshold)
    agg = classed.groupBy(*keys).agg(
        F.count("delayed").alias("flights"),
        F.count_if(F.col("delayed") == F.lit(1.0)).alias("late"))
    return sort_report(
        agg.select(*keys, "flights", "late",
                   F.try_divide(F.col("late").cast("double"), F.col("flights").cast("double")).alias("late_share")),
        *keys)


def delay_totals(df: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Flights per weekday, hour, route, carrier and delay class, with their summed delay."""
    return (with_delay_class(df, threshold=threshold)
            .groupBy("dofW", "crsdephour", "origin", "dest", "carrier", "delayed", (F.col("depdelay") > float(threshold)).alias("longer"))
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("depdelay").alias("delay")))


def delay_reports(totals: DataFrame) -> dict[str, DataFrame]:
    """The exploration reports by name, added up from ``delay_totals`` instead of reading all flights for each."""
    count = F.sum("flights").alias("count")
    known = F.sum(F.when(F.col("delayed").isNotNull(), F.col("flights")))
    split = F.sum(F.when(F.col("delayed").isNotNull(), F.col("flights")).otherwise(0)).alias("count")
    out = {
        "avg_delay_by_weekday": (totals.groupBy("dofW").agg((F.sum("delay") / known).alias("avgdelay"))
                                 .orderBy(F.col("avgdelay").desc_nulls_last(), F.col("dofW").asc_nulls_first())),
        "long_delays_by_origin": (totals.where("longer").groupBy("origin").agg(count)
                                  .orderBy(F.col("count").desc(), F.col("origin").asc_nulls_first())),
        "delay_split_by_origin": sort_report(totals.groupBy("origin", "delayed").agg(split), "origin", "delayed"),
        "class_balance_before": sort_report(totals.groupBy("delayed").agg(count), "delayed"),
    }
    for name, keys in (("dest", ("dest",)), ("route", ("origin", "dest")), ("weekday", ("dofW",)), ("hour", ("crsdephour",)),
                       ("carrier", ("carrier",))):
        out[f"delayed_by_{name}"] = sort_report(totals.where("delayed = 1.0").groupBy(*keys, "delayed").agg(count), *keys)
    return out


# ---------------------------------------------------------------- predictions

def predicted_totals(df: DataFrame, pred: str = "pred_dtree") -> DataFrame:
    """Rows per predicted class."""
    return sort_report(df.groupBy(pred).agg(F.count(F.lit(1)).alias("count")), pred)


def predicted_by(df: DataFrame, *keys: str, pred: str = "pred_dtree") -> DataFrame:
    """Count of each predicted class per key: the keys, the class and ``countp``."""
    return sort_report(df.groupBy(*keys, pred).agg(F.count(pred).alias("countp")), *keys, pred)


def predicted_vs_actual_by_origin(df: DataFrame, pred: str = "pred_dtree",
                                  label: str = "label") -> DataFrame:
    """Per origin, predicted and actual class with ``countp`` and ``countl``."""
    agg = (df.groupBy("origin", pred, label)
           .agg(F.count(pred).alias("countp"), F.count(label).alias("countl"))
           .select("origin", pred, "countp", label, "countl"))
    return sort_report(agg, "origin", label, pred)


def predictions_by_origin(df: DataFrame) -> DataFrame:
    """Per origin: stored flights, those late, those predicted late, and those predicted correctly."""
    return sort_report(df.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("label") == 1.0).alias("actual_late"),
        F.count_if(F.col("pred_dtree") == 1.0).alias("predicted_late"), F.count_if(F.col("label") == F.col("pred_dtree")).alias("correct")), "origin")


def distinct_origins(df: DataFrame) -> DataFrame:
    """Distinct origins, ordered."""
    return sort_report(df.select("origin").distinct(), "origin")


def prediction_reports(df: DataFrame, pred: str = "pred_dtree", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """The eight prediction reports of one table, stacked into one long result.

    Columns: those of ``by`` (reports are made for each of their values), report,
    k1, k2 (keys as text), label (origin_label only), pred_dtree, countp,
    countl (origin_label only).  Rows are counted once by all keys together; the
    reports are then added up from these groups, which are few however many
    flights there are.
    """
    keys = {
        "hour": F.col("crsdephour").cast("string"), "origin": F.col("origin"), "dest": F.col("dest"),
        "weekday": F.col("dofW").cast("string"), "carrier": F.col("carrier"),
    }
    counts = (df.select(*by, *[c.alias(name) for name, c in keys.items()], F.col(label).alias("actual"), F.col(pred).alias("pred_dtree"))
              .groupBy(*by, *keys, "actual", "pred_dtree").agg(F.count(F.lit(1)).alias("rows")))
    none = F.lit(None)

    def group(report: str, k1: str | None = None, k2: str | None = None) -> Column:
        return F.struct(F.lit(report).alias("report"), (F.col(k1) if k1 else none.cast("string")).alias("k1"),
                        (F.col(k2) if k2 else none.cast("string")).alias("k2"),
                        (F.col("actual") if report == "origin_label" else none.cast("double")).alias("label"))

    groups = F.array(group("total"), group("hour", "hour"), group("origin", "origin"), group("origin_label", "origin"), group("dest", "dest"),
                     group("route", "origin", "dest"), group("weekday", "weekday"), group("carrier", "carrier"))
    stacked = counts.select(*by, "actual", "pred_dtree", "rows", F.inline(groups))

    def known(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNotNull(), F.col("rows")).otherwise(0)).cast("long")

    return (stacked.groupBy(*by, "report", "k1", "k2", "label", "pred_dtree").agg(known("pred_dtree").alias("countp"), known("actual").alias("countl"))
            .withColumn("countl", F.when(F.col("report") == F.lit("origin_label"), F.col("countl"))))
