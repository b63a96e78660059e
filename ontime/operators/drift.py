"""Do the flights that arrive for scoring still resemble those the model learned from?

Both sides are first counted per feature and value, which combines rows before
the shuffle.  All that follows works on distinct values: codes, weekdays, clock
times, minutes and miles, of which there are a few thousand however many flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.ml.features import CATEGORICAL, NUMERIC


def _value_counts(flights: DataFrame, *keys: str) -> DataFrame:
    """Rows per ``keys``, feature and value; the value is ``category`` or ``number``."""
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"), F.lit(None).cast("double").alias("number"))
              for c in CATEGORICAL]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("category"), F.col(c).cast("double").alias("number"))
               for c in NUMERIC]
    return flights.select(*keys, F.inline(F.array(*values))).groupBy(*keys, "feature", "category", "number").agg(F.count(F.lit(1)).alias("n"))


def feature_drift(arrived: DataFrame, training: DataFrame) -> DataFrame:
    """One row per ``day`` of ``arrived`` and model feature: day, feature, messages, distance, unseen.

    ``distance`` is 0 for equal shares and 1 for flights that have nothing in
    common.  For a category it is the total variation distance, for a number the
    greatest difference between the cumulative shares (NaN counts as the greatest
    number).  ``unseen`` counts the day's flights whose category no training flight
    has; it is null for numbers.  Without training flights every distance is 1.
    """
    day = Window.partitionBy("day", "feature")
    days = _value_counts(arrived, "day").withColumn("messages", F.sum("n").over(day))
    known = _value_counts(training).withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("feature")))

    share = F.col("n") / F.col("messages")
    seen = known.where(F.col("category").isNotNull()).select("feature", "category", "share")
    categories = (days.where(F.col("category").isNotNull()).join(seen, ["feature", "category"], "left")
                  .groupBy("day", "feature", "messages")
                  # Both shares add up to 1, so what one side has too much of is half of all differences.
                  .agg(F.sum(F.greatest(share - F.coalesce("share", F.lit(0.0)), F.lit(0.0))).alias("distance"),
                       F.sum(F.when(F.col("share").isNull(), F.col("n")).otherwise(0)).alias("unseen")))

    # The cumulative shares differ most at a value of the day or just below one.
    numbers = days.where(F.col("number").isNotNull())
    up_to = Window.partitionBy("feature").orderBy("number")
    values = (known.where(F.col("number").isNotNull()).select("feature", "number", "share")
              .unionByName(numbers.select("feature", "number", F.lit(0.0).alias("share")))
              .groupBy("feature", "number").agg(F.sum("share").alias("at"))
              .withColumn("trained", F.sum("at").over(up_to)))
    arrived_up_to = F.sum("n").over(day.orderBy("number"))
    compared = numbers.join(values, ["feature", "number"]).select(
        "day", "feature", "messages",
        F.greatest(F.abs(arrived_up_to / F.col("messages") - F.col("trained")),
                   F.abs((arrived_up_to - F.col("n")) / F.col("messages") - (F.col("trained") - F.col("at")))).alias("distance"))
    furthest = compared.groupBy("day", "feature", "messages").agg(F.max("distance").alias("distance"), F.lit(None).cast("long").alias("unseen"))
    return categories.unionByName(furthest).select("day", "feature", "messages", F.least("distance", F.lit(1.0)).alias("distance"), "unseen")
