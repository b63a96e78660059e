"""The recent delay history of each flight's airport and route.

Flights are first added up per route and day.  The moving window then runs over
these few daily totals, by calendar distance, so it neither holds a day's
flights together nor depends on how many flights a busy airport has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _recent(days: DataFrame, keys: list[str], name: str, window_days: int) -> DataFrame:
    """Flights and their mean delay in the days before each day, per ``keys``."""
    totals = days.groupBy(*keys, "fldate", "day").agg(F.sum("flights").alias("flights"), F.sum("delay").alias("delay"))
    before = Window.partitionBy(*keys).orderBy("day").rangeBetween(-window_days, -1)

    def total(column: str) -> Column:
        return F.sum(column).over(before)

    return totals.select(*keys, "fldate", F.coalesce(total("flights"), F.lit(0)).cast("long").alias(f"{name}_flights"),
                         F.try_divide(total("delay"), total("flights").cast("double")).alias(f"{name}_avgdelay"))


def with_recent_delays(flights: DataFrame, window_days: int = 7) -> DataFrame:
    """Add the flights and mean departure delay of the same origin, and of the same route, on the days before.

    ``flights`` has ``fldate`` (yyyy-MM-dd text), ``origin``, ``dest`` and
    ``depdelay``.  A flight's own day never counts.  Days without flights still
    count as days.  Without any history the number is 0 and the mean null.
    """
    days = (flights.groupBy("fldate", "origin", "dest").agg(F.count(F.lit(1)).alias("flights"), F.sum("depdelay").alias("delay"))
            .withColumn("day", F.unix_date(F.col("fldate").cast("date"))))
    route = _recent(days, ["origin", "dest"], "route", window_days)
    origin = _recent(days, ["origin"], "origin", window_days)
    history = route.join(origin, ["origin", "fldate"])
    return flights.join(history, ["fldate", "origin", "dest"], "left")
