"""Would the delay model have held up?  Each month is predicted by a model that knows only the months before it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ontime.functions.columns import late_flag
from ontime.ml.model import tune_tree
from ontime.operators.cleaning import to_flight_records
from ontime.schemas import FLIGHT

RESULT = ("month string, train_flights bigint, flights bigint, late bigint, scored bigint, predicted_late bigint, accuracy double")


def backtest_by_month(clean: DataFrame, folder: str, concurrency: int = 3) -> DataFrame:
    """One row per month of the cleaned flights, except the earliest.

    The flights are keyed and written once to ``folder``, by month, so each model
    reads only the months it may know.  Flights with a carrier, airport or weekday
    that no earlier month has can't be scored.  Months are independent and are
    worked on at the same time; only their counts reach the driver.
    """
    spark = clean.sparkSession
    to_flight_records(clean.withColumn("month", F.left("fldate", F.lit(7))), keep=["month"]).write.partitionBy("month").parquet(folder)
    flights = (spark.read.schema(StructType([*FLIGHT.fields, StructField("month", StringType())])).parquet(folder)
               .withColumn("label", late_flag("depdelay")))
    months = flights.groupBy("month").agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("label") == 1).alias("late")).orderBy("month").collect()

    def judge(i: int) -> tuple:
        month = months[i]
        model = tune_tree(flights.where(F.col("month") < month.month).drop("label"))
        scored = model.score(flights.where((F.col("month") == month.month) & model.known_categories()))
        found = scored.agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col("prediction") == 1).alias("late"),
                           F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
        return month.month, sum(m.flights for m in months[:i]), month.flights, month.late, found.scored, found.late, found.accuracy

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return spark.createDataFrame(list(pool.map(judge, range(1, len(months)))), RESULT)
