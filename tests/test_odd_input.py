"""Malformed messages and lines, retried chunks and retraining; all input is made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ontime.functions.columns import late_flag
from ontime.functions.messages import FLIGHT_MESSAGE, parse_messages
from ontime.plans.training_job import run_training
from ontime.schemas import MESSAGE, RAW_COLUMNS
from ontime.session import fresh_path
from ontime.sources.files import parse_csv_lines, scan_raw_csv
from ontime.sources.tables import read_table
from ontime.sources.topics import Topic, read_topic, read_topic_stream, topic_at, write_messages

FLIGHT = {"_id": "AA_2017-05-01_ATL_ORD_1", "dofW": 1, "carrier": "AA", "origin": "ATL", "dest": "ORD", "crsdephour": 9,
          "crsdeptime": 900.0, "crsarrtime": 1100.0, "crselapsedtime": 120.0, "dist": 600.0, "depdelay": -3.0}


def test_only_single_json_objects_are_valid(spark):
    good = json.dumps(FLIGHT)
    bad = [f"{good} {good}", f"{good} x}}", good.replace('"', "'"), good.replace("600.0", "NaN"), good.replace("600.0", "1e400"), f"[{good}]"]
    rows = spark.createDataFrame([(0, i, None, v) for i, v in enumerate([good, f" {good} ", *bad])], MESSAGE)
    assert sorted(r.offset for r in parse_messages(rows, FLIGHT_MESSAGE).collect()) == [0, 1]


def test_early_flights_are_not_late(spark):
    rows = spark.createDataFrame([(-3.0,), (39.0,), (40.0,), (None,), (float("nan"),)], "d double")
    assert [r[0] for r in rows.select(late_flag("d")).collect()] == [0.0, 0.0, 1.0, None, None]


def test_csv_quotes_and_numbers(spark, tmp_path):
    line = '1,1,2017-04-01,"A""A",12,ATL,ORD,900,132d,1100,NaN,120.0,6e2'.split(",")
    fields = dict(zip(["DAY_OF_MONTH", "DAY_OF_WEEK", "FL_DATE", "CARRIER", "FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "DEP_DELAY_NEW",
                       "CRS_ARR_TIME", "ARR_DELAY_NEW", "CRS_ELAPSED_TIME", "DISTANCE"], line, strict=True))
    text = [",".join(RAW_COLUMNS), ",".join(fields[c] for c in RAW_COLUMNS)]
    (tmp_path / "a.csv").write_text("\n".join(text) + "\n")
    lines = spark.createDataFrame([("a.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no bigint, line string")
    for found in (scan_raw_csv(spark, str(tmp_path / "a.csv")).collect(), parse_csv_lines(lines).collect()):
        assert len(found) == 1
        row = found[0]
        assert (row.CARRIER, row.DEP_DELAY_NEW, row.ARR_DELAY_NEW, row.CRS_ELAPSED_TIME, row.DISTANCE) == ('A"A', None, None, 120.0, 600.0)


def test_a_replayed_chunk_reaches_a_stream_once(spark):
    topic, state = Topic(path=fresh_path(spark, "replay-topic")), fresh_path(spark, "replay-state")
    rows = spark.range(10).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("ts"),
                                  F.lit("x").alias("value"))
    seen = []
    for _ in range(2):
        write_messages(rows, topic, "b0")
        query = (read_topic_stream(spark, topic).writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
        query.awaitTermination()
    assert sum(seen) == 10 and read_topic(spark, topic).count() == 10


def test_a_single_file_topic_ignores_subfolders(spark, tmp_path):
    import pandas as pd

    (tmp_path / "old").mkdir()
    rows = pd.DataFrame({"partition": [0], "offset": [1], "ts": [pd.Timestamp("2017-05-01")], "value": ["x"]})
    for folder in (tmp_path, tmp_path / "old"):
        rows.astype({"partition": "int32", "ts": "datetime64[us]"}).to_parquet(folder / "t.parquet")
    assert read_topic(spark, topic_at(spark, str(tmp_path / "t.parquet"))).count() == 1


def test_training_again_fits_again(spark, sf0001):
    train, test = (read_table(spark, sf0001, f"{n}_flights") for n in ("train", "test"))
    path = fresh_path(spark, "retrained-model")
    first = run_training(spark, train, test, "same", path, fresh_path(spark, "reports"))
    # Now every flight is late if it leaves before noon.
    changed = train.withColumn("depdelay", F.when(F.col("crsdeptime") < 1200, 90.0).otherwise(0.0))
    second = run_training(spark, changed, test, "same", path, fresh_path(spark, "reports"))
    assert first.model.tree.toDebugString != second.model.tree.toDebugString
    assert spark.read.parquet(f"{second.report_dir}/class_balance_before").count() == 2
