"""Prediction changes however the topic is cut, recent delays, and the files that jobs exchange; all input is made up for the test."""

from __future__ import annotations

import csv
import datetime
import random
import re

import pytest
from pyspark.sql import functions as F
from ontime.functions.messages import encode_messages
from ontime.operators.history import with_recent_delays
from ontime.plans import stream_jobs, training_files
from ontime.schemas import CLEAN, RAW_COLUMNS, SCORED
from ontime.session import fresh_path
from ontime.sources.files import bad_csv_lines, parse_csv_lines, scan_lines
from ontime.sources.tables import read_table
from ontime.sources.topics import Topic, publish_lines, read_topic, write_messages
from ontime.streaming.alerts import changes, prediction_changes


@pytest.fixture(scope="module")
def predictions(spark):
    rng = random.Random(2)
    times = [datetime.datetime(2017, 6, 1) + datetime.timedelta(hours=rng.randrange(200)) for _ in range(240)]
    rows = [(i % 3, i, t, f"AA_{rng.choice('aaaabcd')}", "ATL", "ORD", float(rng.random() < 0.5)) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "partition int, offset bigint, ts timestamp, _id string, origin string, dest string, pred_dtree double")


def _expected(rows, remember=None):
    found, last = set(), {}
    for r in sorted(rows, key=lambda r: (r.ts, r.offset, r.partition)):
        before = last.get(r._id)
        if before and before.pred_dtree != r.pred_dtree and (remember is None or r.ts - before.ts <= remember):
            found.add((r.partition, r.offset, r._id, before.pred_dtree, r.pred_dtree))
        last[r._id] = r
    return found


@pytest.mark.parametrize("cuts", [1, 4])
def test_late_messages_change_alerts_as_if_they_had_come_in_time(spark, predictions, cuts):
    rows = predictions.select(F.lit(1).alias("dofW"), F.lit("AA").alias("carrier"), F.lit(9).alias("crsdephour"),
                              *[F.lit(1.0).alias(c) for c in ("crsdeptime", "crsarrtime", "crselapsedtime", "label")], "*")
    topic = Topic(path=fresh_path(spark, "alerts-topic"))
    for i in range(cuts):  # by offset, so messages come in any order of time
        part = rows.where(F.col("offset") % cuts == i).coalesce(1)
        write_messages(part.select("partition", "offset", "ts", encode_messages(part, [f.name for f in SCORED.fields]).alias("value")), topic, f"c{i}")
    out = stream_jobs.alert_topic(spark, topic, stream_jobs.Folders(fresh_path(spark, "alerts")), max_files_per_trigger=1)
    found = prediction_changes(spark, out).select("partition", "offset", "_id", "previous_pred", "pred_dtree").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _expected(predictions.collect())


def test_old_predictions_are_not_compared(predictions):
    nothing = predictions.limit(0)
    found = changes(nothing, predictions, "5 hours").where("alert").select("partition", "offset", "_id", "previous_pred", "pred_dtree").collect()
    assert set(map(tuple, found)) == _expected(predictions.collect(), datetime.timedelta(hours=5))


def test_recent_delays_count_calendar_days(spark):
    rng = random.Random(1)
    start = datetime.date(2017, 2, 20)
    rows = [(str(start + datetime.timedelta(days=rng.choice([0, 1, 2, 9, 10, 16, 30]))), rng.choice("AAAAB"), rng.choice("XY"), float(rng.randrange(90)))
            for _ in range(150)]
    found = with_recent_delays(spark.createDataFrame(rows, "fldate string, origin string, dest string, depdelay double")).collect()
    assert len(found) == len(rows)
    for r in found:
        day = datetime.date.fromisoformat(r.fldate)
        recent = [x for x in rows if 1 <= (day - datetime.date.fromisoformat(x[0])).days <= 7 and x[1] == r.origin]
        for own, count, mean in ((recent, r.origin_flights, r.origin_avgdelay),
                                 ([x for x in recent if x[2] == r.dest], r.route_flights, r.route_avgdelay)):
            assert count == len(own) and mean == (pytest.approx(sum(x[3] for x in own) / len(own)) if own else None)


GOOD = dict(zip(RAW_COLUMNS, ["1", "1", "2017-04-01", "AA", "12", "ATL", "ORD", "900", "0.0", "1100", "-1", "120.5", "600.00"], strict=True))


def _line(**changed: str) -> str:
    return ",".join({**GOOD, **changed}.values())


@pytest.mark.parametrize(("line", "bad"), [
    (_line(), []), (_line() + ",", []), (_line() + ",x,y", []), (_line(CARRIER='"A,""A"'), []), (_line(CARRIER='A"A'), []),
    (_line(CARRIER="", FL_DATE="", DISTANCE=""), []),
    (_line(FL_DATE="2017-02-30"), ["FL_DATE"]), (_line(FL_DATE="04/01/2017", DISTANCE="N/A"), ["FL_DATE", "DISTANCE"]),
    (_line(DAY_OF_MONTH="1.0", CRS_DEP_TIME="99999999999", ARR_DELAY_NEW="1e3", DEP_DELAY_NEW="12."),
     ["DAY_OF_MONTH", "CRS_DEP_TIME", "DEP_DELAY_NEW", "ARR_DELAY_NEW"]),
    (_line(DISTANCE="9" * 400), ["DISTANCE"]), (_line(DISTANCE=" 5"), ["DISTANCE"]), (_line(DISTANCE="NaN"), ["DISTANCE"]),
    ("1,1,2017-04-01,AA", RAW_COLUMNS[4:]), ('1,1,2017-04-01,"AA,12', RAW_COLUMNS[4:]), ("x", ["DAY_OF_MONTH", *RAW_COLUMNS[1:]]), (" ", [])])
def test_bad_fields_are_named_in_order(spark, line, bad):
    lines = spark.createDataFrame([("a.csv", 1, "header"), ("a.csv", 2, line)], "file_name string, line_no bigint, line string")
    assert [(r.line, r.bad_fields) for r in bad_csv_lines(lines).collect()] == ([(line, bad)] if bad else [])
    fields = next(csv.reader([line]))
    assert not set(RAW_COLUMNS[len(fields):]) - set(bad) or not line.strip()


def test_files_keep_their_order_on_a_topic(spark, tmp_path):
    texts = {f"{i}.txt": [f"{i} {j} é\t," * (j % 5) for j in range(2000 * i)] for i in range(1, 5)}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")  # several tasks per file
    try:
        topic = Topic(path=fresh_path(spark, "ordered-topic"), partitions=2)
        publish_lines(scan_lines(spark, str(tmp_path)), topic)
    finally:
        spark.conf.set(setting, before)
    found = read_topic(spark, topic).orderBy("partition", "offset").collect()
    assert len({(r.partition, r.offset) for r in found}) == len(found)
    for p in {r.partition for r in found}:
        values = [r.value for r in found if r.partition == p]
        files = sorted(n for n, lines in texts.items() if values.count(lines[1]) and any(lines == values[i:i + len(lines)] for i in range(len(values))))
        assert sum(len(texts[n]) for n in files) == len(values)


def test_training_files_must_be_new_and_always_exist(spark):
    row = (1, 1, "2017-01-01", "AA", "7", "ATL", "ORD", 9, 900, 50.0, 1100, 0.0, 120.0, 600.0)
    clean = spark.createDataFrame([row, (*row[:2], "2017-05-01", *row[3:])], CLEAN)
    folder = training_files.write_training_files(clean, fresh_path(spark, "files"))
    found = [training_files.read_training_file(spark, folder, split).collect() for split in ("train", "test")]
    assert [r._id for r in found[0]] == ["AA_2017-01-01_ATL_ORD_7"] and found[1] == []
    with pytest.raises(Exception, match="(?i)exists"):
        training_files.write_training_files(clean, folder)


def test_backtest_knows_only_the_past(spark, sf0001):
    from ontime.operators.cleaning import clean_flights
    from ontime.plans.backtest import backtest_by_month

    clean = clean_flights(read_table(spark, sf0001, "ontime_raw")).where("fldate < '2017-05'")
    changed = clean.withColumn("depdelay", F.when(F.col("fldate") >= "2017-04", 90.0).otherwise(F.col("depdelay")))
    first, second = (sorted(map(tuple, backtest_by_month(c, fresh_path(spark, "backtest")).collect())) for c in (clean, changed))
    assert [r[0] for r in first] == ["2017-02", "2017-03", "2017-04"]
    assert first[:2] == second[:2] and first[2][1:3] == second[2][1:3] and second[2][3] == second[2][2]


def test_project_run_keeps_each_step(spark, sf0001):
    from ontime.plans.project_run import run_project
    from ontime.sources.keyed_table import KeyedTable

    folder = fresh_path(spark, "project")
    report = run_project(spark, read_table(spark, sf0001, "ontime_raw"), folder).collect()
    table = KeyedTable(spark, f"{folder}/scored_table").read()
    assert sum(r.flights for r in report) == table.count() == table.select("_id").distinct().count()
    keys = {r._id for s in ("test",) for r in training_files.read_training_file(spark, f"{folder}/flights", s).collect()}
    rejected = spark.read.parquet(f"{folder}/scoring_rejects").count()
    assert {r._id for r in table.collect()} <= keys and (rejected or table.count() == len(keys))
    late = {r._id for r in spark.read.parquet(f"{folder}/reports/late_from_ATL").collect()}
    assert late == {r._id for r in table.where("origin = 'ATL' and pred_dtree = 1.0").collect()}
