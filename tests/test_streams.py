"""Streams give the batch answer over several micro-batches, after a restart and on replay."""

from __future__ import annotations

from pyspark.sql import functions as F

from ontime import plans
from ontime.functions.messages import SCORED_MESSAGE, parse_messages
from ontime.ml import model as delay_model
from ontime.plans import stream_jobs
from ontime.session import fresh_path
from ontime.sources.tables import read_table, table_path
from ontime.sources.topics import Topic, read_topic, write_messages
from ontime.streaming.reports import count_totals, report_totals
from ontime.streaming.scoring import score_messages
from tests.oracle import assert_same, duckdb_rows

# Message chunks by day of month: the topic arrives in four parts.
DAY_RANGES = [(1, 7), (8, 15), (16, 23), (24, 31)]


def _chunked_topic(spark, data_dir, name, parts=DAY_RANGES):
    topic = Topic(path=fresh_path(spark, f"{name}-topic"))
    msgs = read_table(spark, data_dir, name)
    for i, (lo, hi) in enumerate(parts):
        day = F.dayofmonth("ts")
        write_messages(msgs.where((day >= lo) & (day <= hi)), topic, f"c{i}")
    return topic, msgs


def _add_chunks(spark, topic, msgs, parts, first):
    for i, (lo, hi) in enumerate(parts, start=first):
        day = F.dayofmonth("ts")
        write_messages(msgs.where((day >= lo) & (day <= hi)), topic, f"c{i}")


def test_report_stream_totals_over_several_batches(spark, sf001):
    topic, _ = _chunked_topic(spark, sf001, "scored_messages")
    folders = stream_jobs.Folders(fresh_path(spark, "report-test"))
    out = stream_jobs.report_topic(spark, topic, folders, max_files_per_trigger=1)
    per_batch = spark.read.parquet(out)
    assert per_batch.select("batch_id").distinct().count() >= 4
    assert_same(report_totals(spark, out), duckdb_rows(sf001, plans.statement("report_scored_batches")))


def test_count_stream_over_several_batches(spark, sf001):
    topic, _ = _chunked_topic(spark, sf001, "flight_messages")
    folders = stream_jobs.Folders(fresh_path(spark, "count-test"))
    out = stream_jobs.count_topic(spark, topic, folders, max_files_per_trigger=1)
    per_batch = spark.read.parquet(out).collect()
    assert len(per_batch) >= 4 and all(r.messages > 0 for r in per_batch)
    assert_same(count_totals(spark, out), duckdb_rows(sf001, plans.statement("count_stream_messages")))


def test_scored_stream_equals_batch_scoring(spark, sf001):
    train_path = table_path(sf001, "train_flights")
    model = delay_model.tuned_model(spark, read_table(spark, sf001, "train_flights"), train_path)
    topic, msgs = _chunked_topic(spark, sf001, "flight_messages")
    folders = stream_jobs.Folders(fresh_path(spark, "score-test"))
    scored_topic = stream_jobs.score_topic(spark, topic, model.path, folders, max_files_per_trigger=1)
    streamed = parse_messages(read_topic(spark, scored_topic), SCORED_MESSAGE)
    batch, rejects = score_messages(msgs, model)
    cols = ["partition", "offset", "ts", "_id", "label", "pred_dtree"]
    got = sorted(tuple(r) for r in streamed.select(*cols).collect())
    want = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert got == want
    assert spark.read.parquet(folders.scoring_rejects).count() == rejects.count()


def test_a_new_checkpoint_neither_loses_nor_repeats_scored_messages(spark, sf001):
    train_path = table_path(sf001, "train_flights")
    model = delay_model.tuned_model(spark, read_table(spark, sf001, "train_flights"), train_path)
    topic, msgs = _chunked_topic(spark, sf001, "flight_messages", DAY_RANGES[:2])
    scored = Topic(path=fresh_path(spark, "scored-once"))
    for files in (1, 3):  # each run has its own checkpoint, batches and rejects
        stream_jobs.score_topic(spark, topic, model.path, stream_jobs.Folders(fresh_path(spark, "score-again")),
                                max_files_per_trigger=files, scored=scored)
        _add_chunks(spark, topic, msgs, DAY_RANGES[2:], 2)
    positions = [tuple(r) for r in read_topic(spark, scored).select("partition", "offset").collect()]
    expected = [tuple(r) for r in score_messages(msgs, model)[0].select("partition", "offset").collect()]
    assert sorted(positions) == sorted(expected)


def test_unseen_category_goes_to_rejects(spark, sf001):
    train_path = table_path(sf001, "train_flights")
    model = delay_model.tuned_model(spark, read_table(spark, sf001, "train_flights"), train_path)
    # Made-up messages for the test: one well-formed flight from an airport the
    # model never saw, one valid flight, and one cut-off text.
    good = ('{"_id":"AA_2017-05-01_ATL_ORD_1","dofW":1,"carrier":"AA","origin":"ATL","dest":"ORD",'
            '"crsdephour":17,"crsdeptime":1700,"crsarrtime":1912.0,"crselapsedtime":132.0,"dist":606.0}')
    unseen = good.replace('"origin":"ATL"', '"origin":"ZZZ"').replace("ATL_ORD", "ZZZ_ORD")
    rows = [(0, 1, "2017-05-01 10:00:00", good), (0, 2, "2017-05-01 10:00:01", unseen),
            (1, 1, "2017-05-01 10:00:02", good[:40])]
    msgs = spark.createDataFrame(rows, "partition int, offset long, ts string, value string").withColumn(
        "ts", F.to_timestamp("ts"))
    scored, rejects = score_messages(msgs, model)
    assert [r._id for r in scored.collect()] == ["AA_2017-05-01_ATL_ORD_1"]
    assert scored.collect()[0].label is None
    reasons = {r.offset: r.reason for r in rejects.collect() if r.partition == 0}
    assert reasons == {2: "unseen category"}
    assert rejects.count() == 2


def test_published_stream_records_parse_back(spark, sf001):
    from ontime.sources.topics import read_topic_stream, start_publishing

    topic, msgs = _chunked_topic(spark, sf001, "scored_messages")
    records = parse_messages(read_topic_stream(spark, topic, max_files_per_trigger=2), SCORED_MESSAGE)
    out = Topic(path=fresh_path(spark, "republished"))
    query = start_publishing(records, out, fresh_path(spark, "republish-checkpoint"))
    query.awaitTermination()
    back = parse_messages(read_topic(spark, out), SCORED_MESSAGE)
    want = parse_messages(msgs, SCORED_MESSAGE)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_streams_over_an_empty_topic(spark, sf001):
    from ontime.schemas import MESSAGE, SCORED_COLUMNS

    topic = Topic(path=fresh_path(spark, "empty-topic"))
    write_messages(spark.createDataFrame([], MESSAGE), topic, "c0")
    folders = stream_jobs.Folders(fresh_path(spark, "empty-test"))
    assert tuple(count_totals(spark, stream_jobs.count_topic(spark, topic, folders)).collect()[0]) == (0, 0, 0)
    assert report_totals(spark, stream_jobs.report_topic(spark, topic, folders)).count() == 0
    assert stream_jobs.persist_topic(spark, topic, folders).read().count() == 0
    train_path = table_path(sf001, "train_flights")
    model = delay_model.tuned_model(spark, read_table(spark, sf001, "train_flights"), train_path)
    scored = stream_jobs.score_topic(spark, topic, model.path, folders)
    assert parse_messages(read_topic(spark, scored), SCORED_MESSAGE).select(*SCORED_COLUMNS).count() == 0


def test_publish_lines_sends_each_line_unchanged(spark, tmp_path):
    from ontime.sources.files import scan_lines
    from ontime.sources.topics import publish_lines

    # Lines made up for the test: two flight records and a line that is not JSON.
    lines = ['{"_id":"AA_1","dofW":1}', '{"_id":"AA_2","dofW":2}', "not json"]
    (tmp_path / "flights.json").write_text("\n".join(lines) + "\n")
    topic = Topic(path=fresh_path(spark, "lines-topic"))
    publish_lines(scan_lines(spark, str(tmp_path / "flights.json")), topic)
    got = read_topic(spark, topic).collect()
    assert sorted(r.value for r in got) == sorted(lines)
    assert len({(r.partition, r.offset) for r in got}) == len(lines)
