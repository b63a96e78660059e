"""The command line runs a named query and writes its rows."""

from __future__ import annotations

from ontime.cli import main
from ontime.plans import catalog
from ontime.session import fresh_path


def test_query_command_writes_the_query_rows(spark, sf001):
    out = fresh_path(spark, "cli-test")
    main(["query", "cleaning_counts", "--data", sf001, "--out", out])
    written = spark.read.parquet(out).collect()
    assert written == catalog.cleaning_counts(spark, sf001).collect()


def test_clean_command_writes_cleaned_and_keyed_json(spark, sf001):
    out = fresh_path(spark, "cli-clean")
    main(["clean", "--raw", f"{sf001}/ontime_raw.parquet", "--out", f"{out}/clean", "--keyed", f"{out}/keyed"])
    in_scope = catalog.cleaning_counts(spark, sf001).collect()[0].rows_in_scope
    assert spark.read.json(f"{out}/keyed").count() == in_scope


def test_compact_command_folds_stream_batches(spark, sf001):
    from pyspark.sql import functions as F

    from ontime.functions.messages import SCORED_MESSAGE, parse_messages
    from ontime.schemas import SCORED_COLUMNS
    from ontime.sources.keyed_table import KeyedTable
    from ontime.sources.tables import read_table

    root = fresh_path(spark, "cli-compact")
    table = KeyedTable(spark, root)
    msgs = parse_messages(read_table(spark, sf001, "scored_messages"), SCORED_MESSAGE)
    first, second = msgs.where(F.dayofmonth("ts") <= 15), msgs.where(F.dayofmonth("ts") > 15)
    table.write_batch(first.select(*SCORED_COLUMNS, "ts", "offset", "partition"), 0)
    table.write_batch(second.select(*SCORED_COLUMNS, "ts", "offset", "partition"), 1)
    before = sorted(map(tuple, table.read().collect()))
    main(["compact", "--table", root])
    assert table.versions() and sorted(map(tuple, table.read().collect())) == before


def test_stream_commands_run_until_caught_up(spark, sf001):
    from ontime.ml import model as delay_model
    from ontime.sources.keyed_table import KeyedTable
    from ontime.sources.tables import read_table, table_path

    model = delay_model.tuned_model(spark, read_table(spark, sf001, "train_flights"),
                                    table_path(sf001, "train_flights"))
    root = fresh_path(spark, "cli-streams")
    main(["score-stream", "--flights", f"{sf001}/flight_messages.parquet", "--model", model.path,
          "--out", f"{root}/scored", "--state", f"{root}/state"])
    main(["persist-stream", "--scored", f"{root}/scored", "--table", f"{root}/table"])
    assert KeyedTable(spark, f"{root}/table").read().count() == catalog.score_and_store_stream(spark, sf001).count()


def test_report_stream_command_prints_totals(spark, sf001, capsys):
    root = fresh_path(spark, "cli-reports")
    main(["report-stream", "--topic", f"{sf001}/scored_messages.parquet", "--state", root, "--rows", "3"])
    main(["report-stream", "--topic", f"{sf001}/flight_messages.parquet", "--state", f"{root}-counts", "--counts"])
    out = capsys.readouterr().out
    assert "report" in out and "messages" in out


def test_files_are_published_scored_and_queried(spark, sf0001, capsys):
    """The commands, each working on what the one before it wrote."""
    root = fresh_path(spark, "cli-chain")
    main(["clean", "--raw", f"{sf0001}/ontime_raw.parquet", "--out", f"{root}/clean"])
    main(["training-files", "--clean", f"{root}/clean", "--out", f"{root}/files"])
    main(["train", "--files", f"{root}/files", "--model", f"{root}/model"])
    main(["publish", "--files", f"{root}/files/split=test", "--topic", f"{root}/flights"])
    main(["score-stream", "--flights", f"{root}/flights", "--model", f"{root}/model", "--out", f"{root}/scored", "--state", f"{root}/state"])
    main(["persist-stream", "--scored", f"{root}/scored", "--table", f"{root}/table"])
    main(["alert-stream", "--topic", f"{root}/scored", "--state", f"{root}/alerts", "--remember", "30 days"])
    capsys.readouterr()
    main(["sql", "SELECT count(DISTINCT _id) AS n FROM flights", "--table", f"{root}/table"])
    keys = spark.read.json(f"{root}/files/split=test").select("_id").distinct().count()
    assert f"|{keys}|" in capsys.readouterr().out
    for report in (["predicted_by_origin"], ["quality_metrics"], ["find_late_by_route", "ATL", "ORD"], ["find_late_by_prefix_and_day", "A", "6"]):
        main(["report", *report, "--table", f"{root}/table"])
        assert "+-" in capsys.readouterr().out


def test_kafka_topics_are_named_by_address(spark):
    from ontime.sources.topics import topic_at

    topic = topic_at(spark, "kafka://one:9092,two:9092/flights")
    assert topic.is_kafka and topic.kafka == {"kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "flights"}
