"""Command-line entry: run a job or a named query with spark-submit or python -m.

Examples::

    spark-submit ontime/cli.py query long_delays_by_origin_from_raw --data /data/flights
    python -m ontime.cli clean --raw /data/flights/ontime_raw.parquet --out /data/clean/2017-04
    python -m ontime.cli train --data /data/flights --model /models/delay
    python -m ontime.cli score-stream --flights /topics/flights --model /models/delay \\
        --out /topics/scored --state /state/scoring --interval "2 seconds"
    python -m ontime.cli persist-stream --scored /topics/scored --table /tables/scored \\
        --interval "2 seconds"
    python -m ontime.cli report-stream --topic /topics/scored --state /state/reports
    python -m ontime.cli alert-stream --topic /topics/scored --state /state/alerts --remember "30 days"
    python -m ontime.cli compact --table /tables/scored
    python -m ontime.cli report predicted_by_origin --table /tables/scored
    python -m ontime.cli report find_late_by_route SFO DEN --table /tables/scored
    python -m ontime.cli sql "SELECT origin, count(*) FROM flights GROUP BY origin" --table /tables/scored

A topic is a folder, a Parquet file of messages, or ``kafka://host:port/name``
(with Spark's Kafka connector on the classpath).
"""

from __future__ import annotations

import argparse
import sys

from ontime.session import build_session, fresh_path


def _query(spark, args) -> None:
    from ontime.plans import catalog

    fn = getattr(catalog, args.name, None)
    if fn is None or args.name.startswith("_"):
        raise SystemExit(f"unknown query {args.name}")
    df = fn(spark, args.data)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def _clean(spark, args) -> None:
    from ontime.plans import cleaning_job
    from ontime.schemas import RAW
    from ontime.sources.files import scan_raw_csv

    raw = scan_raw_csv(spark, args.raw) if args.csv else spark.read.schema(RAW).parquet(*args.raw)
    report = cleaning_job.clean_to_json(raw, args.out)
    print(f"rows read {report.rows_read}, complete {report.rows_complete}, in scope {report.rows_in_scope}")
    if args.keyed:
        cleaning_job.key_json(spark, args.out, args.keyed)


def _train(spark, args) -> None:
    from ontime.plans import training_job
    from ontime.plans.training_files import read_training_file
    from ontime.sources.tables import read_table

    if args.files:
        train, test = (read_training_file(spark, args.files, split) for split in ("train", "test"))
    else:
        train, test = (read_table(spark, args.data, name) for name in ("train_flights", "test_flights"))
    run = training_job.run_training(spark, train, test, args.files or args.data, args.model, args.reports or fresh_path(spark, "training-reports"))
    run.summary.show(truncate=False)


def _training_files(spark, args) -> None:
    from ontime.plans.cleaning_job import read_clean
    from ontime.plans.training_files import write_training_files

    write_training_files(read_clean(spark, args.clean), args.out)


def _run_project(spark, args) -> None:
    from ontime.plans.project_run import run_project
    from ontime.schemas import RAW
    from ontime.sources.files import scan_raw_csv

    raw = scan_raw_csv(spark, args.raw) if args.csv else spark.read.schema(RAW).parquet(*args.raw)
    run_project(spark, raw, args.out.rstrip("/")).show(args.rows, truncate=False)


def _publish(spark, args) -> None:
    from ontime.sources.files import scan_lines
    from ontime.sources.topics import publish_lines, topic_at

    publish_lines(scan_lines(spark, args.files), topic_at(spark, args.topic))


def _alert_stream(spark, args) -> None:
    from ontime.plans import stream_jobs
    from ontime.sources.topics import topic_at
    from ontime.streaming.alerts import prediction_changes

    out = stream_jobs.alert_topic(spark, topic_at(spark, args.topic), stream_jobs.Folders(args.state), _trigger(args), args.max_files, args.remember)
    if args.interval:
        spark.streams.awaitAnyTermination()
    prediction_changes(spark, out).orderBy("ts").show(args.rows, truncate=False)


def _table(spark, path: str):
    from ontime.sources.keyed_table import KeyedTable

    return KeyedTable(spark, path).read()


def _report(spark, args) -> None:
    """A report, metric or lookup of the stored flights, with its arguments."""
    from ontime.operators import lookups, metrics, reports

    by = {f"predicted_by_{name}": keys for name, keys in reports.PREDICTION_REPORT_KEYS.items()}
    flights = _table(spark, args.table)
    if args.name in by:
        found = reports.predicted_by(flights, *by[args.name])
    else:
        known = {f.__name__: f for f in (
            reports.predicted_totals, reports.predicted_vs_actual_by_origin, reports.predictions_by_origin, reports.distinct_origins,
            metrics.quality_metrics, lookups.find_by_origin, lookups.find_late_by_airport, lookups.find_late_by_route,
            lookups.find_late_by_carrier, lookups.find_late_by_origin, lookups.find_late_by_prefix_and_day)}
        if args.name not in known:
            raise SystemExit(f"unknown report {args.name}; choose from {', '.join([*by, *known])}")
        found = known[args.name](flights, *args.arguments)
    found.show(args.rows, truncate=False)


def _sql(spark, args) -> None:
    from ontime.sources.tables import register_view

    register_view(_table(spark, args.table), "flights")
    spark.sql(args.statement).show(args.rows, truncate=False)


def _trigger(args):
    from ontime.streaming.common import Trigger

    return Trigger(args.interval) if args.interval else Trigger(None)


def _score_stream(spark, args) -> None:
    from ontime.plans import stream_jobs
    from ontime.sources.topics import topic_at

    stream_jobs.score_topic(spark, topic_at(spark, args.flights), args.model, stream_jobs.Folders(args.state),
                            _trigger(args), args.max_files, scored=topic_at(spark, args.out))
    if args.interval:
        spark.streams.awaitAnyTermination()


def _persist_stream(spark, args) -> None:
    from ontime.sources.keyed_table import KeyedTable
    from ontime.sources.topics import read_topic_stream, topic_at
    from ontime.streaming.common import run_until_caught_up
    from ontime.streaming.persist import start_persisting

    table = KeyedTable(spark, args.table)
    query = start_persisting(read_topic_stream(spark, topic_at(spark, args.scored), args.max_files), table,
                             f"{args.table.rstrip('/')}/_rejects", _trigger(args))
    if args.interval:
        query.awaitTermination()
    else:
        run_until_caught_up(query)


def _report_stream(spark, args) -> None:
    from ontime.plans import stream_jobs
    from ontime.sources.topics import topic_at
    from ontime.streaming.reports import count_totals, report_totals

    folders = stream_jobs.Folders(args.state)
    topic = topic_at(spark, args.topic)
    if args.counts:
        out = stream_jobs.count_topic(spark, topic, folders, _trigger(args), args.max_files)
    else:
        out = stream_jobs.report_topic(spark, topic, folders, _trigger(args), args.max_files)
    if args.interval:
        spark.streams.awaitAnyTermination()
    totals = count_totals(spark, out) if args.counts else report_totals(spark, out)
    totals.show(args.rows, truncate=False)


def _compact(spark, args) -> None:
    from ontime.sources.keyed_table import KeyedTable

    version = KeyedTable(spark, args.table).compact()
    print(f"table {args.table} compacted into version {version}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ontime")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a named query over a data folder")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out")
    q.add_argument("--rows", type=int, default=50)
    q.set_defaults(run=_query)

    c = sub.add_parser("clean", help="clean a raw export into JSON lines")
    c.add_argument("--raw", required=True, nargs="+")
    c.add_argument("--csv", action="store_true", help="the export is CSV files with a header")
    c.add_argument("--out", required=True)
    c.add_argument("--keyed", help="also write keyed flight records here")
    c.set_defaults(run=_clean)

    t = sub.add_parser("train", help="train, tune, evaluate and save the delay model")
    source = t.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with the tables train_flights and test_flights")
    source.add_argument("--files", help="folder written by the training-files command")
    t.add_argument("--model", required=True)
    t.add_argument("--reports")
    t.set_defaults(run=_train)

    f = sub.add_parser("training-files", help="key cleaned JSON lines and split them into training and test months")
    f.add_argument("--clean", required=True, nargs="+")
    f.add_argument("--out", required=True)
    f.set_defaults(run=_training_files)

    w = sub.add_parser("run", help="the whole project: clean, train, score as a stream, store and report")
    w.add_argument("--raw", required=True, nargs="+")
    w.add_argument("--csv", action="store_true", help="the export is CSV files with a header")
    w.add_argument("--out", required=True, help="new folder for every step's output")
    w.add_argument("--rows", type=int, default=50)
    w.set_defaults(run=_run_project)

    b = sub.add_parser("publish", help="publish each line of text files as a message, in order")
    b.add_argument("--files", required=True, nargs="+")
    b.add_argument("--topic", required=True)
    b.set_defaults(run=_publish)

    s = sub.add_parser("score-stream", help="score the flights topic into the scored topic")
    s.add_argument("--flights", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--state", required=True, help="folder for the checkpoint and rejects")
    s.add_argument("--interval")
    s.add_argument("--max-files", type=int, default=None)
    s.set_defaults(run=_score_stream)

    p = sub.add_parser("persist-stream", help="keep the keyed table from the scored topic")
    p.add_argument("--scored", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--interval")
    p.add_argument("--max-files", type=int, default=None)
    p.set_defaults(run=_persist_stream)

    r = sub.add_parser("report-stream", help="prediction reports (or message counts) of each micro-batch")
    r.add_argument("--topic", required=True, help="scored topic (flights topic with --counts)")
    r.add_argument("--state", required=True, help="folder for the per-batch output and checkpoint")
    r.add_argument("--counts", action="store_true", help="count messages per batch instead")
    r.add_argument("--interval")
    r.add_argument("--max-files", type=int, default=None)
    r.add_argument("--rows", type=int, default=50)
    r.set_defaults(run=_report_stream)

    a = sub.add_parser("alert-stream", help="alert when a flight's prediction changes")
    a.add_argument("--topic", required=True)
    a.add_argument("--state", required=True, help="folder for the alerts and checkpoint")
    a.add_argument("--remember", help="compare only predictions at most so far apart, such as '30 days'")
    a.add_argument("--interval")
    a.add_argument("--max-files", type=int, default=None)
    a.add_argument("--rows", type=int, default=50)
    a.set_defaults(run=_alert_stream)

    o = sub.add_parser("report", help="a report, metric or lookup over a keyed table")
    o.add_argument("name")
    o.add_argument("arguments", nargs="*", help="a lookup's airports, carrier or weekday")
    o.add_argument("--table", required=True)
    o.add_argument("--rows", type=int, default=50)
    o.set_defaults(run=_report)

    l = sub.add_parser("sql", help="run SQL over a keyed table, which it calls flights")
    l.add_argument("statement")
    l.add_argument("--table", required=True)
    l.add_argument("--rows", type=int, default=50)
    l.set_defaults(run=_sql)

    k = sub.add_parser("compact", help="fold a keyed table's stream batches into a snapshot")
    k.add_argument("--table", required=True)
    k.set_defaults(run=_compact)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
