"""Reports, metrics, lookups and the keyed table on small hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ontime.functions.messages import SCORED_MESSAGE, parse_messages
from ontime.operators import lookups, metrics, reports
from ontime.plans import catalog
from ontime.schemas import SCORED, SCORED_COLUMNS
from ontime.session import fresh_path
from ontime.sources import fs
from ontime.sources.keyed_table import KeyedTable, cluster_table, scan_clustered
from ontime.sources.tables import read_table

PRED_LABEL = [(0.0, 0.0)] * 4 + [(1.0, 1.0)] * 3 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)]


def _scored(spark, pairs):
    # Scored flights made up for the test: one per (prediction, label) pair.
    rows = [(f"AA_2017-05-01_ATL_ORD_{i}", 1, "AA", "ATL", "ORD", 17, 1700.0, 1900.0, 120.0, lab, pred)
            for i, (pred, lab) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCORED)


def test_confusion_shares_with_on_time_as_positive(spark):
    row = metrics.confusion_ratios(_scored(spark, PRED_LABEL)).collect()[0]
    assert (row.truep, row.truen, row.falsep, row.falsen) == pytest.approx((0.4, 0.3, 0.2, 0.1))


def test_metrics_on_an_empty_table(spark):
    empty = spark.createDataFrame([], SCORED)
    m = metrics.class_marginals(empty).collect()[0]
    assert tuple(m) == (0, 0, 0, 0, 0)
    r = metrics.correct_wrong_ratios(empty).collect()[0]
    assert r.ratio_correct is None and r.ratio_wrong is None
    assert tuple(metrics.confusion_ratios(empty).collect()[0]) == (None, None, None, None)


def test_null_label_counts_in_total_only(spark):
    row = metrics.correct_wrong_ratios(_scored(spark, [(0.0, 0.0), (1.0, None)])).collect()[0]
    assert (row.total, row.correct, row.wrong, row.ratio_correct) == (2, 1, 0, 0.5)


def test_report_returns_every_group_in_order(spark):
    rows = [(f"k{i}", h, float(i % 2)) for i, h in enumerate(list(range(25)) * 2)]
    df = spark.createDataFrame(rows, "_id string, crsdephour int, pred_dtree double")
    out = reports.predicted_by(df, "crsdephour").collect()
    assert len(out) == 50
    assert [(r.crsdephour, r.pred_dtree) for r in out] == sorted((r.crsdephour, r.pred_dtree) for r in out)


def test_route_pattern_treats_underscore_as_any_character(spark):
    df = _scored(spark, [(1.0, 0.0)]).withColumn("_id", F.lit("AA_2017-05-01_SFOxDEN_1"))
    assert lookups.find_late_by_route(df).count() == 1


def test_encoded_messages_parse_back_to_the_table(spark, sf001):
    table = read_table(spark, sf001, "scored_flights")
    encoded = catalog.encode_scored_messages(spark, sf001)
    assert encoded.where(F.col("value").contains("null")).count() == 0
    msgs = encoded.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                          F.current_timestamp().alias("ts"), "value")
    back = parse_messages(msgs, SCORED_MESSAGE).select(*SCORED_COLUMNS)
    valid = table.where(" and ".join(f"{c} is not null" for c in SCORED_COLUMNS if c != "label"))
    assert back.exceptAll(valid).count() == 0 and valid.exceptAll(back).count() == 0


def test_clustered_table_prunes_other_origins(spark, sf001):
    table = read_table(spark, sf001, "scored_flights")
    path = cluster_table(table, fresh_path(spark, "cluster-test"))
    clustered = scan_clustered(spark, path)
    atl = scan_clustered(spark, path, value="ATL")
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(atl._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(_folder" in plan and "(_folder#" in plan and "= ATL)" in plan
    assert sorted(map(tuple, atl.collect())) == sorted(map(tuple, table.where("origin = 'ATL'").collect()))
    assert clustered.count() == table.count()


def test_keyed_table_latest_write_wins_and_replay_changes_nothing(spark):
    table = KeyedTable(spark, fresh_path(spark, "keyed-test"))
    base = _scored(spark, [(0.0, 0.0), (1.0, 1.0)])
    table.write_version(base)
    upd = (_scored(spark, [(1.0, 0.0)])
           .withColumn("ts", F.to_timestamp(F.lit("2017-06-01 00:00:00")))
           .withColumn("offset", F.lit(5).cast("long")).withColumn("partition", F.lit(0)))
    older = (upd.withColumn("pred_dtree", F.lit(0.0)).withColumn("offset", F.lit(4).cast("long")))
    table.write_batch(upd.unionByName(older), 0)
    table.write_batch(upd.unionByName(older), 0)
    rows = {r._id: r.pred_dtree for r in table.read().collect()}
    assert rows == {"AA_2017-05-01_ATL_ORD_0": 1.0, "AA_2017-05-01_ATL_ORD_1": 1.0}


def test_merge_keeps_base_rows_without_updates(spark):
    base = _scored(spark, [(0.0, 0.0), (1.0, 1.0)])
    upd = (_scored(spark, [(1.0, 1.0)]).withColumn("ts", F.current_timestamp())
           .withColumn("offset", F.lit(1).cast("long")).withColumn("partition", F.lit(0)))
    table = KeyedTable(spark, fresh_path(spark, "merge-test"))
    table.upsert(upd, base=base)
    merged = table.read()
    assert merged.count() == 2
    assert {r._id: r.pred_dtree for r in merged.collect()}["AA_2017-05-01_ATL_ORD_0"] == 1.0


def _positioned(spark, pred, ts, offset):
    return (_scored(spark, [(pred, 0.0)]).withColumn("ts", F.to_timestamp(F.lit(ts)))
            .withColumn("offset", F.lit(offset).cast("long")).withColumn("partition", F.lit(0)))


def test_compaction_keeps_positions_so_older_messages_still_lose(spark):
    table = KeyedTable(spark, fresh_path(spark, "compact-test"))
    table.write_batch(_positioned(spark, 1.0, "2017-06-02 00:00:00", 10), 0)
    version = table.compact()
    assert table.read_version(version).collect()[0].pred_dtree == 1.0
    # A message from before the compacted one arrives late, in a later batch.
    table.write_batch(_positioned(spark, 0.0, "2017-06-01 00:00:00", 3), 1)
    assert [r.pred_dtree for r in table.read().collect()] == [1.0]
    # A newer message does replace it, before and after another compaction.
    table.write_batch(_positioned(spark, 0.0, "2017-06-03 00:00:00", 12), 2)
    assert [r.pred_dtree for r in table.read().collect()] == [0.0]
    table.compact()
    assert [r.pred_dtree for r in table.read().collect()] == [0.0]


def test_upsert_over_a_base_without_positions(spark):
    table = KeyedTable(spark, fresh_path(spark, "upsert-test"))
    base = _scored(spark, [(0.0, 0.0), (1.0, 1.0)])
    table.upsert(_positioned(spark, 1.0, "2017-06-01 00:00:00", 1), base=base)
    rows = {r._id: r.pred_dtree for r in table.read().collect()}
    assert rows == {"AA_2017-05-01_ATL_ORD_0": 1.0, "AA_2017-05-01_ATL_ORD_1": 1.0}
    # An older message for the same key, upserted later, loses to the stored newer one.
    table.upsert(_positioned(spark, 0.0, "2017-05-15 00:00:00", 9))
    assert {r._id: r.pred_dtree for r in table.read().collect()}["AA_2017-05-01_ATL_ORD_0"] == 1.0


KEY = "AA_2017-05-01_ATL_ORD_0"


def _value(table):
    return {r._id: r.pred_dtree for r in table.read().collect()}.get(KEY)


def test_a_stream_with_a_new_checkpoint_loses_nothing(spark):
    table = KeyedTable(spark, fresh_path(spark, "restart-test"))
    table.write_batch(_positioned(spark, 0.0, "2017-06-01 00:00:00", 1), 0, "first")
    table.compact()
    table.write_batch(_positioned(spark, 1.0, "2017-06-02 00:00:00", 2), 0, "second")
    assert _value(table) == 1.0
    table.compact()
    assert _value(table) == 1.0


@pytest.mark.parametrize("write", ["save", "upsert", "compact"])
def test_a_batch_in_flight_stays_pending(spark, write):
    """Whatever writes a version while a batch is half written, the batch appears once it is complete."""
    table = KeyedTable(spark, fresh_path(spark, "in-flight-test"))
    table.write_batch(_positioned(spark, 0.0, "2017-06-01 00:00:00", 1), 0)
    table.write_batch(_positioned(spark, 1.0, "2017-06-03 00:00:00", 3), 1)
    done = f"{table.root}/batches/{table.batch_ids()[1]}/_SUCCESS"
    fs.delete(spark, done)  # as if the batch were still being written
    if write == "save":
        table.save(_scored(spark, [(0.0, 0.0)]))
    elif write == "upsert":
        table.upsert(_positioned(spark, 0.0, "2017-06-02 00:00:00", 2))
    else:
        table.compact()
    assert _value(table) == 0.0
    fs.write_new_text(spark, done, "")
    assert _value(table) == 1.0


def test_a_read_while_a_compaction_ends_misses_no_batch(spark, monkeypatch):
    table = KeyedTable(spark, fresh_path(spark, "overlap-test"))
    table.write_version(_scored(spark, [(0.0, 0.0)]))
    table.write_batch(_positioned(spark, 1.0, "2017-06-03 00:00:00", 3), 0)
    listed = table.batch_ids

    def compact_first():
        monkeypatch.setattr(table, "batch_ids", listed)
        KeyedTable(spark, table.root).compact()
        return listed()

    monkeypatch.setattr(table, "batch_ids", compact_first)
    assert _value(table) == 1.0
    assert len(table.versions()) == 2


def test_a_slow_batch_outlives_many_versions(spark, monkeypatch):
    """A batch that is still being written while several versions appear is not lost."""
    table = KeyedTable(spark, fresh_path(spark, "slow-test"))
    table.write_version(_scored(spark, [(0.0, 0.0)]))
    newest, calls = table._newest, []

    def versions_appear():
        calls.append(1)
        if len(calls) == 2:  # the batch has just been written
            for _ in range(5):
                table.write_version(_scored(spark, [(0.0, 0.0)]))
        return newest()

    rows = _positioned(spark, 1.0, "2017-06-03 00:00:00", 3)
    slow = KeyedTable(spark, table.root)
    monkeypatch.setattr(slow, "_newest", versions_appear)
    slow.write_batch(rows, 0)
    assert _value(table) == 1.0


def test_bulk_rows_replace_bulk_rows_but_no_messages(spark):
    table = KeyedTable(spark, fresh_path(spark, "bulk-test"))
    table.save(_scored(spark, [(0.0, 0.0), (0.0, 0.0)]))
    table.write_batch(_positioned(spark, 1.0, "2017-06-03 00:00:00", 3), 0)
    table.save(_scored(spark, [(0.0, 0.0), (1.0, 0.0)]))
    assert {r._id[-1]: r.pred_dtree for r in table.read().collect()} == {"0": 1.0, "1": 1.0}


def test_every_file_of_a_clustered_table_is_sorted(spark, sf001):
    path = cluster_table(read_table(spark, sf001, "scored_flights"), fresh_path(spark, "sorted-test"))
    keys = {}
    for r in spark.read.parquet(path).select("_id", "_metadata.file_path", "_metadata.row_index").collect():
        keys.setdefault(r.file_path, []).append((r.row_index, r._id))
    assert len(keys) >= 9 and all([k for _, k in sorted(rows)] == sorted(k for _, k in rows) for rows in keys.values())


def test_clustered_table_keeps_an_empty_origin(spark):
    path = fresh_path(spark, "empty-origin")
    rows = _scored(spark, [(0.0, 0.0), (0.0, 1.0)]).withColumn("origin", F.when(F.col("_id") == KEY, "").otherwise("ATL"))
    cluster_table(rows, path)
    assert sorted(r.origin for r in scan_clustered(spark, path).collect()) == ["", "ATL"]
    assert [r._id for r in scan_clustered(spark, path, value="").collect()] == [KEY]
    one = scan_clustered(spark, path, value="ATL")
    assert one.count() == 1 and "PartitionFilters: [isnotnull(_folder" in one._jdf.queryExecution().toString()


def test_register_view_exposes_a_table_to_sql(spark, sf001):
    from ontime.sources.tables import register_view

    register_view(read_table(spark, sf001, "scored_flights"), "scored_view", cache=True)
    got = spark.sql("SELECT count(*) AS n FROM scored_view WHERE pred_dtree = 1.0").collect()[0].n
    assert got == read_table(spark, sf001, "scored_flights").where("pred_dtree = 1.0").count()
    spark.catalog.uncacheTable("scored_view")


def test_training_columns_drop_the_class_and_arrival_delay(spark, sf001):
    from ontime.ml.features import training_columns
    from ontime.ml.sampling import stratified_sample

    cols = training_columns(stratified_sample(read_table(spark, sf001, "train_flights"))).columns
    assert "delayed" not in cols and "arrdelay" not in cols and "depdelay" in cols


def test_delay_reports_from_totals_equal_the_single_reports(spark, odd_dir):
    flights = read_table(spark, odd_dir, "train_flights")
    single = {
        "avg_delay_by_weekday": reports.avg_delay_by_dow(flights), "long_delays_by_origin": reports.long_delays_by_origin(flights),
        "delay_split_by_origin": reports.delay_split_by_origin(flights), "class_balance_before": reports.class_balance(flights),
        "delayed_by_dest": reports.delayed_by(flights, "dest"), "delayed_by_route": reports.delayed_by(flights, "origin", "dest"),
        "delayed_by_weekday": reports.delayed_by(flights, "dofW"), "delayed_by_hour": reports.delayed_by(flights, "crsdephour"),
        "delayed_by_carrier": reports.delayed_by(flights, "carrier")}
    added = reports.delay_reports(reports.delay_totals(flights))
    assert set(added) == set(single)
    for name, report in single.items():
        assert added[name].columns == report.columns
        assert [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in report.collect()] == list(map(tuple, added[name].collect())), name
