"""Physical plans stay inside the JVM and push filters and columns into the scan."""

from __future__ import annotations

import pytest

from ontime.plans import catalog

# Batch queries whose whole plan can be built without running a job first.
PLANNED = [
    "cleaning_counts", "long_delays_by_origin_from_raw", "delayed_by_hour_from_raw", "build_flight_ids",
    "read_raw_csv", "avg_delay_by_weekday", "delayed_by_route", "delay_split_by_origin",
    "predicted_by_route", "predicted_vs_actual_by_origin", "class_marginals", "confusion_ratios",
    "find_late_by_route", "find_late_by_prefix_and_day", "first_flights", "parse_flight_messages",
    "quarantine_bad_scored_messages", "encode_scored_messages", "stratified_sample", "index_categories",
]


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_flagship_pushes_scope_into_scan_and_aggregates_partially(spark, sf001):
    plan = _plan(catalog.long_delays_by_origin_from_raw(spark, sf001))
    assert "PushedFilters" in plan and "In(ORIGIN" in plan and "GreaterThan(DEP_DELAY_NEW,40.0)" in plan
    assert plan.count("HashAggregate (") >= 2 and "Exchange" in plan


def test_lookup_reads_only_needed_columns(spark, sf001):
    plan = _plan(catalog.find_late_by_origin(spark, sf001))
    assert "ReadSchema: struct<_id:string,origin:string,pred_dtree:double>" in plan
    assert "EqualTo(pred_dtree,1.0)" in plan


def test_spread_only_adds_partitions_when_too_few(spark, sf001):
    from ontime.operators.partitioning import spread
    from ontime.sources.tables import read_table

    one = read_table(spark, sf001, "flight_messages").coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = one.repartition(6)
    assert spread(many, 4) is many
    assert spread(one).count() == one.count()
