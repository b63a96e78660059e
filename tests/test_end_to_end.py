"""Queries without a SQL statement, checked by exact round trips and brute-force recomputation."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ontime.functions.messages import FLIGHT_MESSAGE, parse_messages
from ontime.plans import catalog
from ontime.schemas import FLIGHT_COLUMNS, SCORED_COLUMNS
from ontime.sources.tables import read_table
from ontime.streaming.scoring import score_messages


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def test_published_records_parse_back_to_the_test_flights(spark, sf001):
    published = catalog.publish_flight_records(spark, sf001)
    msgs = published.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                            F.current_timestamp().alias("ts"), "value")
    back = parse_messages(msgs, FLIGHT_MESSAGE).select(*FLIGHT_COLUMNS).collect()
    test = read_table(spark, sf001, "test_flights").collect()
    assert Counter(map(_norm, back)) == Counter(map(_norm, test))


def test_holdout_prediction_reports_recomputed_from_predictions(spark, sf001):
    got = {(r.report, r.k1, r.k2, r.label, r.pred_dtree): (r.countp, r.countl)
           for r in catalog.holdout_prediction_reports(spark, sf001).collect()}
    preds = catalog.score_holdout_flights(spark, sf001).select("_id", "label", "prediction")
    test = read_table(spark, sf001, "test_flights")
    # Predictions follow the test rows one to one; rebuild the grouping keys from the rows.
    rows = test.select(*test.columns).collect()
    pred_rows = preds.collect()
    assert len(rows) == len(pred_rows)
    want: dict = {}
    for r, p in zip(rows, pred_rows):
        assert r._id == p._id
        keys = {
            "total": (None, None, None), "hour": (str(r.crsdephour), None, None),
            "origin": (r.origin, None, None), "origin_label": (r.origin, None, p.label),
            "dest": (r.dest, None, None), "route": (r.origin, r.dest, None),
            "weekday": (str(r.dofW), None, None), "carrier": (r.carrier, None, None),
        }
        for name, (k1, k2, lab) in keys.items():
            key = (name, k1, k2, lab, p.prediction)
            countp, countl = want.get(key, (0, 0 if name == "origin_label" else None))
            want[key] = (countp + 1, (countl + (p.label is not None)) if name == "origin_label" else None)
    assert got == want


def test_score_and_store_equals_latest_batch_score_per_flight(spark, sf001):
    from ontime.ml import model as delay_model
    from ontime.operators.latest import latest_per_key
    from ontime.sources.tables import table_path

    stored = catalog.score_and_store_stream(spark, sf001)
    model = delay_model.tuned_model(spark, read_table(spark, sf001, "train_flights"),
                                    table_path(sf001, "train_flights"))
    scored, _ = score_messages(read_table(spark, sf001, "flight_messages"), model)
    want = latest_per_key(scored, "_id", ("ts", "offset", "partition"), SCORED_COLUMNS)
    assert Counter(map(_norm, stored.collect())) == Counter(map(_norm, want.collect()))
