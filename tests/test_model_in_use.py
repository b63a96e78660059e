"""The delay model in use: rules, thresholds, drift, outcomes, retraining and repaired messages; all rows written here are made up for the test."""

from __future__ import annotations

import datetime
import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ontime.functions.messages import FLIGHT_MESSAGE, parse_messages, reject_messages
from ontime.ml import rules
from ontime.ml.features import CATEGORICAL, NUMERIC
from ontime.ml.model import load_model, train_tree
from ontime.operators.drift import feature_drift
from ontime.plans import catalog, outcomes, recovery
from ontime.plans.retraining import retrain_and_promote
from ontime.schemas import FLIGHT, FLIGHT_COLUMNS, MESSAGE
from ontime.session import fresh_path
from ontime.sources.keyed_table import KeyedTable
from ontime.sources.tables import read_table
from ontime.sources.topics import Topic, read_topic


def _meets(flight, condition) -> bool:
    value = flight[condition.feature]
    if condition.op in ("is", "is not"):
        return (str(value) == condition.category) == (condition.op == "is")
    return (value <= condition.value) == (condition.op == "<=")


def test_each_flight_meets_the_rule_that_predicts_it(spark, sf0001):
    found = catalog.delay_rules(spark, sf0001).collect()
    flights = read_table(spark, sf0001, "test_flights").collect()
    predicted = Counter((r._id, r.prediction) for r in catalog.score_holdout_flights(spark, sf0001).collect())
    counts, by_rule = Counter(), Counter()
    for f in flights:
        met = [i for i, r in enumerate(found) if all(_meets(f, c) for c in r.conditions)]
        assert len(met) == 1
        counts[met[0], "flights"] += 1
        counts[met[0], "late"] += f.depdelay is not None and f.depdelay >= 40
        by_rule[f._id, found[met[0]].prediction] += 1
    assert by_rule == predicted
    assert [(r.flights, r.late) for r in found] == [(counts[i, "flights"], counts[i, "late"]) for i in range(len(found))]


@pytest.mark.parametrize("labels", [(0.0, 1.0, None), (0.0, None), (None,)])
def test_thresholds_count_what_they_catch(spark, labels):
    rng = random.Random(3)
    rows = [([1 - p, p], rng.choice(labels)) for p in rng.choices([0.0, 0.125, 0.5, 0.75, 1.0], k=200)]
    found = rules.alert_thresholds(spark.createDataFrame(rows, "probability array<double>, label double")).collect()
    known = [(p[1], label) for p, label in rows if label is not None]
    late, expected = sum(label for _, label in known), {}
    for t in {p for p, _ in known}:
        alerts, caught = sum(p >= t for p, _ in known), sum(label for p, label in known if p >= t)
        expected[t] = (alerts, caught, caught / alerts, caught / late if late else None, 2 * caught / (alerts + late))
    best = max(expected, key=lambda t: (expected[t][-1], t), default=None)
    assert len(found) == len(expected)
    assert {r.threshold: tuple(r)[1:] for r in found} == {t: (*e[:4], t == best) for t, e in expected.items()}


def _distance(arrived: list, trained: list, ordered: bool) -> float:
    a, b = Counter(arrived), Counter(trained)
    values = sorted(a.keys() | b.keys())
    if ordered:
        return max(abs(sum(a[v] for v in values if v <= x) / len(arrived) - sum(b[v] for v in values if v <= x) / len(trained)) for x in values)
    return sum(abs(a[v] / len(arrived) - b[v] / len(trained)) for v in values) / 2


def test_drift_equals_its_definition(spark):
    rng = random.Random(4)

    def flights(n, codes, low):
        return [(rng.choice("xyz"), *rng.choices(codes, k=3), rng.randint(1, 7), rng.randint(0, 24),
                 *[rng.choice([math.nan, *range(low, low + 9)]) * 1.0 for _ in range(4)]) for _ in range(n)]

    schema = "day string, carrier string, dest string, origin string, dofW int, crsdephour int, " + ", ".join(f"{c} double" for c in NUMERIC[1:])
    frames = [spark.createDataFrame(flights(*args), schema) for args in ((150, ["A", "a", "A ", "N"], 3), (90, ["A", "a", "B"], 0))]
    arrived, trained = (f.collect() for f in frames)
    found = {(r.day, r.feature): r for r in feature_drift(*frames).collect()}
    assert len(found) == 3 * 9
    for (day, feature), r in found.items():
        # NaN counts as the greatest number
        own, all_trained = ([math.inf if isinstance(x[feature], float) and math.isnan(x[feature]) else x[feature] for x in rows]
                            for rows in ([x for x in arrived if x.day == day], trained))
        assert r.messages == len(own) and r.distance == pytest.approx(_distance(own, all_trained, feature in NUMERIC))
        assert r.unseen == (sum(v not in all_trained for v in own) if feature in CATEGORICAL else None)
    assert {r.distance for r in feature_drift(frames[0], frames[1].limit(0)).collect()} == {1.0}


def test_outcomes_change_labels_only(spark, sf0001):
    raw = read_table(spark, sf0001, "ontime_raw")
    model = load_model(catalog._tuned(spark, sf0001).path)
    scheduled = outcomes.scheduled_flights(raw)
    assert scheduled.where("depdelay is not null or arrdelay is not null").count() == 0
    table = KeyedTable(spark, fresh_path(spark, "outcomes"))
    outcomes.store_predictions(table, scheduled, model)
    before = {r._id: r for r in table.read().collect()}
    assert before and all(r.label is None and r.pred_dtree in (0.0, 1.0) for r in before.values())

    first, second, third, *_ = sorted(before)
    flown = [(first, 39.0), (first, 40.0), (second, 0.0), ("not stored", 90.0), (third, None)]
    delays = spark.createDataFrame(flown, "_id string, depdelay double")
    for _ in range(2):
        outcomes.enter_outcomes(table, delays)
        after = {r._id: r for r in table.read().collect()}
        assert after.keys() == before.keys()
        assert {k: r.label for k, r in after.items() if r.label is not None} == {first: 1.0, second: 0.0}
        assert all(r.pred_dtree == before[k].pred_dtree for k, r in after.items())


@pytest.mark.parametrize("late_from", [6, 18])
def test_only_a_better_model_replaces_the_saved_one(spark, late_from):
    def flights(n, hour_late, seed):
        rng = random.Random(seed)
        hours = [rng.randint(0, 23) for _ in range(n)]
        return spark.createDataFrame(
            [(f"{seed}-{i}", 1 + i % 7, "AU"[i % 2] + "A", "AB"[i % 2], "CD"[i % 2], h, h * 100.0, 60.0 * (h >= hour_late), 1200.0, 0.0, 90.0, 500.0)
             for i, h in enumerate(hours)], FLIGHT)

    train, newer, judged = flights(300, 18, 1), flights(3000, 6, 2), flights(200, late_from, 3)
    path = train_tree(train).save(fresh_path(spark, "saved"))
    unknown = judged.limit(5).withColumn("carrier", F.lit("??"))
    current, retrained = retrain_and_promote(path, train, train.unionByName(newer), judged.unionByName(unknown)).collect()
    assert (current.training_rows, retrained.training_rows, current.flights, retrained.flights) == (300, 3300, 200, 200)
    assert current.late == retrained.late == judged.where("depdelay >= 40").count()
    assert retrained.promoted == (late_from == 6) and current.promoted != retrained.promoted
    saved = load_model(path).score(judged).where((F.col("prediction") == 1) == (F.col("depdelay") >= 40)).count() / 200
    assert saved == pytest.approx(max(current.accuracy, retrained.accuracy))


RECORD = {"_id": "AA_1", "dofW": 1, "carrier": "AA", "origin": "ATL", "dest": "ORD", "crsdephour": 9, "crsdeptime": 850.0, "depdelay": 3.0,
          "crsarrtime": 1100.0, "arrdelay": 0.0, "crselapsedtime": 120.0, "dist": 600.0}


def _without(*names: str, **changed) -> dict:
    return {k: v for k, v in {**RECORD, **changed}.items() if k not in names}


@pytest.mark.parametrize(("text", "expected"), [
    (json.dumps([RECORD]), RECORD), (f" [ {json.dumps(RECORD)} ]\n", RECORD),
    (json.dumps(_without(dofW="1", depdelay="-2.5e1", dist="600")), _without(depdelay=-25.0)),
    (json.dumps(_without("crsdephour", crsdeptime="1050")), _without(crsdephour=11, crsdeptime=1050.0)),
    (json.dumps([_without(crsdephour=None, crsdeptime=1049)]), _without(crsdephour=10, crsdeptime=1049.0)),
    (json.dumps(_without("dist")), _without(dist=590.0)), (json.dumps(_without("depdelay", dist=None)), _without(depdelay=None, dist=590.0)),
    (json.dumps(_without("dist", dest="LGA")), None), (json.dumps(_without("dist", origin="ATL ")), None),
    (json.dumps(_without(dofW=" 1")), None), (json.dumps(_without(dofW="1\n")), None), (json.dumps(_without(dofW="01")), None),
    (json.dumps(_without(dofW="1.5")), None), (json.dumps(_without(crsdephour="x")), None), (json.dumps(_without(dofW=True)), None),
    (json.dumps(_without("carrier")), None), (json.dumps(_without(carrier=7)), None), (json.dumps(_without(dist="1e999")), None),
    (json.dumps([RECORD, RECORD]), None), (json.dumps([[RECORD]]), None), ("[]", None), (json.dumps(RECORD)[:-9], None), ("{bad", None),
    (f"[{json.dumps(RECORD)}] [{json.dumps(RECORD)}]", None), (f"[{json.dumps(RECORD)}", None), ("", None), ("null", None), (None, None)])
def test_messages_are_repaired_or_kept(spark, text, expected):
    messages = spark.createDataFrame([(2, 5, datetime.datetime(2017, 5, 1), text)], MESSAGE)
    # 590 and 610 are equally frequent on the route
    known = spark.createDataFrame([("ATL", "ORD", d) for d in (610.0, 590.0, 590.0, 610.0, 580.0)], "origin string, dest string, dist double")
    rejected = reject_messages(messages, FLIGHT_MESSAGE)
    assert rejected.count() == 1
    folder = fresh_path(spark, "recovery")
    topic = Topic(path=f"{folder}/topic")
    found = recovery.recover_flights(rejected, known, topic, folder).collect()
    assert [tuple(r[c] for c in FLIGHT_COLUMNS) for r in found] == ([tuple(expected[c] for c in FLIGHT_COLUMNS)] if expected else [])
    assert [(r.partition, r.offset) for r in found] == [(2, 5)] * bool(expected)
    assert parse_messages(read_topic(spark, topic), FLIGHT_MESSAGE).select(*FLIGHT_COLUMNS).collect() == [r[3:] for r in found]
    assert [r.value for r in spark.read.parquet(f"{folder}/quarantine").collect()] == ([] if expected else [text])
