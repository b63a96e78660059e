"""Laws of the sampling, features and delay model (no fixed SQL can state a fitted tree)."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from ontime.ml import model as delay_model
from ontime.ml.features import CATEGORICAL
from ontime.ml.sampling import stratified_sample
from ontime.plans import catalog
from ontime.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_sample_keeps_every_delayed_row_and_about_29_percent(spark, data_root, folder):
    train = read_table(spark, f"{data_root}/{folder}", "train_flights")
    sample = stratified_sample(train)
    n0 = train.where("depdelay >= 0 and depdelay < 40").count()
    n1 = train.where("depdelay >= 40").count()
    k0 = sample.where("delayed = 0.0").count()
    assert sample.where("delayed = 1.0").count() == n1
    assert abs(k0 - 0.29 * n0) <= 5 * math.sqrt(0.2059 * n0) + 0.01 * n0 + 2


def test_sample_does_not_depend_on_partitioning(spark, sf001):
    train = read_table(spark, sf001, "train_flights")
    one = stratified_sample(train.coalesce(1)).collect()
    many = stratified_sample(train.repartition(7)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_sample_of_small_hand_made_rows(spark):
    # Flights made up for the test: delays below, at and without the threshold, one repeated.
    rows = [("a", 10.0), ("b", 40.0), ("c", None), ("d", 39.9), ("b", 40.0)]
    df = spark.createDataFrame(rows, "_id string, depdelay double")
    out = stratified_sample(df, fractions={0.0: 1.0, 1.0: 1.0}).orderBy("_id").collect()
    assert [(r._id, r.delayed) for r in out] == [("a", 0.0), ("b", 1.0), ("b", 1.0), ("d", 0.0)]


def test_category_index_matches_string_indexer(spark, sf001):
    train = read_table(spark, sf001, "train_flights")
    got = {(r.feature, r.category): r.idx for r in catalog.index_categories(spark, sf001).collect()}
    fitted = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[c + "_i" for c in CATEGORICAL],
                           stringOrderType="frequencyDesc").fit(train)
    for col, labels in zip(CATEGORICAL, fitted.labelsArray):
        for i, label in enumerate(labels):
            assert got[(col, label)] == i


def test_category_ties_break_by_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "carrier string")
    from ontime.ml.features import category_index
    df = df.select("carrier", F.lit("X").alias("dest"), F.lit("Y").alias("origin"), F.lit(1).alias("dofW"))
    got = {r.category: r.idx for r in category_index(df).where("feature = 'carrier'").collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_tune_tree_depth_chooses_exactly_one_best(spark, sf001):
    rows = catalog.tune_tree_depth(spark, sf001).collect()
    assert sorted(r.max_depth for r in rows) == [4, 5, 6]
    assert sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.cv_accuracy, -r.max_depth))
    assert best.chosen
    assert all(0.0 <= r.cv_accuracy <= 1.0 for r in rows)


def test_holdout_accuracy_laws(spark, sf001):
    acc = catalog.holdout_accuracy(spark, sf001).collect()[0].accuracy
    q = catalog.holdout_confusion_ratios(spark, sf001).collect()[0]
    assert acc > 0.5
    assert q.pred0 + q.pred1 == q.total
    assert q.truep + q.truen + q.falsep + q.falsen == pytest.approx((q.label0 + q.label1) / q.total)
    assert acc == pytest.approx((q.truep + q.truen) * q.total / (q.label0 + q.label1))


def test_scored_probabilities_sum_to_one_and_decide_the_class(spark, sf001):
    for r in catalog.score_holdout_flights(spark, sf001).collect():
        p0, p1 = r.probability
        assert p0 + p1 == pytest.approx(1.0)
        assert r.prediction == (1.0 if p1 > p0 else 0.0)


def test_identical_features_get_identical_predictions(spark, sf001):
    model = delay_model.depth_model(spark, read_table(spark, sf001, "train_flights"),
                                    f"{sf001}/train_flights.parquet")
    scored = model.score(read_table(spark, sf001, "test_flights"))
    conflicts = (scored.groupBy(F.col("features").cast("string"))
                 .agg(F.countDistinct("prediction").alias("n")).where("n > 1").count())
    assert conflicts == 0


def test_model_roundtrip_predicts_the_same(spark, sf001):
    rows = catalog.model_roundtrip(spark, sf001)
    assert rows.where("prediction <=> reloaded_prediction").count() == rows.count()
    assert rows.count() == read_table(spark, sf001, "test_flights").count()


def test_feature_importances_sum_to_one(spark, sf001):
    rows = catalog.feature_importances(spark, sf001).collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert rows[0].feature.startswith("carrier_")
    assert rows[-1].feature == "dist"


def test_train_delay_model_summary(spark, sf001):
    row = catalog.train_delay_model(spark, sf001).collect()[0]
    assert row.best_depth in (4, 5, 6)
    assert row.accuracy > 0.5


def test_label_fails_on_negative_delay(spark):
    from ontime.functions.columns import delay_class
    df = spark.createDataFrame([(-1.0,)], "depdelay double")
    with pytest.raises(Exception):
        df.select(delay_class("depdelay")).collect()
    df = spark.createDataFrame([(39.9,), (40.0,), (None,)], "depdelay double")
    assert [r[0] for r in df.select(delay_class("depdelay")).collect()] == [0.0, 1.0, None]


def test_tree_learns_a_separable_set_exactly(spark):
    # Flights made up for the test: late exactly when they leave at 17:00 or later.
    rows = []
    for i in range(400):
        hour = 6 + i % 16
        late = hour >= 17
        rows.append((f"AA_2017-01-{1 + i % 28:02d}_ATL_ORD_{i}", 1 + i % 7, ("AA", "DL")[i % 2],
                     ("ATL", "ORD")[i % 2], ("ORD", "ATL")[i % 2], hour, hour * 100.0,
                     90.0 if late else 0.0, hour * 100.0 + 200, 80.0 if late else 0.0, 120.0, 606.0))
    df = spark.createDataFrame(rows, "_id string, dofW int, carrier string, origin string, dest string, "
                               "crsdephour int, crsdeptime double, depdelay double, crsarrtime double, "
                               "arrdelay double, crselapsedtime double, dist double")
    model = delay_model.train_tree(df, depth=3)
    scored = delay_model.predictions(model, df).collect()
    assert all(r.prediction == r.label for r in scored)


def test_folds_do_not_depend_on_partitioning(spark, sf001):
    from ontime.ml.sampling import with_folds
    train = read_table(spark, sf001, "train_flights")
    one = with_folds(train.coalesce(1), 3).select("_id", "depdelay", "fold").collect()
    many = with_folds(train.repartition(5), 3).select("_id", "depdelay", "fold").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    assert {r.fold for r in one} == {0, 1, 2}


def test_unseen_category_can_be_kept(spark, sf001):
    from ontime.ml.features import featurizer
    train = read_table(spark, sf001, "train_flights")
    fitted = featurizer(handle_invalid="keep").fit(train)
    # A flight made up for the test, from an airport the training file never names.
    odd = train.limit(1).withColumn("origin", F.lit("ZZZ"))
    assert fitted.transform(odd).count() == 1
    with pytest.raises(Exception):
        featurizer().fit(train).transform(odd).collect()
