"""The project's named queries, each a function of (spark, data folder).

The data folder holds the project's tables as ``<name>.parquet`` (see
``ontime.sources.tables``).  Each function builds and returns a DataFrame;
functions for jobs with side effects (writing JSON, models, topics, keyed
tables) run those steps into fresh folders under the session's checkpoint
folder and return the result read back from what they wrote.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.columns import delay_class, flight_id, utc_day
from ontime.functions.messages import (FLIGHT_MESSAGE, SCORED_MESSAGE, encode_messages,
                                       parse_messages, reject_messages)
from ontime.ml import features as ml_features
from ontime.ml import model as delay_model
from ontime.ml import rules
from ontime.ml.sampling import stratified_sample as hash_stratified_sample
from ontime.operators import cleaning, connections, drift, lookups, metrics, reports
from ontime.operators.history import with_recent_delays
from ontime.operators.partitioning import spread
from ontime.plans import backtest, cleaning_job, outcomes, recovery, retraining, scoring_job, stream_jobs, training_files, training_job
from ontime.plans.project_run import run_project
from ontime.schemas import SCORED_COLUMNS
from ontime.session import fresh_path
from ontime.sources.files import bad_csv_lines, parse_csv_lines
from ontime.sources.keyed_table import KeyedTable, cluster_table, scan_clustered
from ontime.sources.tables import read_table, table_path
from ontime.sources.topics import Topic, publish_lines, publish_values, read_topic, stored_topic
from ontime.streaming.alerts import prediction_changes
from ontime.streaming.reports import count_totals, daily_reports, report_totals


def _flights(spark: SparkSession, data_dir: str, name: str = "train_flights") -> DataFrame:
    return read_table(spark, data_dir, name)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_flights")


# ---------------------------------------------------------------- raw exports

def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, complete and in scope for the on-time export."""
    return cleaning.cleaning_counts(read_table(spark, data_dir, "ontime_raw"))


def long_delays_by_origin_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw export: hub origins with the most departures over 40 minutes late."""
    clean = cleaning.clean_flights(read_table(spark, data_dir, "ontime_raw"))
    return reports.long_delays_by_origin(clean)


def delayed_by_hour_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw export: in-scope departures 40+ minutes late per scheduled hour."""
    clean = cleaning.clean_flights(read_table(spark, data_dir, "ontime_raw"))
    return reports.delayed_by(clean, "crsdephour")


def build_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight key of every raw row, null when a part is missing."""
    return cleaning.raw_flight_ids(read_table(spark, data_dir, "ontime_raw"))


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV lines parsed into RAW rows, with their file and line number."""
    return parse_csv_lines(read_table(spark, data_dir, "ontime_csv"))


def csv_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, complete and in scope for the delivered CSV files, as their cleaning job reports them."""
    raw = parse_csv_lines(read_table(spark, data_dir, "ontime_csv"))
    return cleaning.cleaning_counts(raw)


def clean_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job on the raw export: writes cleaned JSON lines and returns them."""
    report = cleaning_job.clean_to_json(read_table(spark, data_dir, "ontime_raw"),
                                        fresh_path(spark, "clean"))
    return cleaning_job.read_clean(spark, report.path)


def clean_csv_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job on delivered CSV files: writes cleaned JSON lines and returns them."""
    raw = parse_csv_lines(read_table(spark, data_dir, "ontime_csv")).drop("file_name", "line_no")
    report = cleaning_job.clean_to_json(raw, fresh_path(spark, "clean"))
    return cleaning_job.read_clean(spark, report.path)


def key_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning then keying: raw export -> cleaned JSON -> keyed FLIGHT JSON, returned."""
    report = cleaning_job.clean_to_json(read_table(spark, data_dir, "ontime_raw"),
                                        fresh_path(spark, "clean"))
    keyed = cleaning_job.key_json(spark, report.path, fresh_path(spark, "flights"))
    return cleaning_job.read_flights(spark, keyed)


def quarantine_bad_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines with missing or unreadable fields, with the names of those fields."""
    return bad_csv_lines(read_table(spark, data_dir, "ontime_csv"))


def build_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job's two files, January-February and March-April, from the delivered CSV exports."""
    raw = parse_csv_lines(read_table(spark, data_dir, "ontime_csv"))
    folder = training_files.write_training_files(cleaning.clean_flights(raw), fresh_path(spark, "training-files"))
    train, test = (training_files.read_training_file(spark, folder, name).select(F.lit(name).alias("split"), "*") for name in training_files.SPLITS)
    return train.unionByName(test)


def recent_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-scope flight with the flights and mean delay of its origin and route over the seven days before."""
    clean = with_recent_delays(cleaning.clean_flights(read_table(spark, data_dir, "ontime_raw")))
    return clean.select(flight_id("carrier", "fldate", "origin", "dest", "flnum").alias("_id"), "fldate", "origin", "dest",
                        "origin_flights", "origin_avgdelay", "route_flights", "route_avgdelay")


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month of the raw export, predicted by a model trained on all earlier months."""
    return backtest.backtest_by_month(cleaning.clean_flights(read_table(spark, data_dir, "ontime_raw")), fresh_path(spark, "backtest"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and carrier of the raw export: same-airline connections, and those that late arrivals broke."""
    return connections.missed_connections(read_table(spark, data_dir, "ontime_raw"))


def fill_in_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the export's scheduled flights, store them, then enter which were late; return the stored flights."""
    raw, table = read_table(spark, data_dir, "ontime_raw"), KeyedTable(spark, fresh_path(spark, "outcomes"))
    outcomes.store_predictions(table, outcomes.scheduled_flights(raw), _tuned(spark, data_dir))
    outcomes.enter_outcomes(table, cleaning.to_flight_records(cleaning.clean_flights(raw)))
    return table.read().select("_id", "label", "pred_dtree")


def export_to_delay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project end to end on the raw export: stored flights per origin, late, predicted late and predicted correctly."""
    return run_project(spark, read_table(spark, data_dir, "ontime_raw"), fresh_path(spark, "project"))


# ---------------------------------------------------------------- historical flights

def label_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training flight's delay class (fails on a negative or NaN delay)."""
    return _flights(spark, data_dir).select("_id", "depdelay", delay_class("depdelay").alias("label"))


def avg_delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay of the training flights per weekday, highest first."""
    return reports.avg_delay_by_dow(_flights(spark, data_dir))


def long_delays_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights more than 40 minutes late per origin, most first."""
    return reports.long_delays_by_origin(_flights(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights per delay class (null class where the delay is unknown)."""
    return reports.class_balance(_flights(spark, data_dir))


def delay_split_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights per origin and delay class."""
    return reports.delay_split_by_origin(_flights(spark, data_dir))


def delayed_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights 40 or more minutes late per destination."""
    return reports.delayed_by(_flights(spark, data_dir), "dest")


def delayed_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights 40 or more minutes late per route."""
    return reports.delayed_by(_flights(spark, data_dir), "origin", "dest")


def delayed_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights 40 or more minutes late per weekday."""
    return reports.delayed_by(_flights(spark, data_dir), "dofW")


def delayed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights 40 or more minutes late per scheduled departure hour."""
    return reports.delayed_by(_flights(spark, data_dir), "crsdephour")


def delayed_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flights 40 or more minutes late per carrier."""
    return reports.delayed_by(_flights(spark, data_dir), "carrier")


def late_share_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: training flights with a known delay, those 40+ minutes late, and their share."""
    return reports.late_share_by(_flights(spark, data_dir), "origin", "dest")


# ---------------------------------------------------------------- keyed table of scores

def predicted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights per predicted class."""
    return reports.predicted_totals(_scored(spark, data_dir))


def predicted_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights per departure hour and predicted class."""
    return reports.predicted_by(_scored(spark, data_dir), "crsdephour")


def predicted_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights per origin and predicted class."""
    return reports.predicted_by(_scored(spark, data_dir), "origin")


def predicted_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights per destination and predicted class."""
    return reports.predicted_by(_scored(spark, data_dir), "dest")


def predicted_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights per route and predicted class."""
    return reports.predicted_by(_scored(spark, data_dir), "origin", "dest")


def predicted_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights per weekday and predicted class."""
    return reports.predicted_by(_scored(spark, data_dir), "dofW")


def predicted_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights per carrier and predicted class."""
    return reports.predicted_by(_scored(spark, data_dir), "carrier")


def predicted_vs_actual_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights per origin, predicted class and actual class."""
    return reports.predicted_vs_actual_by_origin(_scored(spark, data_dir))


def scored_table_prediction_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight prediction reports over the keyed table, stacked in one result from one scan."""
    return reports.prediction_reports(_scored(spark, data_dir))


def distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The origins present in the keyed table."""
    return reports.distinct_origins(_scored(spark, data_dir))


def class_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights in total and per actual and predicted class."""
    return metrics.class_marginals(_scored(spark, data_dir))


def correct_wrong_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and wrong stored predictions and their shares of all stored flights."""
    return metrics.correct_wrong_ratios(_scored(spark, data_dir))


def confusion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion shares of the stored predictions, on time as the positive class."""
    return metrics.confusion_ratios(_scored(spark, data_dir))


def first_flights(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first stored flights by key, to inspect the table."""
    return reports.first_rows(_scored(spark, data_dir), n)


def find_by_origin(spark: SparkSession, data_dir: str, origin: str = "ATL") -> DataFrame:
    """Stored flights leaving an airport."""
    return lookups.find_by_origin(_scored(spark, data_dir), origin)


def find_late_by_airport(spark: SparkSession, data_dir: str, code: str = "ATL") -> DataFrame:
    """Stored flights predicted late whose key names an airport at either end."""
    return lookups.find_late_by_airport(_scored(spark, data_dir), code)


def find_late_by_route(spark: SparkSession, data_dir: str, origin: str = "SFO",
                       dest: str = "DEN") -> DataFrame:
    """Stored flights predicted late on a route, matched in the key."""
    return lookups.find_late_by_route(_scored(spark, data_dir), origin, dest)


def find_late_by_carrier(spark: SparkSession, data_dir: str, carrier: str = "AA") -> DataFrame:
    """Stored flights of a carrier predicted late, matched by key prefix."""
    return lookups.find_late_by_carrier(_scored(spark, data_dir), carrier)


def find_late_by_origin(spark: SparkSession, data_dir: str, origin: str = "ATL") -> DataFrame:
    """Stored flights predicted late leaving an airport."""
    return lookups.find_late_by_origin(_scored(spark, data_dir), origin)


def find_late_by_prefix_and_day(spark: SparkSession, data_dir: str, prefix: str = "A",
                                dow: int = 6) -> DataFrame:
    """Stored flights predicted late from airports starting with a prefix on a weekday."""
    return lookups.find_late_by_prefix_and_day(_scored(spark, data_dir), prefix, dow)


def cluster_scored_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table laid out by origin (one folder each, sorted by key), read back."""
    path = cluster_table(_scored(spark, data_dir), fresh_path(spark, "by-origin"))
    return scan_clustered(spark, path)


# ---------------------------------------------------------------- topics

def _messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(read_table(spark, data_dir, name))


def parse_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flight messages of the flights topic as typed records with their position."""
    return parse_messages(_messages(spark, data_dir, "flight_messages"), FLIGHT_MESSAGE)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight messages that cannot be scored, unchanged, for inspection."""
    return reject_messages(_messages(spark, data_dir, "flight_messages"), FLIGHT_MESSAGE)


def parse_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scored messages as typed records with their position."""
    return parse_messages(_messages(spark, data_dir, "scored_messages"), SCORED_MESSAGE)


def quarantine_bad_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages that cannot be stored, unchanged, for inspection."""
    return reject_messages(_messages(spark, data_dir, "scored_messages"), SCORED_MESSAGE)


def recover_rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined flight messages, publish them again and return their records; the rest stays in quarantine."""
    folder = fresh_path(spark, "recovery")
    return recovery.recover_flights(quarantine_bad_messages(spark, data_dir), _flights(spark, data_dir), Topic(path=f"{folder}/flights_topic"), folder)


def drift_since_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and model feature: how far the flights that arrived for scoring are from the training flights."""
    arrived = parse_flight_messages(spark, data_dir).withColumn("day", utc_day("ts"))
    return drift.feature_drift(arrived, _flights(spark, data_dir))


def encode_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored scored flight as the JSON message the scorer publishes."""
    scored = _scored(spark, data_dir)
    return scored.select("_id", encode_messages(scored).alias("value"))


def merge_scores_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid scored messages into a copy of the keyed table; return the new version."""
    updates = parse_messages(_messages(spark, data_dir, "scored_messages"), SCORED_MESSAGE)
    table = KeyedTable(spark, fresh_path(spark, "scored-table"))
    table.upsert(updates, base=_scored(spark, data_dir))
    return table.read()


# ---------------------------------------------------------------- features and model

def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delayed training flight and about 29% of on-time ones, decided by content."""
    return hash_stratified_sample(_flights(spark, data_dir), seed=delay_model.SAMPLE_SEED)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each category of carrier, dest, origin and dofW over the training file."""
    return ml_features.category_index(_flights(spark, data_dir))


def _featurized(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _flights(spark, data_dir)
    return ml_features.featurizer().fit(train).transform(train)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """_id and the one-hot blocks of each training flight as arrays."""
    return ml_features.one_hot_arrays(_featurized(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """_id, delay class and the model's feature vector (as an array) of each training flight."""
    return _featurized(spark, data_dir).select(
        "_id", delay_class("depdelay").alias("label"), vector_to_array("features").alias("features"))


def _tuned(spark: SparkSession, data_dir: str) -> delay_model.DelayModel:
    return delay_model.tuned_model(spark, _flights(spark, data_dir), table_path(data_dir, "train_flights"))


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 tree on the rebalanced training flights; predictions on every test flight."""
    model = delay_model.depth_model(spark, _flights(spark, data_dir), table_path(data_dir, "train_flights"))
    return delay_model.predictions(model, _flights(spark, data_dir, "test_flights")).select(
        "_id", "label", "prediction")


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of each candidate depth and the chosen one."""
    model = _tuned(spark, data_dir)
    rows = [(d, acc, d == model.depth) for d, acc in model.cv_accuracy]
    return spark.createDataFrame(rows, "max_depth int, cv_accuracy double, chosen boolean")


def score_holdout_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted class of every test flight, from the tuned model."""
    return delay_model.predictions(_tuned(spark, data_dir), _flights(spark, data_dir, "test_flights"))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the tuned model on the labelled test flights."""
    return metrics.accuracy(score_holdout_flights(spark, data_dir))


def holdout_confusion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class totals and confusion shares of the tuned model on the test flights."""
    return metrics.quality_metrics(score_holdout_flights(spark, data_dir), pred="prediction").select(
        "total", "label0", "label1", "pred0", "pred1", "truep", "truen", "falsep", "falsen")


def holdout_prediction_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned model's prediction reports over the test flights, stacked in one result.

    Columns report, k1, k2, label, pred_dtree, countp, countl as in the
    per-batch stream reports, with the model's prediction as ``pred_dtree``.
    """
    test = _flights(spark, data_dir, "test_flights")
    predictions = _tuned(spark, data_dir).score(delay_model.labelled(test)).select(
        *test.columns, "label", F.col("prediction").alias("pred_dtree"))
    return reports.prediction_reports(predictions)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned model, load it back and score the test flights with both copies."""
    model = _tuned(spark, data_dir)
    path = fresh_path(spark, "model")
    for _ in range(2):  # the second copy replaces the first
        model.save(path)
    reloaded = delay_model.load_model(path)
    test = _flights(spark, data_dir, "test_flights")
    first = model.score(test).select(*test.columns, F.col("prediction").alias("_first"))
    return reloaded.score(first).select("_id", F.col("_first").alias("prediction"),
                                        F.col("prediction").alias("reloaded_prediction"))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature slot of the tuned tree, named by feature and category."""
    return _tuned(spark, data_dir).importances(spark)


def delay_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned tree as rules, with the test flights that meet each and how many of these were late."""
    return rules.delay_rules(_tuned(spark, data_dir), _flights(spark, data_dir, "test_flights"))


def choose_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """What announcing test flights as late from each predicted probability on would catch; the best choice is marked."""
    return rules.alert_thresholds(score_holdout_flights(spark, data_dir))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on training and test flights; replace the saved model if the new one predicts the newest flights better."""
    train = _flights(spark, data_dir)
    saved = _tuned(spark, data_dir).save(fresh_path(spark, "promoted-model"))
    newest = retraining.newest_flights(_messages(spark, data_dir, "flight_messages"))
    return retraining.retrain_and_promote(saved, train, train.unionByName(_flights(spark, data_dir, "test_flights")), newest)


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job end to end; returns its one-row summary."""
    run = training_job.run_training(
        spark, _flights(spark, data_dir), _flights(spark, data_dir, "test_flights"),
        table_path(data_dir, "train_flights"), delay_model.model_path(spark, table_path(data_dir, "train_flights")),
        fresh_path(spark, "training-reports"))
    return run.summary


# ---------------------------------------------------------------- streams

def _run_folders(spark: SparkSession, kind: str) -> stream_jobs.Folders:
    return stream_jobs.Folders(fresh_path(spark, kind))


def publish_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every test flight as a JSON message on a new flights topic; return the messages."""
    test = _flights(spark, data_dir, "test_flights")
    topic = Topic(path=fresh_path(spark, "flights-topic"))
    publish_values(test.select(encode_messages(test).alias("value")), topic)
    return read_topic(spark, topic).select("value")


def publish_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line of the delivered files as a message on a new topic; return the messages."""
    topic = Topic(path=fresh_path(spark, "lines-topic"))
    publish_lines(read_table(spark, data_dir, "ontime_csv"), topic)
    return read_topic(spark, topic).select("value")


def score_flight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flights topic with the saved tuned model; return the scored topic's records."""
    model = _tuned(spark, data_dir)
    folders = _run_folders(spark, "score-stream")
    flights = stored_topic(spark, data_dir, "flight_messages")
    scored = stream_jobs.score_topic(spark, flights, model.path, folders)
    return parse_messages(read_topic(spark, scored), SCORED_MESSAGE).select(*SCORED_COLUMNS)


def persist_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the keyed table from the scored topic; return the table."""
    table = stream_jobs.persist_topic(spark, stored_topic(spark, data_dir, "scored_messages"),
                                      _run_folders(spark, "persist-stream"))
    return table.read()


def report_scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction reports of each micro-batch of the scored topic, summed over batches."""
    out = stream_jobs.report_topic(spark, stored_topic(spark, data_dir, "scored_messages"),
                                   _run_folders(spark, "report-stream"))
    return report_totals(spark, out)


def report_scored_batches_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction reports of each day's scored messages, kept by the report stream."""
    out = stream_jobs.report_topic(spark, stored_topic(spark, data_dir, "scored_messages"), _run_folders(spark, "daily-reports"))
    return daily_reports(spark, out)


def prediction_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages whose prediction differs from the one before for the same flight."""
    out = stream_jobs.alert_topic(spark, stored_topic(spark, data_dir, "scored_messages"), _run_folders(spark, "change-alerts"))
    return prediction_changes(spark, out)


def count_stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per micro-batch of the flights topic, summed over batches."""
    out = stream_jobs.count_topic(spark, stored_topic(spark, data_dir, "flight_messages"),
                                  _run_folders(spark, "count-stream"))
    return count_totals(spark, out)


def compact_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed table from the scored topic, fold its batches into one snapshot, read it."""
    table = stream_jobs.persist_topic(spark, stored_topic(spark, data_dir, "scored_messages"),
                                      _run_folders(spark, "compact"))
    version = table.compact()
    return table.read_version(version)


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics over the keyed table built from the scored topic."""
    return metrics.quality_metrics(persist_scored_stream(spark, data_dir))


def stream_table_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual class per origin over the table built from the scored topic."""
    return reports.predicted_vs_actual_by_origin(persist_scored_stream(spark, data_dir))


def score_and_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flights topic, then keep the keyed table of the latest score per flight."""
    model = _tuned(spark, data_dir)
    folders = _run_folders(spark, "score-and-store")
    flights = stored_topic(spark, data_dir, "flight_messages")
    scored = stream_jobs.score_topic(spark, flights, model.path, folders)
    return stream_jobs.persist_topic(spark, scored, folders).read()


def score_cleaned_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, key and score a whole raw export; keep the scores in a keyed table.

    Returns every scored in-scope row (repeats kept).  The keyed table holds
    one row per key, the row that comes last in the export winning.
    """
    model = delay_model.load_model(_tuned(spark, data_dir).path)
    run = fresh_path(spark, "scored-month")
    scored = scoring_job.score_export(read_table(spark, data_dir, "ontime_raw"), model)
    scoring_job.store_scores(spark, scored, f"{run}/rows", f"{run}/table")
    return spark.read.parquet(f"{run}/rows").select(*SCORED_COLUMNS)
