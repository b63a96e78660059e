"""The stream jobs run end to end over topic folders, until caught up.

Each function starts its stream(s) with an ``availableNow`` trigger, waits
until every message present has been processed, and returns where the
output went.  Run with ``Trigger("2 seconds")`` and without waiting, the
same functions are the long-running services.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ontime.ml.model import DelayModel, load_model
from ontime.sources.keyed_table import KeyedTable
from ontime.sources.topics import Topic, read_topic_stream
from ontime.streaming.alerts import start_change_alerts
from ontime.streaming.common import Trigger, UNTIL_CAUGHT_UP, run_until_caught_up
from ontime.streaming.persist import start_persisting
from ontime.streaming.reports import start_batch_counts, start_batch_reports
from ontime.streaming.scoring import start_scoring


@dataclass(frozen=True)
class Folders:
    """Output folders of one run, all under one root."""

    root: str

    def _sub(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def scored_topic(self) -> str:
        return self._sub("scored_topic")

    @property
    def scoring_rejects(self) -> str:
        return self._sub("scoring_rejects")

    @property
    def scoring_checkpoint(self) -> str:
        return self._sub("scoring_checkpoint")

    @property
    def scored_table(self) -> str:
        return self._sub("scored_table")

    @property
    def table_rejects(self) -> str:
        return self._sub("table_rejects")

    @property
    def batch_reports(self) -> str:
        return self._sub("batch_reports")

    @property
    def reports_checkpoint(self) -> str:
        return self._sub("reports_checkpoint")

    @property
    def batch_counts(self) -> str:
        return self._sub("batch_counts")

    @property
    def counts_checkpoint(self) -> str:
        return self._sub("counts_checkpoint")

    @property
    def change_alerts(self) -> str:
        return self._sub("change_alerts")

    @property
    def alerts_checkpoint(self) -> str:
        return self._sub("alerts_checkpoint")


def score_topic(spark: SparkSession, flights: Topic, model_path: str, folders: Folders,
                trigger: Trigger = UNTIL_CAUGHT_UP, max_files_per_trigger: int | None = None,
                scored: Topic | None = None) -> Topic:
    """Score every flight message; returns the scored topic (by default a folder of the run)."""
    model: DelayModel = load_model(model_path)
    scored = scored or Topic(path=folders.scored_topic)
    query = start_scoring(read_topic_stream(spark, flights, max_files_per_trigger), model, scored,
                          folders.scoring_rejects, folders.scoring_checkpoint, trigger)
    if trigger.until_caught_up:
        run_until_caught_up(query)
    return scored


def persist_topic(spark: SparkSession, scored: Topic, folders: Folders,
                  trigger: Trigger = UNTIL_CAUGHT_UP, max_files_per_trigger: int | None = None,
                  compact_every: int | None = None) -> KeyedTable:
    """Keep the keyed table of the latest score per flight; returns the table."""
    table = KeyedTable(spark, folders.scored_table)
    query = start_persisting(read_topic_stream(spark, scored, max_files_per_trigger), table,
                             folders.table_rejects, trigger, compact_every=compact_every)
    if trigger.until_caught_up:
        run_until_caught_up(query)
    return table


def report_topic(spark: SparkSession, scored: Topic, folders: Folders,
                 trigger: Trigger = UNTIL_CAUGHT_UP, max_files_per_trigger: int | None = None) -> str:
    """Prediction reports of each micro-batch; returns their folder."""
    query = start_batch_reports(read_topic_stream(spark, scored, max_files_per_trigger),
                                folders.batch_reports, folders.reports_checkpoint, trigger)
    if trigger.until_caught_up:
        run_until_caught_up(query)
    return folders.batch_reports


def count_topic(spark: SparkSession, flights: Topic, folders: Folders,
                trigger: Trigger = UNTIL_CAUGHT_UP, max_files_per_trigger: int | None = None) -> str:
    """Message counts of each micro-batch; returns their folder."""
    query = start_batch_counts(read_topic_stream(spark, flights, max_files_per_trigger),
                               folders.batch_counts, folders.counts_checkpoint, trigger)
    if trigger.until_caught_up:
        run_until_caught_up(query)
    return folders.batch_counts


def alert_topic(spark: SparkSession, scored: Topic, folders: Folders,
                trigger: Trigger = UNTIL_CAUGHT_UP, max_files_per_trigger: int | None = None,
                remember: str | None = None) -> str:
    """Alerts when a flight's prediction changes; returns their folder (read it with ``prediction_changes``)."""
    query = start_change_alerts(read_topic_stream(spark, scored, max_files_per_trigger),
                                folders.change_alerts, folders.alerts_checkpoint, trigger, remember)
    if trigger.until_caught_up:
        run_until_caught_up(query)
    return folders.change_alerts
