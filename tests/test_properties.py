"""Properties of the scalar expressions over generated inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ontime.functions.columns import delay_class, flight_id
from ontime.ml.sampling import content_uniform
from ontime.sources.topics import Topic, _kafka_sink_options

parts = st.one_of(st.none(), st.text(alphabet="AB _-%x1", max_size=4))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(parts, parts, parts, parts, parts), min_size=1, max_size=20))
def test_flight_id_joins_parts_or_is_null(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    got = [r[0] for r in df.select(flight_id("a", "b", "c", "d", "e")).collect()]
    want = [None if any(p is None for p in r) else "_".join(r) for r in rows]
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=2000, allow_nan=False)), min_size=1,
                max_size=30))
def test_delay_class_of_non_negative_delays(spark, delays):
    df = spark.createDataFrame([(d,) for d in delays], "d double")
    got = [r[0] for r in df.select(delay_class("d")).collect()]
    assert got == [None if d is None else (1.0 if d >= 40 else 0.0) for d in delays]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=5), st.integers(-5, 5)), min_size=1, max_size=30))
def test_content_draw_is_in_unit_interval_and_repeatable(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    first = [r[0] for r in df.select(content_uniform(df, 36)).collect()]
    again = [r.u for r in df.repartition(3).select("k", "v", content_uniform(df, 36).alias("u")).collect()]
    assert all(0.0 <= u < 1.0 for u in first)
    assert sorted(first) == sorted(again)


def test_kafka_sink_takes_the_subscribed_topic():
    # Broker address made up for the test; nothing connects to it.
    topic = Topic(kafka={"kafka.bootstrap.servers": "broker:9092", "subscribe": "flights"})
    assert topic.is_kafka and not Topic(path="/x").is_kafka
    assert _kafka_sink_options(topic) == {"kafka.bootstrap.servers": "broker:9092", "topic": "flights"}
