"""The stages of the corpus pipeline one after another, and helpers for hot keys and clashing names."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ontime.llm import shingle_join
from ontime.llm.exact_dedup import drop_duplicates
from ontime.llm.repeat_filter import bits_for, marked_among, repeated_bits
from ontime.llm.shared import join_hub, stored
from ontime.llm.shingle_join import drop_near_duplicates

CLASHING = ["_key", "_digest", "_maybe", "_row", "_id", "key", "row", "size", "digest", "node"]


def test_a_hub_is_split_in_joins(spark):
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        # Two of three rows have node 7.
        links = stored(spark.range(0, 60000, 1, 12).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("node"), F.col("id").alias("root")), "links")
        least = links.groupBy("node").agg(F.min("root").alias("low"))
        joined = join_hub(links, least, "node")
        assert joined.columns == ["node", "root", "low"]
        rows = joined.collect()
        assert len(rows) == 60000 and all(r.low == (1 if r.node == 7 else r.node) for r in rows)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_unmarked_hashes_leave_their_lists(spark):
    lists = spark.createDataFrame([(1, [1, 2, 3]), (2, []), (3, None), (4, [3, 4]), (5, [9, 3])], "id int, hashes array<bigint>")
    plane = repeated_bits(spark.createDataFrame([(3,), (4,)], "hash bigint"), bits_for(2), "once")
    found = {r.id: r.left or [] for r in lists.select("id", marked_among(lists, plane, F.col("hashes")).alias("left")).collect()}
    assert found == {1: [3], 2: [], 3: [], 4: [3, 4], 5: [3]}


@pytest.mark.parametrize("drop", [drop_duplicates, drop_near_duplicates])
def test_columns_named_like_helpers_stay(spark, drop):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, *["a"] * len(CLASHING)), (2, text + " " if drop is drop_duplicates else text + " more", *["b"] * len(CLASHING)),
            (3, "something else", *["c"] * len(CLASHING)), (4, None, *[None] * len(CLASHING))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, " + ", ".join(f"`{c}` string" for c in CLASHING))
    left = drop(docs)
    assert left.columns == docs.columns
    if drop is drop_duplicates:  # the text of row 2 ends in a space more, which counts
        assert sorted(map(tuple, left.collect())) == sorted(rows, key=lambda r: r[0])
        left = drop(docs.withColumn("text", F.rtrim("text")))
    assert sorted(map(tuple, left.collect()), key=lambda r: r[0]) == [rows[0], *rows[2:]]


def test_stages_one_after_another(spark, odd_dir):
    """On tables with nulls and repeated rows: each stage keeps the columns, adds no document, and the last packs what came to it."""
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, texts = docs.columns, {r.text for r in docs.select("text").collect()}
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), name)
        assert docs.columns == columns
        assert {r.text for r in docs.select("text").collect()} <= texts
        counts.append(docs.count())
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert filled and all(r.n == r.end <= 2048 for r in filled)


def test_stages_on_empty_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd_dir), name)
        assert docs.count() == 0


def test_long_texts_are_only_compared_with_near_copies(spark, monkeypatch):
    """Made-up texts of up to 20000 words that share a passage; each fifth one has a near copy, some shorter by up to 18%."""
    rng = np.random.default_rng(5)
    passage, rows, expected = " ".join(f"p{i}" for i in range(400)), [], {}
    for i in range(60):
        words = [f"w{w}" for w in rng.integers(1 << 40, size=int(rng.integers(4700, 20000)))]
        rows.append((2 * i, f"{passage} {' '.join(words)}"))
        if i % 5 == 0:
            rows.append((2 * i + 1, f"{passage} {' '.join(words[:int(len(words) * (1 - 0.003 * (i + 5)))])}"))
        expected |= {r[0]: 2 * i for r in rows if r[0] >= 2 * i}
    compared = {}

    def counted(df, name):
        compared[name] = (kept := stored(df, name)).count()
        return kept

    monkeypatch.setattr(shingle_join, "stored", counted)
    found = shingle_join.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert compared["near-shingles"] == 24
