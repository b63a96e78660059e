"""Operators against plain-Python computations of the same result."""

from __future__ import annotations

import random

import pandas as pd

from ontime.functions.columns import departure_hour
from ontime.operators.latest import latest_per_key, merge_by_order


def test_departure_hour_for_every_clock_value(spark):
    df = spark.range(0, 2401).selectExpr("cast(id as int) as t")
    got = {r.t: r.h for r in df.select("t", departure_hour("t").alias("h")).collect()}
    assert got == {t: (t + 50) // 100 for t in range(2401)}


def _messages(seed: int, n: int = 3000):
    # Messages made up for the test: one key holds a third of all rows, and
    # positions repeat across partitions.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else f"K{rng.randrange(400)}"
        rows.append((key, rng.randrange(50), rng.randrange(1000), rng.randrange(3), float(i)))
    return rows


def _expected_latest(rows):
    pdf = pd.DataFrame(rows, columns=["key", "ts", "offset", "partition", "payload"])
    pdf = pdf.sort_values(["key", "ts", "offset", "partition"]).groupby("key").tail(1)
    return {r.key: (r.ts, r.offset, r.partition, r.payload) for r in pdf.itertuples()}


def test_latest_per_key_with_a_hot_key_matches_pandas(spark):
    for seed in (1, 2, 3):
        rows = _messages(seed)
        # Drop exact position duplicates: a position identifies one message.
        seen, unique = set(), []
        for r in rows:
            if (r[0], r[1], r[2], r[3]) not in seen:
                seen.add((r[0], r[1], r[2], r[3]))
                unique.append(r)
        df = spark.createDataFrame(unique, "_id string, ts long, offset long, partition int, payload double")
        got = latest_per_key(df.repartition(7), "_id", ("ts", "offset", "partition"),
                             ["_id", "ts", "offset", "partition", "payload"]).collect()
        assert {r._id: (r.ts, r.offset, r.partition, r.payload) for r in got} == _expected_latest(unique)


def test_merge_by_order_matches_pandas(spark):
    rng = random.Random(7)
    # Base rows made up for the test: half without a position (loaded in bulk).
    base = [(f"K{i}", None if i % 2 else rng.randrange(50), rng.randrange(100), 0, -float(i)) for i in range(300)]
    upd = [(f"K{rng.randrange(450)}", rng.randrange(50), rng.randrange(100), rng.randrange(3), float(i))
           for i in range(600)]
    seen, unique = set(), []
    for r in upd:
        if r[:4] not in seen:
            seen.add(r[:4])
            unique.append(r)
    schema = "_id string, ts long, offset long, partition int, payload double"
    cols = ["_id", "payload"]
    order = ("ts", "offset", "partition")
    latest = latest_per_key(spark.createDataFrame(unique, schema), "_id", order, cols + list(order))
    got = merge_by_order(spark.createDataFrame(base, schema), latest, "_id", order, cols).collect()
    want = {}
    for r in base:
        want[r[0]] = r
    for key, (ts, off, part, payload) in _expected_latest(unique).items():
        old = want.get(key)
        if old is None or old[1] is None or (ts, off, part) > (old[1], old[2], old[3]):
            want[key] = (key, ts, off, part, payload)
    assert {r._id: r.payload for r in got} == {k: v[4] for k, v in want.items()}
