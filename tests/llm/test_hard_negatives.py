"""Hard negatives against a full comparison, on made-up vectors with ties, gaps and repeated rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ontime.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, id string"


def _rows(scale: float) -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(0, 12, 900)] + 0.6 * rng.normal(size=(900, 24))
    vectors = (scale * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    vectors[50:80] = vectors[50]  # ties
    rows = [(i, v.tolist(), int(i * 7 % 5), "x", "y") for i, v in enumerate(vectors)]
    rows[3] = (3, None, 1, "x", "y")
    rows[10] = (10, rows[10][1], None, "x", "y")
    rows[20] = (20, [None, 1.0], 1, "x", "y")
    rows[30] = (30, [math.inf] * 24, 1, "x", "y")
    rows[31] = (31, [math.nan] * 24, 1, "x", "y")
    rows[40] = (40, [], 1, "x", "y")
    rows[41] = (41, [0.5, -0.25], 1, "x", "y")
    return [*rows, rows[5], rows[60], (None, rows[6][1], 1, "x", "y"), (900, rows[7][1], 99, "x", "y")]


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a, (anchor, label) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(anchor, v)), i, own == label) for i, (v, own) in usable.items() if i != a)
        for positive, p, _ in [s for s in scores if s[2]][:5]:
            inside = [(-n, i) for n, i, same in scores if not same and 80 * -positive <= 100 * -n <= 100 * -positive]
            found += [(a, p, rank, i, -positive, n) for rank, (n, i) in enumerate(inside[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize(("scale", "anchors"), [(1, 8192), (1, 20), (90000, 8192)])
def test_equals_a_full_comparison(spark, monkeypatch, scale, anchors):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    rows = _rows(scale)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == _expected(rows, 10)


def test_blocks_of_rows_are_merged(spark, monkeypatch):
    rows = _rows(1)
    block = hard_negatives.Columns(np.arange(900), np.zeros(900), np.array(
        [v if v and len(v) == 24 and None not in v and math.isfinite(v[0]) else [0] * 24 for _, v, *_ in rows[:900]]))
    anchor = block.values[:, 0]
    (ids, score), = block.scan(anchor, np.ones(900, bool), np.array([[-np.inf, np.inf]]), 7)
    exact = anchor @ block.values
    np.testing.assert_allclose(score, np.sort(exact)[::-1][:7])
    np.testing.assert_allclose(exact[ids], score)


def test_nothing_to_compare(spark):
    for rows in ([], [(3, None, 1, "x", "y")], [(10, [1.0], 1, "x", "y")]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0").count() == 0
