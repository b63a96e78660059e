"""Links between vectors of different cells and blocks, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ontime.llm import embedding_dedup


def _components(near: np.ndarray) -> list[int]:
    root = list(range(len(near)))
    for i in range(len(near)):
        if root[i] == i:
            waiting = [i]
            while waiting:
                for j in np.flatnonzero(near[waiting.pop()]).tolist():
                    if root[j] > i:
                        root[j] = i
                        waiting.append(j)
    return root


@pytest.mark.parametrize(("cell", "block"), [(100, 4096), (60, 30), (5000, 50)])
def test_every_link_is_found_once(spark, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(6)
    # Chains of close vectors that cross the cells, a large group of near copies, and single vectors.
    vectors = [rng.normal(size=12)]
    for i in range(1, 900):
        step = 0.35 if i < 500 else 0.02
        vectors.append(rng.normal(size=12) * 2 if i % 40 == 0 or i > 750 else vectors[-1] + step * rng.normal(size=12) * np.linalg.norm(vectors[-1]) / 3.5)
    vectors = np.array(vectors, np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = embedding_dedup.link_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>"))
    rows = sorted(found.select("vec_id", "n_links", "component_id").collect())
    assert [r.n_links for r in rows] == (near.sum(axis=1) - 1).tolist()
    assert [r.component_id for r in rows] == _components(near)
