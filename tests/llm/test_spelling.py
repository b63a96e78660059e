"""Spelling variants against a comparison of all words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ontime.llm import spelling


def _apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode()))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if _apart(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b if n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form.get(w) else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if form.get(w) else None) for w in n}


def _texts() -> list[str | None]:
    rng = random.Random(8)
    stems = ["".join(rng.choices("abÉéÿ", k=rng.randint(4, 9))) for _ in range(60)] + ["thousand", "Thousand", "a" * 700, "ab" * 300]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([2, 5, 40])
        for _ in range(12):
            i = rng.randrange(len(stem))
            words += [stem[:i] + rng.choice(["", "a", "b", "é", "ab"]) + stem[i + 1:]] * rng.choice([1, 3, 4, 9])
    rng.shuffle(words)
    return [*(rng.choice([" ", ", ", "\n", "1"]).join(words[i:i + 50]) for i in range(0, len(words), 50)), None, "", "× ÷ 123 ß"]


@pytest.mark.parametrize("indexed", [16384, 40])
def test_equals_a_comparison_of_all_words(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)  # a small index also splits common halves
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, word string, n int")
    assert set(map(tuple, spelling.spelling_variants(docs.repartition(3)).collect())) == expected(texts)


def test_no_words(spark):
    for rows in ([], [(1, None), (2, "")]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 0
