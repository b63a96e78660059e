"""Personal data: base spans against Python's ``re``, and identifiers that only their context gives away."""

from __future__ import annotations

import random
import re

import pytest

from ontime.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def _texts() -> list[str | None]:
    """Made-up texts; none of the identifiers belongs to anybody."""
    rng = random.Random(3)
    pieces = ["a@b.c", ".@d.e", "x_y%z@mail-7.example.com", "@", "..", "10.0.0.255", "10.0.0.256", "1.2.3.4.5.6.7.8", "007.01.1.000",
              "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111112", "+1 (017) 555-7713", "+44 20 7946 0958", "+1", "++49 30 1234567",
              " ", "  ", "é", "ü ", "word ", "the ", ", ", "\n", "-", "7", "😀", "(", ")", "+12345678901234567"]
    return [*("".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(300)),
            None, "", " ", "7" * 50000, "a" * 50000, "a." * 20000 + "@x.y", "1." * 20000, "+" + "(" * 20000, "x@y" + ".z" * 20000, "a@b.de " * 3000]


@pytest.mark.parametrize("known", [True, False])
def test_base_spans_equal_plain_search(spark, known):
    texts = _texts() if known else []
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, kind string, row int")
    found = sorted((r.doc_id, [tuple(s) for s in r.base]) for r in personal_data.find_personal_data(docs).collect())
    assert found == sorted((i // 2, _plain_spans(t or "")) for i, t in enumerate(texts))


def test_contexts_reveal_other_identifiers(spark):
    # Made-up chat lines: numbers without a country code follow the same words as complete ones.
    rows = [f"hello {i}, please call me at +1 (555) 010-{1000 + i} tonight or later" for i in range(30)]
    rows += ["so please call me at 555-0199-22, thanks", "my number is 555-0199-22 as ever", "the order no. 1234567 is late",
             "it cost 1000000 in all", "please call me at noon"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string"))
    revealed = {(r.doc_id, s.kind, rows[r.doc_id][s.start:s.end]) for r in found.collect() for s in r.discovered}
    assert revealed == {(30, "phone", "555-0199-22"), (31, "phone", "555-0199-22")}


def test_a_rare_context_reveals_nothing(spark):
    # Made-up lines: three numbers are too few to trust their context.
    rows = [f"please call me at +1 (555) 010-{1000 + i} tonight" for i in range(3)] + ["please call me at 555-0199-22 tonight"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string"))
    assert not any(r.discovered for r in found.collect())
