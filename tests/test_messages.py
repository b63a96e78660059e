"""Message validation on hand-made texts, one per kind of fault."""

from __future__ import annotations

import pytest

from ontime.functions.messages import FLIGHT_MESSAGE, SCORED_MESSAGE, decode_messages

# A valid flight message made up for the test; the cases below alter it.
GOOD = ('{"_id":"AA_1","dofW":1,"carrier":"AA","origin":"ATL","dest":"ORD","crsdephour":17,'
        '"crsdeptime":1700,"crsarrtime":1912.0,"crselapsedtime":132.0,"dist":606.0}')

CASES = [
    ("valid", GOOD, True),
    ("cut off", GOOD[:-1], False),
    ("cut early", GOOD[:60], False),
    ("empty", "", False),
    ("json null", "null", False),
    ("array", "[" + GOOD + "]", False),
    ("not json", "{bad", False),
    ("weekday as text", GOOD.replace('"dofW":1', '"dofW":"1"'), False),
    ("carrier as number", GOOD.replace('"carrier":"AA"', '"carrier":12'), False),
    ("whole weekday as decimal", GOOD.replace('"dofW":1', '"dofW":1.0'), True),
    ("fractional weekday", GOOD.replace('"dofW":1', '"dofW":1.5'), False),
    ("null distance", GOOD.replace('"dist":606.0', '"dist":null'), False),
    ("missing distance", GOOD.replace(',"dist":606.0', ""), False),
    ("optional delay of wrong type", GOOD[:-1] + ',"depdelay":"x"}', True),
    ("extra nested field", GOOD[:-1] + ',"remark":{"a":[1,2]}}', True),
    ("trailing text", GOOD + " trailing", False),
    ("key in other case", GOOD.replace('"_id"', '"_ID"'), False),
    ("leading blanks", "  " + GOOD, True),
    ("exponent number", GOOD.replace('"crsdeptime":1700', '"crsdeptime":1.7e3'), True),
    ("boolean weekday", GOOD.replace('"dofW":1', '"dofW":true'), False),
    ("json string", '"just a string"', False),
    ("json number", "42", False),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, i, None, text) for i, (_, text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "partition int, offset long, ts timestamp, value string")
    return {r.offset: r for r in decode_messages(df, FLIGHT_MESSAGE).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_flight_message_validity(decoded, i):
    assert decoded[i]._valid is CASES[i][2]


def test_valid_message_values(decoded):
    row = decoded[0]
    assert (row.dofW, row.crsdeptime, row.depdelay, row.dist) == (1, 1700.0, None, 606.0)
    assert decoded[18].crsdeptime == 1700.0 and decoded[9].dofW == 1


def test_scored_message_label_may_be_missing(spark):
    # Scored messages made up for the test.
    base = ('{"_id":"AA_1","dofW":1,"carrier":"AA","origin":"ATL","dest":"ORD","crsdephour":17,'
            '"crsdeptime":1700.0,"crsarrtime":1912.0,"crselapsedtime":132.0,"pred_dtree":1.0')
    rows = [(0, 0, None, base + "}"), (0, 1, None, base + ',"label":0.0}'), (0, 2, None, base + ',"label":null}'),
            (0, 3, None, base.replace(',"pred_dtree":1.0', "") + "}")]
    df = spark.createDataFrame(rows, "partition int, offset long, ts timestamp, value string")
    got = {r.offset: (r._valid, r.label) for r in decode_messages(df, SCORED_MESSAGE).collect()}
    assert got == {0: (True, None), 1: (True, 0.0), 2: (True, None), 3: (False, None)}
