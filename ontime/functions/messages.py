"""Decoding and encoding of topic messages (one JSON object per message).

A message is valid when its text is a JSON object whose required fields are
present, non-null and of the right JSON type: strings for codes and keys,
numbers for the rest (an integer is accepted where a double is expected, and
whole-number fields must hold whole numbers).  Optional fields may be missing
or null.  Unknown fields are ignored.

Validation parses each text once with ``from_json`` into fields of Spark's
VARIANT type: text that is not a JSON object (cut-off text, ``{bad``, empty,
``null``, an array) leaves every field null, and ``schema_of_variant`` gives
each field's JSON type exactly, so a weekday written as a string or a key
written as a number is caught, where a typed ``from_json`` would coerce or
null it silently.  Everything stays inside the JVM, in whole-stage generated
code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.schemas import FLIGHT, FLIGHT_COLUMNS, SCORED, SCORED_COLUMNS

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_FIELDS = "_fields"
VALID = "_valid"


@dataclass(frozen=True)
class MessageSpec:
    """Fields of one message shape, by JSON type, and the output column order."""

    strings: tuple[str, ...]
    whole_numbers: tuple[str, ...]
    numbers: tuple[str, ...]
    optional_numbers: tuple[str, ...]
    columns: tuple[str, ...]
    integral: tuple[str, ...]
    require_whole: bool


FLIGHT_MESSAGE = MessageSpec(
    strings=("_id", "carrier", "origin", "dest"),
    whole_numbers=("dofW", "crsdephour"),
    numbers=("crsdeptime", "crsarrtime", "crselapsedtime", "dist"),
    optional_numbers=("depdelay", "arrdelay"),
    columns=tuple(FLIGHT_COLUMNS),
    integral=tuple(f.name for f in FLIGHT.fields if f.dataType.simpleString() == "int"),
    require_whole=True,
)

SCORED_MESSAGE = MessageSpec(
    strings=("_id", "carrier", "origin", "dest"),
    whole_numbers=("dofW", "crsdephour"),
    numbers=("crsdeptime", "crsarrtime", "crselapsedtime", "pred_dtree"),
    optional_numbers=("label",),
    columns=tuple(SCORED_COLUMNS),
    integral=tuple(f.name for f in SCORED.fields if f.dataType.simpleString() == "int"),
    require_whole=False,
)


def _json_type(field: str) -> Column:
    """The JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (null), or null if absent."""
    return F.schema_of_variant(F.col(_FIELDS)[field])


def _is_number(field: str) -> Column:
    t = _json_type(field)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _number(field: str) -> Column:
    return F.try_variant_get(F.col(_FIELDS)[field], "$", "double")


def decode_messages(messages: DataFrame, spec: MessageSpec, value: str = "value") -> DataFrame:
    """Add the typed fields of ``spec`` and a boolean ``_valid`` to each message.

    The text is parsed once by ``from_json`` into a struct whose fields are
    VARIANT values, so each field keeps its JSON type; text that is not a
    JSON object (cut off, an array, ``null``, empty) leaves every field null.
    Invalid messages keep null fields; callers split on ``_valid``.
    """
    names = list(dict.fromkeys([*spec.strings, *spec.whole_numbers, *spec.numbers, *spec.optional_numbers]))
    schema = "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"
    parsed = messages.withColumn(_FIELDS, F.from_json(F.col(value), schema, {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))
    # The parser stops after the first JSON value; text after it (or before a
    # non-object) makes the message not a single JSON object.
    text = F.trim(F.col(value), F.lit(" \t\r\n"))
    valid = F.col(_FIELDS).isNotNull() & text.startswith("{") & text.endswith("}")
    valid = valid & (F.json_array_length(F.concat(F.lit("["), F.col(value), F.lit("]"))) == 1)
    for f in spec.strings:
        valid = valid & (_json_type(f) == F.lit("STRING"))
    for f in spec.whole_numbers + spec.numbers:
        valid = valid & _is_number(f) & (F.abs(_number(f)) < F.lit(float("inf")))
    if spec.require_whole:
        for f in spec.whole_numbers:
            n = _number(f)
            valid = valid & (n == F.floor(n)) & (F.abs(n) < F.lit(2.0 ** 31))
    typed = []
    for c in spec.columns:
        if c in spec.strings:
            typed.append(F.try_variant_get(F.col(_FIELDS)[c], "$", "string").alias(c))
        elif c in spec.optional_numbers:
            typed.append(F.when(_is_number(c), _number(c)).alias(c))
        elif c in spec.integral:
            typed.append(_number(c).try_cast("int").alias(c))
        else:
            typed.append(_number(c).alias(c))
    flag = F.coalesce(valid, F.lit(False)).alias(VALID)
    # The decoded row leaves through a generator: filters on ``_valid`` cannot
    # be pushed below it, so the optimizer cannot copy the JSON parse into
    # every field test of the filter; each message is parsed exactly once.
    row = F.struct(*[F.col(c) for c in messages.columns], *typed, flag)
    return parsed.select(F.inline(F.array(row)))


def parse_messages(messages: DataFrame, spec: MessageSpec) -> DataFrame:
    """Valid messages as typed records, keeping partition, offset and ts."""
    decoded = decode_messages(messages, spec)
    return decoded.where(F.col(VALID)).select("partition", "offset", "ts", *spec.columns)


def reject_messages(messages: DataFrame, spec: MessageSpec) -> DataFrame:
    """Messages that are not valid, unchanged: partition, offset, ts and value."""
    decoded = decode_messages(messages, spec)
    return decoded.where(~F.col(VALID)).select("partition", "offset", "ts", "value")


def encode_messages(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row with the row's non-null columns (null fields are omitted)."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
