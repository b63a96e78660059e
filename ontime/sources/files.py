"""CSV exports and JSON-lines files.

CSV is parsed by Spark's own CSV parser, either from files (``scan_raw_csv``)
or from a table of delivered lines (``parse_csv_lines``, through
``from_csv``), with the same options: the 13 RAW columns bound by position,
empty fields null, dates ``yyyy-MM-dd``, and PERMISSIVE mode so that a field
that does not parse becomes null while the rest of its line is kept.  A
trailing comma adds an unnamed 14th field, which PERMISSIVE mode ignores
(DROPMALFORMED would drop every such line).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ontime.schemas import RAW, ddl

CSV_OPTIONS = {"dateFormat": "yyyy-MM-dd", "mode": "PERMISSIVE", "escape": '"'}

# Decimal numbers are read as text first: Java's parser would also take "132d", "NaN" or hexadecimal.
_AS_TEXT = StructType([StructField(f.name, StringType() if f.dataType == DoubleType() else f.dataType) for f in RAW.fields])
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _typed(prefix: str = "") -> list[Column]:
    """The RAW columns of rows read with ``_AS_TEXT``."""
    return [(F.when(F.col(prefix + f.name).rlike(_DECIMAL), F.col(prefix + f.name).try_cast("double"))
             if f.dataType == DoubleType() else F.col(prefix + f.name)).alias(f.name) for f in RAW.fields]


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_raw_csv(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read export CSV files with a header and the declared RAW schema."""
    return (spark.read.schema(_AS_TEXT).options(header="true", **CSV_OPTIONS)
            .csv(_paths(paths)).select(*_typed()))


_TEXT = StructType([StructField(f.name, StringType()) for f in RAW.fields])
# Quoted fields, closed or cut off.  A quote inside an unquoted field is an ordinary character.
_QUOTED = r'(^|,)"(?:[^"]|"")*+(?:"|$)'
# What a field of each type must look like, besides being in the type's range.
_FORMS = {"int": r"^-?[0-9]+$", "double": r"^-?[0-9]+(\.[0-9]+)?$", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


def _body(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """The lines that hold data: neither headers nor blank."""
    return lines.where((F.col("line_no") != F.lit(header_line)) & ~F.col("line").rlike(r"^\s*$"))


def bad_csv_lines(lines: DataFrame) -> DataFrame:
    """Lines with missing or unreadable fields, unchanged, with the columns of those fields in ``bad_fields``.

    A field is missing if the line ends before it.  It is unreadable if it isn't
    empty and isn't written as its column's type.  An empty field is null, not bad.
    """
    fields = F.length(F.regexp_replace(F.regexp_replace("line", _QUOTED, "$1"), "[^,]", "")) + 1
    parsed = _body(lines).select("*", F.from_csv("line", ddl(_TEXT), CSV_OPTIONS).alias("_text"), fields.alias("_fields"))
    bad = []
    for i, f in enumerate(RAW.fields):
        kind, text = f.dataType.simpleString(), F.col(f"_text.{f.name}")
        wrong = F.col("_fields") <= i
        if kind in _FORMS:
            value = text.try_cast(f.dataType)
            readable = text.rlike(_FORMS[kind]) & value.isNotNull()
            if kind == "double":
                readable = readable & (F.abs(value) < float("inf"))
            wrong = wrong | F.coalesce((text != "") & ~readable, F.lit(False))
        bad.append(F.when(wrong, F.lit(f.name)))
    found = parsed.select(*lines.columns, F.array_compact(F.array(*bad)).alias("bad_fields"))
    return found.where(F.size("bad_fields") > 0)


def parse_csv_lines(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Parse a table of CSV lines (file_name, line_no, line) into RAW rows.

    The header line of each file and blank lines give no row; every other
    line gives one row, keeping its file_name and line_no.
    """
    parsed = F.from_csv(F.col("line"), ddl(_AS_TEXT), CSV_OPTIONS)
    return _body(lines, header_line).select("file_name", "line_no", parsed.alias("_r")).select(
        "file_name", "line_no", *_typed("_r."))


def scan_json(spark: SparkSession, paths: str | Iterable[str], schema: StructType) -> DataFrame:
    """Read JSON lines with a declared schema (no inference)."""
    return spark.read.schema(schema).json(_paths(paths))


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines; by default fail if the path exists.  Null fields are omitted."""
    df.write.mode(mode).json(path)


def scan_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """The lines of text files: ``file_name``, ``line_no`` (from 1) and ``line``.

    Large files are read in parts by several tasks.  A first pass counts the
    lines of each part, and the parts before it give a line its number.
    """
    lines = spark.read.text(_paths(paths)).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    parts = lines.groupBy("file_name", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file_name", "part", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return lines.join(parts, ["file_name", "part"]).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")
