"""Declared schemas and scope constants for the flight record shapes.

Inference is never used: every reader binds one of these schemas, so a file
with a missing or extra column fails or nulls predictably instead of silently
changing type.

Shapes:
  RAW      the 13 upper-case columns of the monthly on-time export
  CLEAN    RAW renamed to lower case, plus the departure hour
  FLIGHT   keyed flight record used for training, testing and the flights topic
  SCORED   FLIGHT without delays and distance, plus the actual and predicted class
"""

from pyspark.sql import types as T

# Airports in the delay model's scope, as the cleaning job lists them.  "JKF" is
# kept as written (so JFK is out of scope) to reproduce the project's counts.
HUB_AIRPORTS = ("ORD", "JKF", "LGA", "EWR", "BOS", "IAH", "ATL", "DEN", "SFO", "MIA")

# Carriers in the delay model's scope.
CARRIERS = ("AA", "UA", "DL", "WN")

# A departure this many minutes late (or more) is "delayed".
DELAY_THRESHOLD = 40.0


def _struct(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

RAW = _struct([
    ("DAY_OF_MONTH", _I), ("DAY_OF_WEEK", _I), ("FL_DATE", T.DateType()),
    ("CARRIER", _S), ("FL_NUM", _S), ("ORIGIN", _S), ("DEST", _S),
    ("CRS_DEP_TIME", _I), ("DEP_DELAY_NEW", _D), ("CRS_ARR_TIME", _I),
    ("ARR_DELAY_NEW", _D), ("CRS_ELAPSED_TIME", _D), ("DISTANCE", _D),
])

CLEAN = _struct([
    ("dofM", _I), ("dofW", _I), ("fldate", _S), ("carrier", _S), ("flnum", _S),
    ("origin", _S), ("dest", _S), ("crsdephour", _I), ("crsdeptime", _I),
    ("depdelay", _D), ("crsarrtime", _I), ("arrdelay", _D),
    ("crselapsedtime", _D), ("dist", _D),
])

FLIGHT = _struct([
    ("_id", _S), ("dofW", _I), ("carrier", _S), ("origin", _S), ("dest", _S),
    ("crsdephour", _I), ("crsdeptime", _D), ("depdelay", _D), ("crsarrtime", _D),
    ("arrdelay", _D), ("crselapsedtime", _D), ("dist", _D),
])

SCORED = _struct([
    ("_id", _S), ("dofW", _I), ("carrier", _S), ("origin", _S), ("dest", _S),
    ("crsdephour", _I), ("crsdeptime", _D), ("crsarrtime", _D),
    ("crselapsedtime", _D), ("label", _D), ("pred_dtree", _D),
])

# A topic message: its position, append time and JSON text.
MESSAGE = T.StructType([
    T.StructField("partition", _I, True),
    T.StructField("offset", _L, True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("value", _S, True),
])

# Delivered CSV text, one row per line of each export file.
CSV_LINES = T.StructType([
    T.StructField("file_name", _S, True),
    T.StructField("line_no", _L, True),
    T.StructField("line", _S, True),
])

RAW_COLUMNS = [f.name for f in RAW.fields]
CLEAN_COLUMNS = [f.name for f in CLEAN.fields]
FLIGHT_COLUMNS = [f.name for f in FLIGHT.fields]
SCORED_COLUMNS = [f.name for f in SCORED.fields]

# Position columns of a message, in the order that decides "latest".
MESSAGE_ORDER = ("ts", "offset", "partition")


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL column list, e.g. ``a int, b string``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
