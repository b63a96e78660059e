"""Scalar column expressions for flight records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.schemas import DELAY_THRESHOLD


def departure_hour(hhmm: Column | str) -> Column:
    """Scheduled hour from an HHMM clock number, rounded half up: 1049 -> 10, 1050 -> 11, 2350 -> 24."""
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    # Integer arithmetic equals HALF_UP rounding of hhmm / 100 for non-negative clock numbers.
    return F.floor((c.cast("long") + F.lit(50)) / F.lit(100)).cast("int")


def flight_date(date: Column | str) -> Column:
    """The flight date rendered as yyyy-MM-dd text."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_format(c, "yyyy-MM-dd")


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def flight_id(carrier, fldate, origin, dest, flnum) -> Column:
    """Flight key carrier_date_origin_dest_number, e.g. AA_2017-01-01_ATL_LGA_1678.

    Parts are used verbatim.  ``concat`` yields null when any part is null, so
    a flight with a missing part gets no key (``concat_ws`` would skip it and
    produce a shorter, colliding key).
    """
    parts = [F.col(p) if isinstance(p, str) else p for p in (carrier, fldate, origin, dest, flnum)]
    sep = F.lit("_")
    return F.concat(parts[0], sep, parts[1], sep, parts[2], sep, parts[3], sep, parts[4])


def delay_class(delay: Column | str, threshold: float = DELAY_THRESHOLD, strict: bool = True) -> Column:
    """1.0 for a delay of ``threshold`` minutes or more, 0.0 below, null for a null delay.

    With ``strict`` a negative or NaN delay fails the job, as a bucketing of
    [0, threshold, inf) does; otherwise such delays also give null.
    """
    c = F.col(delay) if isinstance(delay, str) else delay
    bad = F.isnan(c) | (c < F.lit(0.0))
    invalid = (F.raise_error(F.lit("delay must be a non-negative number")).cast("double")
               if strict else F.lit(None).cast("double"))
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(bad, invalid)
            .when(c >= F.lit(float(threshold)), F.lit(1.0))
            .otherwise(F.lit(0.0)))


def late_flag(delay: Column | str, threshold: float = DELAY_THRESHOLD) -> Column:
    """1.0 for a delay of ``threshold`` minutes or more, 0.0 below (also for an early flight), null if unknown."""
    c = F.col(delay) if isinstance(delay, str) else delay
    return F.when(~F.isnan(c), (c >= F.lit(float(threshold))).cast("double"))


def is_complete(columns: list[str], types: dict[str, str]) -> Column:
    """True when none of the columns is null, and no floating column is NaN."""
    cond = F.lit(True)
    for name in columns:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if types.get(name) in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return cond
