"""UTC time bins computed from epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def tumbling_start(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` (aligned to 1970-01-01 UTC) holding ``ts``."""
    width = seconds * _MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("long") * F.lit(width))


def minute_utc(ts: Column) -> Column:
    return tumbling_start(ts, 60)


def hour_utc(ts: Column) -> Column:
    return tumbling_start(ts, 3600)


def day_utc(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * _MICROS)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Timestamp as fractional seconds since the epoch."""
    return F.unix_micros(ts).cast("double") / F.lit(float(_MICROS))
