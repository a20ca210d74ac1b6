"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

UNIT_MICROS = {"seconds": MICROS_PER_SECOND, "minutes": MICROS_PER_MINUTE, "hours": MICROS_PER_HOUR}


def elapsed(later: Column, earlier: Column, unit: str = "minutes") -> Column:
    """``later - earlier`` as a fractional number of ``unit``."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros / F.lit(float(UNIT_MICROS[unit]))


def utc_hour(ts: Column) -> Column:
    """Whole UTC hour of day (0-23) of a timestamp."""
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def hour_angle(hour: Column) -> Column:
    """Position of an hour on the 24-hour circle, in radians."""
    return F.lit(2.0 * math.pi) * hour.cast("double") / F.lit(24.0)


def parse_utc(text: Column) -> Column:
    """An ISO-8601 UTC time such as ``2025-01-02T03:04:05Z``.

    A time without seconds (``2025-01-02T03:04Z``) means ``:00``. Text that
    is neither gives NULL.
    """
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmX")),
    )
