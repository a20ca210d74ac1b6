"""Circular statistics of hours of day.

An hour h sits at angle a = 2*pi*h/24. The mean direction of a set of hours
comes from the mean sine S and mean cosine C; R = sqrt(S^2 + C^2) is the
resultant length (1 when all hours agree, near 0 when they balance out).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this resultant length the mean direction is rounding noise.
MIN_RESULTANT = 1e-9


def resultant_length(mean_sin: Column, mean_cos: Column) -> Column:
    return F.sqrt(mean_sin * mean_sin + mean_cos * mean_cos)


def circular_mean_hour(mean_sin: Column, mean_cos: Column) -> Column:
    """Mean hour in [0, 24), NULL when the hours have no mean direction.

    The angle is rounded to 10 decimals of an hour before wrapping, which
    removes last-bit noise (hours 9 and 12 give exactly 10.5), and a value
    within 1e-9 of 24 is folded to 0, so midnight never reads 24.
    """
    hours = F.round(F.atan2(mean_sin, mean_cos) * F.lit(24.0) / F.lit(2.0 * math.pi), 10)
    raw = F.pmod(hours, F.lit(24.0))
    folded = F.when(raw >= F.lit(24.0 - 1e-9), F.lit(0.0)).otherwise(raw)
    return F.when(resultant_length(mean_sin, mean_cos) >= F.lit(MIN_RESULTANT), folded)


def hour_distance(a: Column, b: Column) -> Column:
    """Shortest distance between two hours on the 24-hour circle."""
    return F.least(F.pmod(a - b, F.lit(24.0)), F.pmod(b - a, F.lit(24.0)))
