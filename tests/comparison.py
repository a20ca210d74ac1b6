"""Comparison of result rows with a tolerance for floats."""

from __future__ import annotations

import math


def normalize(value, digits: int = 9):
    """A comparable form of a result value: floats to ``digits`` significant digits."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_close(a, b, rel: float = 1e-7, abs_tol: float = 1e-9) -> bool:
    """Row lists equal as multisets, floats within tolerance (rows sorted by key text)."""
    if len(a) != len(b):
        return False

    def key(row):
        return repr(tuple(normalize(v, 6) for v in row))

    for ra, rb in zip(sorted(a, key=key), sorted(b, key=key)):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if not values_close(x, y, rel, abs_tol):
                return False
    return True


def values_close(x, y, rel, abs_tol) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(values_close(p, q, rel, abs_tol) for p, q in zip(x, y))
    return normalize(x) == normalize(y)
