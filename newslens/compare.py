"""Compare a Spark result with rows from another engine, as bags of rows.

Values are normalised before comparing: floats are rounded, arrays and
structs become tuples, and dates and timestamps become ISO text, so the
same table from two engines compares equal.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def normalise(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, dict):
        # Structs compare by their fields in declared order, like Spark rows.
        return tuple(normalise(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    return value


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def differences(left_rows, right_rows, digits: int = 9, limit: int = 5):
    """Rows only on the left and rows only on the right (at most ``limit`` each)."""
    a, b = bag(left_rows, digits), bag(right_rows, digits)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return only_left, only_right
