"""Comparison helpers for query results."""

from __future__ import annotations

import math


def normalise(value, digits: int = 6):
    """Round floats and turn nested rows into tuples so results compare as multisets."""
    if isinstance(value, float):
        return value if math.isinf(value) or math.isnan(value) else round(value, digits)
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def as_multiset(rows, digits: int = 6) -> list:
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows), key=sort_key)
