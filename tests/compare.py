"""Comparing result rows from Spark and DuckDB as multisets of values."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def canon(value):
    """A comparable form: exact numbers normalized, doubles to 9 digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, Decimal)):
        d = Decimal(value).normalize()
        return format(d, "f")
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in records)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in first: {only_left}\nonly in second: {only_right}"
