"""Bag comparison of query results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_bag(actual, expected, label=""):
    a, e = bag(actual), bag(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; missing {missing}; extra {extra}")
