"""Multiset comparison of Spark rows with rows from DuckDB or plain Python."""

import collections
import datetime as dt
import decimal
import math

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(got, expected):
    g, e = bag(got), bag(expected)
    extra, missing = g - e, e - g
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected, {sum(missing.values())} missing; "
        f"e.g. +{list(extra)[:2]} -{list(missing)[:2]}")
