"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v) if v is not None else (True, "", "") for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, limit: int = 5) -> None:
    a, e = normalized(actual), normalized(expected)
    if a != e:
        sa, se = set(a), set(e)
        missing = [r for r in e if r not in sa][:limit]
        extra = [r for r in a if r not in se][:limit]
        raise AssertionError(
            f"rows differ: {len(a)} actual vs {len(e)} expected\nmissing: {missing}\nunexpected: {extra}"
        )
