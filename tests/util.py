"""Small helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def py_rows(dicts, cols) -> Counter:
    return Counter(tuple(norm(d[c]) for c in cols) for d in dicts)
