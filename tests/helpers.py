"""Comparison helpers shared by the tests."""

from collections import Counter
from datetime import datetime


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def bag(rows):
    """Rows as a multiset of normalized tuples (order-insensitive, nulls allowed)."""
    return Counter(tuple(norm(v) for v in r) for r in rows)


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame, as printed by ``explain``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
