"""Small helpers for building test frames."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc


def t(day: int, hour: int = 0) -> dt.datetime:
    """A UTC instant in January 2024."""
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def rows(df, *cols):
    """Sorted tuples of the given columns (all columns when none are given)."""
    cols = cols or tuple(df.columns)
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda x: tuple((v is None, str(v)) for v in x))


def naive(value):
    """Timestamps collected from Spark are naive UTC values in a UTC process; compare as such."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
