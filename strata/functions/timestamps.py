"""Timestamp helpers: UTC values on the driver, the run log's text form and typed literals.

Driver-side times are timezone-aware UTC ``datetime`` values. Values read back from Spark are
fetched as epoch microseconds, so neither the Python process's local zone nor millisecond
rounding can shift a watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
EPOCH_FLOOR = dt.datetime(1900, 1, 1, tzinfo=UTC)  # watermark used before a source was ever loaded
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def utc(value: dt.datetime) -> dt.datetime:
    """``value`` as an aware UTC datetime; a naive value is taken to be UTC already."""
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def from_micros(micros: int | None) -> dt.datetime | None:
    """Epoch microseconds to an aware UTC datetime."""
    return None if micros is None else _EPOCH + dt.timedelta(microseconds=int(micros))


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``TIMESTAMP`` literal; strings are read in the session time zone (UTC)."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(utc(value)).cast("timestamp")


def ts_text(c: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, followed by ``.ffffff`` only when the microseconds are not zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        F.unix_micros(c) % 1_000_000 == 0, F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    ).otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def parse_ts_text(c: str | Column) -> Column:
    """Reads the run log's text timestamps; anything else (``None``, junk) becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
    )
