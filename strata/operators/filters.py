"""Row filters and column decorations of the layered load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.timestamps import ts_literal


def incremental_extract(df: DataFrame, wm_col: str, since: dt.datetime, out_col: str = "source_watermark") -> DataFrame:
    """Rows with ``wm_col > since`` (strict; NULL never qualifies), plus ``out_col`` = ``wm_col``.

    A plain column predicate, so it reaches the Parquet scan or the JDBC query as a pushed filter.
    """
    return df.where(F.col(wm_col) > ts_literal(since)).withColumn(out_col, F.col(wm_col))


def add_audit_columns(df: DataFrame, as_of: dt.datetime, valid: Column | bool = True) -> DataFrame:
    """Adds ``ingestion_timestamp = as_of`` and ``is_valid``; an unknown predicate counts as invalid."""
    rule = F.lit(valid) if isinstance(valid, bool) else valid
    return df.withColumns(
        {"ingestion_timestamp": ts_literal(as_of), "is_valid": F.coalesce(rule, F.lit(False))}
    )


def keep_valid(df: DataFrame, flag: str = "is_valid") -> DataFrame:
    """Rows whose flag is true, without the flag; false and NULL are removed."""
    return df.where(F.col(flag)).drop(flag)


def current_rows(df: DataFrame, flag: str = "is_current") -> DataFrame:
    """Current versions of a type-2 dimension."""
    return df.where(F.col(flag))


def valid_at(df: DataFrame, t: dt.datetime, start_col: str = "effective_date", end_col: str = "expiry_date") -> DataFrame:
    """Versions valid at instant ``t``: ``start <= t`` and (open end or ``end > t``)."""
    lit_t = ts_literal(t)
    return df.where((F.col(start_col) <= lit_t) & (F.col(end_col).isNull() | (F.col(end_col) > lit_t)))


def add_scd_columns(df: DataFrame, as_of: dt.datetime, batch_id: int) -> DataFrame:
    """Decorates new versions: ``effective_date = as_of``, open ``expiry_date``, current, ``batch_id``."""
    return df.withColumns(
        {
            "effective_date": ts_literal(as_of),
            "expiry_date": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
            "batch_id": F.lit(batch_id).cast("long"),
        }
    )


def label_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]], reason_col: str = "reject_reason") -> DataFrame:
    """Adds ``reason_col``: the name of the first rule whose condition is true, NULL if none is.

    A NULL condition does not reject. No row is dropped.
    """
    reason = F.lit(None).cast("string")
    for name, cond in reversed(list(rules)):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    return df.withColumn(reason_col, reason)


def null_key_rules(key: str, time_col: str) -> list[tuple[str, Column]]:
    """Minimal validity of a change row: it needs a key and a change time."""
    return [("null_key", F.col(key).isNull()), (f"null_{time_col}", F.col(time_col).isNull())]
