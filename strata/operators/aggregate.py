"""Aggregates of the gold layer and batch measurements."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.timestamps import from_micros, ts_literal


def gold_aggregate(df: DataFrame, dims: Sequence[str], avg_col: str, sum_col: str) -> DataFrame:
    """``avg_measure`` (mean of non-NULL ``avg_col``) and ``total_measure`` (sum of non-NULL
    ``sum_col``) per dimension value; a NULL dimension value is a group of its own."""
    return df.groupBy(*dims).agg(
        F.avg(avg_col).cast("double").alias("avg_measure"),
        F.sum(sum_col).cast("double").alias("total_measure"),
    )


def daily_summary(df: DataFrame, ts_col: str, date_col: str = "event_date", count_col: str = "total_events") -> DataFrame:
    """Row count per calendar date (session time zone, UTC) of ``ts_col``; NULL is its own date."""
    return df.groupBy(F.to_date(F.col(ts_col)).alias(date_col)).agg(F.count(F.lit(1)).alias(count_col))


def batch_measure(batch: DataFrame, wm_col: str, previous: dt.datetime) -> DataFrame:
    """One row: ``records_processed`` and ``new_watermark`` (the greatest ``wm_col``, or
    ``previous`` when the batch is empty), computed by one aggregation."""
    return batch.agg(
        F.count(F.lit(1)).alias("records_processed"),
        F.coalesce(F.max(wm_col), ts_literal(previous)).alias("new_watermark"),
    )


def batch_measure_value(batch: DataFrame, wm_col: str, previous: dt.datetime) -> tuple[int, dt.datetime]:
    """``batch_measure`` as driver values (one row), for control and run-log writes."""
    row = batch_measure(batch, wm_col, previous).select(
        "records_processed", F.unix_micros("new_watermark").alias("wm")
    ).first()
    return int(row["records_processed"]), from_micros(row["wm"])
