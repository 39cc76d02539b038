"""Planning over a listing of lake files: live runs, expired files, orphans, sizes, activity.

A table lives in run directories; a run is complete when its ``_SUCCESS`` marker is listed and a
table's readable state is its newest complete run. Everything here is aggregation over the
listing; per-table sequences are computed over one row per run, never per file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.timestamps import ts_literal

MARKER = "/_SUCCESS"
MIN_FILE_BYTES = 67_108_864  # files below this size are "small" and worth compacting (64 MiB)
MAX_FILE_BYTES = 134_217_728  # target size of a compacted file (128 MiB)
RETENTION_HOURS = 168  # superseded files are kept this long before they may be removed


def _is_marker():
    return F.col("path").endswith(MARKER)


def runs(listing: DataFrame) -> DataFrame:
    """One row per (table_path, run_id): complete flag, marker time, and the next complete run's
    marker time (``superseded_at``) for runs that a later complete run replaced."""
    per_run = listing.groupBy("table_path", "run_id").agg(
        F.max(_is_marker()).alias("complete"),
        F.max(F.when(_is_marker(), F.col("modified_at"))).alias("marker_at"),
    )
    later = Window.partitionBy("table_path").orderBy(F.col("run_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    live = Window.partitionBy("table_path")
    return per_run.select(
        "table_path",
        "run_id",
        "complete",
        "marker_at",
        F.last(F.when(F.col("complete"), F.col("marker_at")), ignorenulls=True).over(later).alias("superseded_at"),
        F.max(F.when(F.col("complete"), F.col("run_id"))).over(live).alias("live_run_id"),
    )


def current_files(listing: DataFrame) -> DataFrame:
    """Data files of each table's newest complete run (markers excluded)."""
    live = listing.where(_is_marker()).groupBy("table_path").agg(F.max("run_id").alias("run_id"))
    return listing.where(~_is_marker()).join(live, on=["table_path", "run_id"], how="left_semi").select(
        "table_path", "run_id", "path", "size_bytes"
    )


def expired_files(
    listing: DataFrame, as_of: dt.datetime, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Files (markers included) outside the live run whose superseding complete run was written
    at least ``retention_hours`` before ``as_of``. Live files are never listed."""
    cutoff = ts_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(retention_hours))
    r = runs(listing).select("table_path", "run_id", "superseded_at", "live_run_id")
    j = listing.join(r, on=["table_path", "run_id"], how="inner")
    keep = (
        (F.col("live_run_id").isNull() | (F.col("run_id") != F.col("live_run_id")))
        & F.col("superseded_at").isNotNull()
        & (F.col("superseded_at") <= cutoff)
    )
    return j.where(keep).select("path", "table_path", "run_id", "size_bytes", "superseded_at")


def orphan_files(listing: DataFrame, commits: DataFrame) -> DataFrame:
    """Files of runs the commit table does not know (``unknown_run``) or that never committed
    (``uncommitted_run``)."""
    c = commits.select("run_id", F.lit(True).alias("_known"), F.col("committed_at"))
    j = listing.join(c, on="run_id", how="left")
    reason = F.when(F.col("_known").isNull(), "unknown_run").when(F.col("committed_at").isNull(), "uncommitted_run")
    return j.select("path", "table_path", "run_id", "size_bytes", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def maintenance_plan(
    listing: DataFrame,
    as_of: dt.datetime,
    retention_hours: int = RETENTION_HOURS,
    small_bytes: int = MIN_FILE_BYTES,
    target_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Per table: live files and bytes, small live files, file count after compaction, and the
    files and bytes retention would remove."""
    tables = listing.select("table_path").distinct()
    live = current_files(listing).groupBy("table_path").agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum("size_bytes").alias("live_bytes"),
        F.count(F.when(F.col("size_bytes") < small_bytes, 1)).alias("small_files"),
    )
    exp = expired_files(listing, as_of, retention_hours).groupBy("table_path").agg(
        F.count(F.lit(1)).alias("expired_files"), F.sum("size_bytes").alias("expired_bytes")
    )
    j = tables.join(live, on="table_path", how="left").join(exp, on="table_path", how="left")
    lf = F.coalesce(F.col("live_files"), F.lit(0)).cast("long")
    lb = F.coalesce(F.col("live_bytes"), F.lit(0)).cast("long")
    planned = F.when(lf == 0, F.lit(0)).otherwise(F.greatest(F.lit(1), F.ceil(lb / F.lit(target_bytes)))).cast("long")
    return j.select(
        "table_path",
        lf.alias("live_files"),
        lb.alias("live_bytes"),
        F.coalesce(F.col("small_files"), F.lit(0)).cast("long").alias("small_files"),
        planned.alias("planned_files"),
        F.coalesce(F.col("expired_files"), F.lit(0)).cast("long").alias("expired_files"),
        F.coalesce(F.col("expired_bytes"), F.lit(0)).cast("long").alias("expired_bytes"),
    )


def commit_activity(commits: DataFrame) -> DataFrame:
    """Per lake layer and UTC day of ``started_at``: runs, runs never committed, rows written and
    the median commit duration in seconds."""
    dur = (F.unix_micros("committed_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    rows = commits.select(
        F.regexp_extract("table_path", r"/lake/([^/]+)", 1).alias("layer"),
        F.to_date("started_at").alias("run_date"),
        F.col("committed_at"),
        F.col("rows_written"),
        dur.alias("dur"),
    )
    return rows.groupBy("layer", "run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("committed_at").isNull(), 1)).alias("uncommitted"),
        F.sum("rows_written").cast("long").alias("rows_written"),
        F.median("dur").cast("double").alias("median_seconds"),
    )


def file_size_quantiles(listing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile data file size per table (relative rank error
    about ``1 / accuracy``), with the exact file count."""
    files = listing.where(~_is_marker())
    return files.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("files"),
        F.percentile_approx("size_bytes", [0.5, 0.9], accuracy).alias("_q"),
    ).select("table_path", "files", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))
