"""Load control: per-source watermarks and the run log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.ordering import order_key
from strata.functions.timestamps import EPOCH_FLOOR, from_micros, parse_ts_text, ts_literal, ts_text, utc

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_processed_timestamp", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_run_time", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("last_watermark", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def control_watermarks(control: DataFrame) -> DataFrame:
    """Greatest non-NULL watermark per exact table name (case and spaces count)."""
    return control.groupBy("table_name").agg(F.max("last_processed_timestamp").alias("watermark"))


def watermark_lookup(control: DataFrame, names: DataFrame, default: dt.datetime = EPOCH_FLOOR) -> DataFrame:
    """``table_name, watermark`` for each name in ``names``; names without a usable control row
    get ``default``. The control table is only read."""
    return names.join(control_watermarks(control), on="table_name", how="left").select(
        "table_name", F.coalesce(F.col("watermark"), ts_literal(default)).alias("watermark")
    )


def watermark_value(control: DataFrame, name: str, default: dt.datetime = EPOCH_FLOOR) -> dt.datetime:
    """The watermark of one source as a driver value: the scalar the extraction filter needs."""
    row = (
        control.where(F.col("table_name") == name)
        .agg(F.unix_micros(F.max("last_processed_timestamp")).alias("w"))
        .first()
    )
    return from_micros(row["w"]) if row is not None and row["w"] is not None else utc(default)


def watermark_advance(control: DataFrame, name: str, new_watermark: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Control table with exactly one row for ``name`` (the new watermark); every row of other
    names is kept unchanged, repeats included."""
    spark = control.sparkSession
    row = spark.createDataFrame([(name, utc(new_watermark), utc(as_of))], CONTROL_SCHEMA)
    others = control.where(~F.col("table_name").eqNullSafe(F.lit(name)))
    return others.unionByName(row)


def one_row_per_source(control: DataFrame) -> DataFrame:
    """The control table with one row per source name, trailing spaces and case aside: the one of
    the greatest watermark (NULL lowest), then of the latest ``processed_at``."""
    best = F.max(F.struct("last_processed_timestamp", "processed_at")).alias("_best")
    return control.groupBy(F.lower(F.rtrim("table_name")).alias("table_name")).agg(best).select("table_name", "_best.*")


def run_log_row(
    spark: SparkSession,
    run_time: dt.datetime,
    table_name: str,
    records: int | None,
    watermark: dt.datetime | None,
    status: str,
) -> DataFrame:
    """One run-log row; times printed as ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    base = spark.createDataFrame(
        [(utc(run_time), table_name, records, None if watermark is None else utc(watermark), status)],
        "run_time timestamp, source_table string, records_processed bigint, wm timestamp, status string",
    )
    return base.select(
        ts_text("run_time").alias("pipeline_run_time"),
        "source_table",
        "records_processed",
        F.when(F.col("wm").isNull(), F.lit("None")).otherwise(ts_text("wm")).alias("last_watermark"),
        "status",
    )


def _status_is(value: str):
    return F.upper(F.trim(F.col("status"))) == F.lit(value)


def run_health(run_log: DataFrame) -> DataFrame:
    """Per source table: distinct runs, successes, failures, rows processed by successful runs
    and the last successful run time. Exact repeated log rows count once."""
    distinct_runs = run_log.dropDuplicates()
    ok = F.coalesce(_status_is("SUCCESS"), F.lit(False))
    failed = F.coalesce(_status_is("FAILED"), F.lit(False))
    return distinct_runs.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(ok, 1)).alias("succeeded"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.coalesce(F.sum(F.when(ok, F.col("records_processed"))), F.lit(0)).cast("long").alias("records_processed"),
        F.max(F.when(ok, parse_ts_text("pipeline_run_time"))).alias("last_success"),
    )


def load_durations(task_runs: DataFrame, last_task: str = "agg") -> DataFrame:
    """Per source: its loads, how many finished, the median and greatest seconds from a load's first
    task start to the end of its last task, and the task that took the most time over all attempts.

    A load is finished once ``last_task`` succeeded; waits and failed attempts count as part of it.
    Exact repeats of a row count once. Ties go to the alphabetically first task."""
    runs = task_runs.dropDuplicates()
    done = F.coalesce(_status_is("SUCCESS"), F.lit(False)) & (F.col("task_key") == last_task)
    loads = runs.groupBy("source_table", "load_id").agg(F.min("started_at").alias("start"), F.min(F.when(done, F.col("ended_at"))).alias("end"))
    seconds = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(1e6)
    per_source = loads.withColumn("seconds", seconds).groupBy("source_table").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count("end").alias("finished_loads"),
        F.median("seconds").alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    spent = runs.where("ended_at IS NOT NULL").groupBy("source_table", "task_key").agg(F.sum(F.unix_micros("ended_at") - F.unix_micros("started_at")).alias("spent"))
    slowest = spent.groupBy("source_table").agg(F.min_by("task_key", F.struct(-F.col("spent"), "task_key")).alias("slowest_task"))
    return per_source.join(slowest, "source_table", "left")


def watermark_consistency(control: DataFrame, run_log: DataFrame) -> DataFrame:
    """Compares each source's control watermark with the watermark its last successful run
    logged: ``missing``, ``match``, ``control_ahead`` or ``log_ahead``."""
    names = control.select("table_name").unionByName(run_log.select(F.col("source_table").alias("table_name"))).distinct()
    ok = run_log.where(F.coalesce(_status_is("SUCCESS"), F.lit(False))).select(
        F.col("source_table").alias("table_name"),
        parse_ts_text("pipeline_run_time").alias("run_time"),
        parse_ts_text("last_watermark").alias("logged"),
    )
    key = order_key(ok, [("run_time", "desc", "last"), ("logged", "desc", "last")])
    logged = ok.groupBy("table_name").agg(F.min_by("logged", key).alias("logged_watermark"))
    out = names.join(control_watermarks(control), on="table_name", how="left").join(logged, on="table_name", how="left")
    c, l = F.col("watermark"), F.col("logged_watermark")
    state = (
        F.when(c.isNull() | l.isNull(), "missing")
        .when(c == l, "match")
        .when(c > l, "control_ahead")
        .otherwise("log_ahead")
    )
    return out.select(
        "table_name", c.alias("control_watermark"), l.alias("logged_watermark"), state.alias("state")
    )


def names_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """A one-column ``table_name`` frame of fixed names."""
    return spark.createDataFrame([(n,) for n in names], "table_name string")
