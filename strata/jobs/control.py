"""Jobs over the load control table and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import AS_OF, read_table
from strata.operators import control as ctl
from strata.operators.aggregate import batch_measure_value
from strata.operators.filters import incremental_extract
from strata.plans.incremental import Layers, append_run_log, ensure_control, land_raw, next_run_id
from strata.sources.workspace import new_workspace


def watermark_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark of every source the run log names, plus an unseen name (1900-01-01)."""
    control = read_table(spark, tables_dir, "control_state")
    names = (
        read_table(spark, tables_dir, "run_history")
        .select(F.col("source_table").alias("table_name"))
        .unionByName(ctl.names_frame(spark, ["unknown_table"]))
        .distinct()
    )
    return ctl.watermark_lookup(control, names)


def watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the new rows of ``source_records`` in raw, then advances its watermark to the newest
    landed row and returns the control table, other sources untouched."""
    control = read_table(spark, tables_dir, "control_state")
    source = read_table(spark, tables_dir, "source_records")
    previous = ctl.watermark_value(control, "source_records")
    layers = Layers(spark, new_workspace(spark, "watermark_advance"), "source_records")
    landed = land_raw(layers, incremental_extract(source, "last_updated", previous), next_run_id(layers))
    _, new_wm = batch_measure_value(landed, "source_watermark", previous)
    return ctl.watermark_advance(control, "source_records", new_wm, AS_OF)


def run_health_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, successes, failures, rows and last success per source table."""
    return ctl.run_health(read_table(spark, tables_dir, "run_history"))


def watermark_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control watermark against the last successful logged run, per source."""
    return ctl.watermark_consistency(read_table(spark, tables_dir, "control_state"), read_table(spark, tables_dir, "run_history"))


def control_state_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the control table by one row per source, however its name was written; a real
    watermark wins over a re-initialised or missing one."""
    control = Layers(spark, new_workspace(spark, "control_repair"), "_")
    control.control.write(ctl.one_row_per_source(ensure_control(control, read_table(spark, tables_dir, "control_state"))))
    return control.control.read()


SOURCES = [("source_records", "last_updated"), ("event_log", "event_timestamp"), ("customer_feed", "load_date")]


def multi_source_incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracts every source under one control table: one raw append, one control row and one
    run-log row per source; returns each source's batch size and watermarks."""
    root = new_workspace(spark, "multi_source")
    seed = read_table(spark, tables_dir, "control_state")
    rows = []
    control_layers = Layers(spark, root, "_")
    control = ensure_control(control_layers, seed)
    for name, wm_col in SOURCES:
        layers = Layers(spark, root, name)
        previous = ctl.watermark_value(control, name)
        batch = incremental_extract(read_table(spark, tables_dir, name), wm_col, previous)
        landed = land_raw(layers, batch, next_run_id(layers))
        records, new_wm = batch_measure_value(landed, "source_watermark", previous)
        control = ctl.watermark_advance(control, name, new_wm, AS_OF)
        control_layers.control.write(control)
        control = control_layers.control.read()
        append_run_log(control_layers, ctl.run_log_row(spark, AS_OF, name, records, new_wm, "SUCCESS"))
        rows.append((name, previous, records, new_wm))
    return spark.createDataFrame(
        rows, "table_name string, previous_watermark timestamp, records_processed bigint, new_watermark timestamp"
    )


def load_durations_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long load runs take per source, and which task takes the most time."""
    return ctl.load_durations(read_table(spark, tables_dir, "task_runs"))
