"""Jobs over the event log and the hashed entity dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import AS_OF, read_table
from strata.operators.quality import dedup_stats, integrity_faults, landing_lag, redelivered, with_taken
from strata.operators.reduce import dedup_first, latest_per_key as latest, rows_missing
from strata.operators.scd2 import repair_versions
from strata.operators.temporal import join_valid_version
from strata.plans import entity_dimension as ed
from strata.sources.tables import append_table, overwrite_table, table_scan
from strata.sources.workspace import new_workspace


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_log")


def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entity_dim")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event per entity id; NULL-id events pass through."""
    return latest(
        _events(spark, tables_dir),
        ["id"],
        [("event_timestamp", "desc", "last"), ("primary_key", "desc"), "source_file", "name", "hash"],
    )


def dedup_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, survivors of deduplication, repeats dropped."""
    return dedup_stats(_events(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files repeating events an earlier file delivered."""
    return redelivered(_events(spark, tables_dir))


def approx_daily_distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct entities per event day (HyperLogLog++, about 1% error)."""
    ev = _events(spark, tables_dir).where(F.col("event_timestamp").isNotNull() & F.col("id").isNotNull())
    return ev.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", 0.01).cast("double").alias("distinct_entities"),
    )


def entity_dim_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity dimension with consistent history: per id, versions in start order (then
    opening event time, hash, name), each ending where the next starts, only the last current.
    Names, hashes and opening events are kept; exact repeats count once."""
    return repair_versions(
        _dim(spark, tables_dir), "id", "start_date", "end_date", tie_cols=["event_timestamp", "hash", "name"]
    )


def event_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events land: per arrival day of the landing files, late and early rows and the
    greatest lag in days, for choosing how far back a load must look."""
    return landing_lag(_events(spark, tables_dir))


def silver_to_gold_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated events applied to the entity dimension as complete type-2 history.

    The deduplicated events are written once as the silver table and the history is rebuilt
    from it, so the event log is scanned and shuffled for deduplication once rather than in
    every branch of the rebuild."""
    silver = f"{new_workspace(spark, 'silver_to_gold')}/silver_events"
    ed.silver_events(_events(spark, tables_dir)).write.parquet(silver)
    return ed.apply_events(_dim(spark, tables_dir), spark.read.parquet(silver))


def silver_to_gold_scd2_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original hash-guarded merge of the latest event per id into the dimension."""
    return ed.literal_merge(_dim(spark, tables_dir), ed.silver_events(_events(spark, tables_dir)), AS_OF)


def gold_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current dimension rows per date of their event time, written over the summary table."""
    path = f"{new_workspace(spark, 'daily_summary')}/daily_summary"
    overwrite_table(ed.daily_current_counts(_dim(spark, tables_dir)), path)
    return table_scan(spark, path)


def entity_dim_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 integrity faults per id of the entity dimension."""
    return integrity_faults(_dim(spark, tables_dir), "id", "start_date", "end_date")


def events_with_entity_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the dimension version(s) valid at its time."""
    ev = _events(spark, tables_dir).select("primary_key", "event_timestamp", "id", "name")
    return join_valid_version(
        ev,
        _dim(spark, tables_dir),
        "id",
        "event_timestamp",
        "start_date",
        "end_date",
        [("name", "dim_name"), ("hash", "dim_hash"), ("start_date", "dim_start_date")],
    )


EVENT_KEY = ["primary_key", "event_timestamp"]


def late_event_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds to silver the events that daily watermark loads skipped because they came late, each once,
    and returns them. What silver holds decides, so a second backfill adds nothing."""
    events = _events(spark, tables_dir)
    arrival = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1))
    replayed = with_taken(events.withColumn("arrival_date", arrival)).select(*events.columns, "taken")
    first = ["source_file", "id", "name", "hash"]
    root = new_workspace(spark, "late_events")
    dedup_first(replayed.where("taken").drop("taken"), EVENT_KEY, first).write.parquet(f"{root}/silver")
    silver = table_scan(spark, f"{root}/silver")
    skipped = dedup_first(replayed.where("NOT taken").drop("taken"), EVENT_KEY, first)
    rows_missing(skipped, silver, EVENT_KEY).write.parquet(f"{root}/backfill")  # fixed before silver changes
    added = table_scan(spark, f"{root}/backfill")
    append_table(added, f"{root}/silver")
    return added


def entity_activity_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of each entity's newest name, its number of versions and how active it was. Either side is
    reduced to one row per entity before they meet."""
    root = new_workspace(spark, "entity_activity")
    ed.silver_events(_events(spark, tables_dir)).write.parquet(f"{root}/silver")
    silver = table_scan(spark, f"{root}/silver")
    entities = ed.apply_events(_dim(spark, tables_dir), silver).groupBy("id").agg(
        F.max(F.struct("start_date", "name"))["name"].alias("name"), F.count(F.lit(1)).alias("versions")
    )
    days = ed.usable_silver(silver).groupBy("id", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")
    )
    activity = days.groupBy("id").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("active_days"), F.min("first").alias("first_event"), F.max("last").alias("last_event")
    )
    none = F.lit(0).cast("long")
    gold = entities.join(activity, "id", "left").withColumns({c: F.coalesce(c, none) for c in ("events", "active_days")})
    overwrite_table(gold, f"{root}/gold")
    return table_scan(spark, f"{root}/gold")
