"""Watermark-based incremental load into raw, bronze, silver and gold layers.

One run:

1. look up the source's watermark in the control table (a missing name starts at 1900-01-01). If
   a run stopped after landing rows, what it landed counts as read;
2. extract rows strictly newer than that (the predicate reaches the scan or the database);
3. land them once in raw under the run's id, admitting new columns. Raw gets no row twice;
4. merge into bronze, then silver, every landed run that the layer does not hold yet. The newest run
   that a layer holds is the id under which its files lie, so the record and the rows are one write;
5. refresh gold from the silver snapshot;
6. advance the control watermark, last of all and only if rows above it have landed, so a run that
   stops anywhere before is made up for by the next one;
7. append one run-log row (``FAILED`` with NULL count if any step fails);
8. on request, compact the layers and delete files that no state still to be readable needs.

A run's id is its time in seconds, so files tell when they were replaced. Bronze and silver lie in key
partitions, and a batch rewrites only those that it touches. No step overwrites the data it reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.ordering import OrderSpec
from strata.functions.timestamps import ts_literal, utc
from strata.operators.aggregate import batch_measure_value, gold_aggregate
from strata.operators.control import run_log_row, watermark_advance, watermark_value
from strata.operators.filters import add_audit_columns, incremental_extract, keep_valid
from strata.operators.reduce import latest_per_key
from strata.sources import fs
from strata.sources.compaction import MAX_FILE_BYTES
from strata.sources.partitioned import PartitionedTable, create_or_merge
from strata.sources.tables import MARKER, VersionedTable, check_and_widen_schema, store_schema, stored_schema


@dataclass
class LoadSpec:
    """What to load and how to reduce it. A batch's rows replace those of their keys, or with
    ``newest_wins`` only older ones by the load's order. ``key`` is one whole-number column."""

    name: str
    key: Sequence[str]
    wm_col: str
    tie_order: Sequence[OrderSpec] = ()
    valid: Column | bool = True
    gold_dims: Sequence[str] = ()
    gold_avg: str | None = None
    gold_sum: str | None = None
    silver_drop: Sequence[str] = ()
    order_by: Sequence[OrderSpec] = ()
    newest_wins: bool = False

    def order(self, df: DataFrame | None = None) -> list[OrderSpec]:
        """The preferred row first, by the columns that ``df`` has so far."""
        specs = list(self.order_by) or [(self.wm_col, "desc", "last"), *self.tie_order]
        return specs if df is None else [s for s in specs if (s if isinstance(s, str) else s[0]) in df.columns]


@dataclass
class Upkeep:
    """What a load does for its layers in the end: rewrite partitions of many small files, and delete
    files that were replaced ``retain_hours`` or longer ago."""

    retain_hours: int = 168
    max_bytes: int = MAX_FILE_BYTES


@dataclass
class Layers:
    """Folders of one pipeline's tables under ``root``."""

    spark: SparkSession
    root: str
    name: str
    key: str = "id"
    partitions: int = 4  # of bronze and silver; thousands for large tables, so that a batch touches few bytes
    raw: str = field(init=False)
    bronze: PartitionedTable = field(init=False)
    silver: PartitionedTable = field(init=False)
    gold: VersionedTable = field(init=False)
    control: VersionedTable = field(init=False)
    run_log: str = field(init=False)

    def __post_init__(self) -> None:
        r = self.root.rstrip("/")
        self.raw = f"{r}/raw/{self.name}"
        self.bronze = PartitionedTable(self.spark, f"{r}/bronze/{self.name}", self.key, "key_part", self.partitions)
        self.silver = PartitionedTable(self.spark, f"{r}/silver/{self.name}", self.key, "key_part", self.partitions)
        self.gold = VersionedTable(self.spark, f"{r}/gold/{self.name}")
        self.control = VersionedTable(self.spark, f"{r}/_control")
        self.run_log = f"{r}/_run_log"

    def raw_run_path(self, run_id: int) -> str:
        return f"{self.raw}/load_run={run_id:012d}"


@dataclass
class LoadResult:
    run_id: int
    previous_watermark: dt.datetime
    new_watermark: dt.datetime
    records_processed: int


def ensure_control(layers: Layers, seed: DataFrame | None) -> DataFrame:
    """The current control table, created from ``seed`` (or empty) on first use."""
    current = layers.control.read()
    if current is not None:
        return current
    from strata.operators.control import CONTROL_SCHEMA

    initial = seed if seed is not None else layers.spark.createDataFrame([], CONTROL_SCHEMA)
    layers.control.write(initial.select("table_name", "last_processed_timestamp", "processed_at"))
    return layers.control.read()


def land_raw(layers: Layers, batch: DataFrame, run_id: int) -> DataFrame:
    """Appends the batch to raw as the run's own folder and returns the landed rows.

    A run id whose folder is complete is not written again; one that a crash left incomplete is
    refused, as every new run takes a new id. New columns are admitted; a column
    whose type clashes with raw's is refused before anything is written.
    """
    spark = layers.spark
    target = layers.raw_run_path(run_id)
    if not fs.exists(spark, f"{target}/{MARKER}"):
        widened = check_and_widen_schema(spark, layers.raw, batch.schema)
        store_schema(spark, layers.raw, widened)
        batch.write.parquet(target)
    return spark.read.parquet(target)


def land_and_advance(layers: Layers, source: DataFrame, name: str, wm_col: str, as_of: dt.datetime) -> DataFrame:
    """Lands the rows above the stored watermark in raw, then stores the new one. Returns what landed."""
    control = ensure_control(layers, None)
    previous = watermark_value(control, name)
    landed = land_raw(layers, incremental_extract(source, wm_col, previous), next_run_id(layers, as_of))
    records, watermark = batch_measure_value(landed, "source_watermark", previous)
    if records:
        layers.control.write(watermark_advance(control, name, watermark, as_of))
    return landed


def landed_runs(layers: Layers, since: int = -1) -> list[int]:
    """Ids of the complete runs in raw from ``since`` on, oldest first."""
    markers = fs.glob_names(layers.spark, f"{layers.raw}/load_run=*/{MARKER}")
    return sorted(run for run in (int(m.rsplit("/", 2)[-2].split("=")[1]) for m in markers) if run >= since)


def read_landed(layers: Layers, runs: Sequence[int]) -> DataFrame:
    """The rows of landed runs with ``load_run``; rows landed before a column came read NULL for it."""
    schema = T.StructType(stored_schema(layers.spark, layers.raw).fields + [T.StructField("load_run", T.LongType())])
    return layers.spark.read.option("basePath", layers.raw).schema(schema).parquet(*map(layers.raw_run_path, runs))


def next_run_id(layers: Layers, as_of: dt.datetime | None = None) -> int:
    """The run's time in seconds, or one more than the last run's id if that is greater."""
    runs = [int(n.split("=")[1]) for n in fs.list_names(layers.spark, layers.raw) if n.startswith("load_run=")]
    return max([0 if as_of is None else int(utc(as_of).timestamp()), *(r + 1 for r in runs)])


def unstored_runs(layers: Layers, control: DataFrame, name: str) -> list[int]:
    """Landed runs whose watermark may not have reached the control table, because they stopped before
    or found nothing new: those after the run at whose time the source's row was last written."""
    runs = landed_runs(layers)
    stored = [r[0] for r in control.where(F.col("table_name") == name).select(F.unix_seconds("processed_at")).collect()] if runs else []
    since = max((run for run in runs if run in stored), default=layers.silver.newest_run() - 1)
    return [run for run in runs if run > since]


def merge_landed(layers: Layers, table: PartitionedTable, spec: LoadSpec, as_of: dt.datetime, valid_only: bool) -> None:
    """Merges the landed runs that ``table`` does not hold yet, as if each had been merged in turn."""
    runs = landed_runs(layers, table.newest_run() + 1)
    if not runs:
        return
    landed = read_landed(layers, runs)
    if len(runs) > 1:  # an invalid row must not hide a valid one of an earlier run
        landed = latest_per_key(landed, [*spec.key, "load_run"], spec.order(landed))
        landed = landed.where(F.coalesce(_rule(spec), F.lit(False))) if valid_only else landed
    rows = add_audit_columns(latest_per_key(landed.drop("load_run"), spec.key, spec.order(landed)), as_of, spec.valid)
    if valid_only:
        rows = keep_valid(rows).drop(*spec.silver_drop)

    def newest(old: DataFrame, batch: DataFrame) -> DataFrame:
        both = old.unionByName(batch, allowMissingColumns=True)
        return latest_per_key(both, spec.key, spec.order(both))

    create_or_merge(table, rows, runs[-1], newest if spec.newest_wins else None)


def _rule(spec: LoadSpec) -> Column:
    return F.lit(spec.valid) if isinstance(spec.valid, bool) else spec.valid


def maintain(layers: Layers, upkeep: Upkeep, as_of: dt.datetime) -> list[str]:
    """Compacts bronze and silver and expires old files of all three layers (gold is written anew in
    few files by each run). Returns expired folders that earlier sessions wrote and that so stay."""
    last = int(utc(as_of).timestamp()) - upkeep.retain_hours * 3600
    for table in (layers.bronze, layers.silver):
        table.compact(upkeep.max_bytes)
    return [folder for table in (layers.bronze, layers.silver, layers.gold) for folder in table.expire(last)]


def readable_states(layers: Layers, upkeep: Upkeep) -> list[int]:
    """The runs after which silver can still be read: the newest, and each whose next run came less
    than the retention time before it."""
    runs = landed_runs(layers)
    return [run for run, after in zip(runs, [*runs[1:], None]) if after is None or after > runs[-1] - upkeep.retain_hours * 3600]


def append_run_log(layers: Layers, row: DataFrame) -> None:
    row.coalesce(1).write.mode("append").parquet(layers.run_log)


def run_incremental_load(
    layers: Layers,
    source: DataFrame | Callable[[], DataFrame],
    spec: LoadSpec,
    as_of: dt.datetime,
    control_seed: DataFrame | None = None,
    run_id: int | None = None,
    refresh_gold: bool = True,
    bronze: bool = True,
    upkeep: Upkeep | None = None,
) -> LoadResult:
    """One watermark load of ``source`` through all layers (see the module docstring). The result
    counts the landed rows above the stored watermark, those of a run that had stopped included. A
    function as ``source`` is called within the run, so that a source that cannot be opened is logged."""
    spark = layers.spark
    as_of = utc(as_of)
    try:
        if run_id is None:
            run_id = next_run_id(layers, as_of)
        source = source() if callable(source) else source
        control = ensure_control(layers, control_seed)
        previous = watermark_value(control, spec.name)
        unstored = unstored_runs(layers, control, spec.name)
        landed_wm = batch_measure_value(read_landed(layers, unstored), "source_watermark", previous)[1] if unstored else previous
        land_raw(layers, incremental_extract(source, spec.wm_col, max(previous, landed_wm)), run_id)
        landed = read_landed(layers, sorted({*unstored, run_id}))
        records, new_wm = batch_measure_value(landed.where(F.col("source_watermark") > ts_literal(previous)), "source_watermark", previous)
        if bronze:
            merge_landed(layers, layers.bronze, spec, as_of, valid_only=False)
        merge_landed(layers, layers.silver, spec, as_of, valid_only=True)
        if refresh_gold and spec.gold_avg is not None:
            silver = layers.silver.rows()
            silver = landed.limit(0) if silver is None else silver
            gold = gold_aggregate(silver, spec.gold_dims, spec.gold_avg, spec.gold_sum)
            layers.gold.write(gold.hint("rebalance"), version=run_id)
        if records > 0:
            layers.control.write(watermark_advance(control, spec.name, new_wm, as_of))
        if upkeep is not None:
            maintain(layers, upkeep, as_of)
    except Exception:
        append_run_log(layers, run_log_row(spark, as_of, spec.name, None, None, "FAILED"))
        raise
    append_run_log(layers, run_log_row(spark, as_of, spec.name, records, new_wm, "SUCCESS"))
    return LoadResult(run_id, previous, new_wm, records)


def read_run_log(layers: Layers) -> DataFrame | None:
    if not fs.exists(layers.spark, layers.run_log):
        return None
    return layers.spark.read.parquet(layers.run_log)
