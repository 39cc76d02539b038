"""Jobs of the watermark load of ``source_records`` through raw, bronze, silver and gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timestamps import EPOCH_FLOOR, UTC, ts_literal
from strata.jobs.common import AS_OF, CUT, read_table
from strata.operators import control as ctl
from strata.operators.aggregate import batch_measure, batch_measure_value, gold_aggregate as gold_agg
from strata.operators.filters import add_audit_columns as audit, current_rows as current, incremental_extract as extract
from strata.operators.filters import keep_valid
from strata.operators.merge import upsert_scd1
from strata.operators.quality import rows_below_watermark
from strata.operators.reduce import duplicate_groups, latest_per_key
from strata.plans.incremental import (
    Layers,
    LoadSpec,
    Upkeep,
    ensure_control,
    land_raw,
    read_run_log,
    readable_states,
    run_incremental_load,
)
from strata.sources.partitioned import PartitionedTable
from strata.sources.tables import (
    SchemaConflictError,
    SelfOverwriteError,
    VersionedTable,
    append_merge_schema as append_merge,
    append_table as append_rows,
    create_or_merge as create_or_merge_table,
    overwrite_table,
    table_scan,
)
from strata.sources.workspace import new_workspace

SOURCE = "source_records"
KEY = ["id"]
SOURCE_COLUMNS = ["id", "last_updated", "some_dimension_column", "some_measure_column", "other_measure", "tags", "meta"]
# Among rows of one id with equal last_updated, the greater measures and dimension win (NULL lowest).
TIE_ORDER = [
    ("some_measure_column", "desc", "last"),
    ("other_measure", "desc", "last"),
    ("some_dimension_column", "desc", "last"),
]


def load_spec(valid=True) -> LoadSpec:
    return LoadSpec(
        name=SOURCE,
        key=KEY,
        wm_col="last_updated",
        tie_order=TIE_ORDER,
        valid=valid,
        gold_dims=["some_dimension_column"],
        gold_avg="some_measure_column",
        gold_sum="other_measure",
    )


def latest_rows(df: DataFrame) -> DataFrame:
    """Latest row per non-NULL id (tie rule above); NULL-id rows pass through."""
    return latest_per_key(df, KEY, [("last_updated", "desc", "last"), *TIE_ORDER])


def silver_snapshot(source: DataFrame) -> DataFrame:
    """What silver holds after loading every row with a non-NULL ``last_updated``."""
    return latest_rows(source.where(F.col("last_updated").isNotNull()))


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SOURCE)


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows strictly newer than 2024-03-01, tagged with ``source_watermark``."""
    return extract(read_table(spark, tables_dir, "event_log"), "event_timestamp", dt.datetime(2024, 3, 1, tzinfo=UTC))


def batch_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch size and new watermark for two previous watermarks, one of them past all data."""
    events = read_table(spark, tables_dir, "event_log")
    out = None
    for prev in (dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2025, 1, 1, tzinfo=UTC)):
        m = batch_measure(extract(events, "event_timestamp", prev), "event_timestamp", prev).select(
            ts_literal(prev).alias("previous"), "records_processed", "new_watermark"
        )
        out = m if out is None else out.unionByName(m)
    return out


def add_audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row with ingestion time and validity (positive measure; unknown is invalid)."""
    return audit(_source(spark, tables_dir), AS_OF, F.col("some_measure_column") > 0)


def current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current versions of the entity dimension."""
    return current(read_table(spark, tables_dir, "entity_dim"))


def gold_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and total measure per dimension value over all source rows."""
    return gold_agg(_source(spark, tables_dir), ["some_dimension_column"], "some_measure_column", "other_measure")


def raw_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows landed more than once, with their number of copies."""
    return duplicate_groups(_source(spark, tables_dir).select(*SOURCE_COLUMNS))


def late_rows_below_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, event rows that a daily strict-watermark load would skip."""
    events = read_table(spark, tables_dir, "event_log").select(
        F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1)).alias("arrival_date"),
        "event_timestamp",
    )
    return rows_below_watermark(events)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputes gold from the silver snapshot and overwrites the gold table."""
    root = new_workspace(spark, "gold_refresh")
    silver_path, gold_path = f"{root}/silver", f"{root}/gold"
    silver_snapshot(_source(spark, tables_dir)).write.parquet(silver_path)
    silver = table_scan(spark, silver_path)
    overwrite_table(gold_agg(silver, ["some_dimension_column"], "some_measure_column", "other_measure"), gold_path)
    return table_scan(spark, gold_path)


def overwrite_guarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrites gold, then shows that overwriting it from a read of itself is refused and
    leaves its files intact."""
    gold_path = f"{new_workspace(spark, 'overwrite_guarded')}/gold"
    overwrite_table(gold_refresh(spark, tables_dir), gold_path)
    self_read = table_scan(spark, gold_path).where(F.col("total_measure") > 0)
    try:
        overwrite_table(self_read, gold_path)
    except SelfOverwriteError:
        pass
    else:
        raise AssertionError("a self-overwrite was not refused")
    return table_scan(spark, gold_path)


def create_or_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver created by a first run, merged by key by a second, unchanged by a replayed third."""
    source = _source(spark, tables_dir).select(*SOURCE_COLUMNS)
    table = VersionedTable(spark, f"{new_workspace(spark, 'create_or_merge')}/silver")
    cut = ts_literal(CUT)
    first = latest_rows(source.where(F.col("last_updated") <= cut))
    later = latest_rows(source.where(F.col("last_updated") > cut))

    def merge(target: DataFrame, rows: DataFrame) -> DataFrame:
        return upsert_scd1(target, rows, KEY, validate=False)

    create_or_merge_table(table, first, merge)
    second = create_or_merge_table(table, later, merge)
    # A third run replays the second run's id: its version is complete, so nothing is written.
    create_or_merge_table(table, later, merge, version=second)
    return table.read()


def bronze_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze loaded up to the cut, then the later batch upserted into it by id."""
    source = _source(spark, tables_dir).select(*SOURCE_COLUMNS)
    table = VersionedTable(spark, f"{new_workspace(spark, 'bronze_upsert')}/bronze")
    cut = ts_literal(CUT)
    first = extract(latest_rows(source.where(F.col("last_updated") <= cut)), "last_updated", EPOCH_FLOOR)
    later = extract(latest_rows(source.where(F.col("last_updated") > cut)), "last_updated", CUT)

    def merge(target: DataFrame, rows: DataFrame) -> DataFrame:
        return upsert_scd1(target, rows, KEY, validate=False)

    create_or_merge_table(table, audit(first, CUT, True), merge)
    create_or_merge_table(table, audit(later, AS_OF, True), merge)
    return table.read()


def silver_upsert_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads into silver keeping only valid bronze rows (a non-NULL measure)."""
    source = _source(spark, tables_dir).select(*SOURCE_COLUMNS)
    table = VersionedTable(spark, f"{new_workspace(spark, 'silver_upsert_valid')}/silver")
    rule = F.col("some_measure_column").isNotNull()
    cut = ts_literal(CUT)
    first = extract(latest_rows(source.where(F.col("last_updated") <= cut)), "last_updated", EPOCH_FLOOR)
    later = extract(latest_rows(source.where(F.col("last_updated") > cut)), "last_updated", CUT)

    def merge(target: DataFrame, rows: DataFrame) -> DataFrame:
        return upsert_scd1(target, rows, KEY, validate=False)

    for batch, as_of in ((first, CUT), (later, AS_OF)):
        create_or_merge_table(table, keep_valid(audit(batch, as_of, rule)).drop("ingestion_timestamp"), merge)
    return table.read()


def raw_extract_and_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows newer than the stored watermark, landed in raw with ``source_watermark``; the control
    watermark advances after the append, and replaying the run id lands nothing twice."""
    layers = Layers(spark, new_workspace(spark, "raw_extract"), SOURCE)
    control = ensure_control(layers, read_table(spark, tables_dir, "control_state"))
    previous = ctl.watermark_value(control, SOURCE)
    batch = extract(_source(spark, tables_dir), "last_updated", previous)
    landed = land_raw(layers, batch, run_id=0)
    land_raw(layers, batch, run_id=0)
    records, new_wm = batch_measure_value(landed, "source_watermark", previous)
    if records:
        layers.control.write(ctl.watermark_advance(control, SOURCE, new_wm, AS_OF))
    return table_scan(spark, layers.raw).drop("load_run")


def run_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-log row of one extraction run of ``source_records``, appended to the log."""
    layers = Layers(spark, new_workspace(spark, "run_log"), SOURCE)
    spec = load_spec()
    run_incremental_load(layers, _source(spark, tables_dir), spec, AS_OF, read_table(spark, tables_dir, "control_state"))
    return read_run_log(layers)


def incremental_layer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full watermark load from the stored control table; returns the refreshed gold table."""
    layers = Layers(spark, new_workspace(spark, "layer_load"), SOURCE)
    run_incremental_load(layers, _source(spark, tables_dir), load_spec(), AS_OF, read_table(spark, tables_dir, "control_state"))
    return layers.gold.read()


def incremental_load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load run twice without new rows: the second run logs zero and changes no table."""
    layers = Layers(spark, new_workspace(spark, "layer_rerun"), SOURCE)
    source = _source(spark, tables_dir)
    seed = read_table(spark, tables_dir, "control_state")
    out = []
    for run, as_of in ((1, AS_OF), (2, AS_OF + dt.timedelta(hours=1))):
        r = run_incremental_load(layers, source, load_spec(), as_of, seed)
        out.append((run, r.records_processed, r.new_watermark, "SUCCESS"))
    return spark.createDataFrame(out, "run int, records_processed bigint, last_watermark timestamp, status string")


def incremental_load_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load repeated once per day over the span with state carried between runs; returns
    the final silver table (source columns plus ``source_watermark``)."""
    layers = Layers(spark, new_workspace(spark, "daily_loads"), SOURCE)
    source = _source(spark, tables_dir).select(*SOURCE_COLUMNS)
    spec = load_spec()
    spec.silver_drop = ["ingestion_timestamp"]
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    while day < dt.datetime(2024, 4, 1, tzinfo=UTC):
        nxt = day + dt.timedelta(days=1)
        visible = source.where(F.col("last_updated") < ts_literal(nxt))
        run_incremental_load(layers, visible, spec, nxt, refresh_gold=False, bronze=False)
        day = nxt
    return layers.silver.rows()


def incremental_load_with_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily loads that compact their layers and delete files replaced over a week ago; returns the
    states of silver that can still be read, with what each of them holds."""
    layers, upkeep = Layers(spark, new_workspace(spark, "maintained_loads"), SOURCE), Upkeep(retain_hours=168)
    source = _source(spark, tables_dir).select(*SOURCE_COLUMNS)
    for day in range(15):
        run_time = dt.datetime(2024, 3, 18, tzinfo=UTC) + dt.timedelta(days=day)
        run_incremental_load(layers, source.where(F.col("last_updated") < ts_literal(run_time)), load_spec(), run_time, upkeep=upkeep)
    states = readable_states(layers, upkeep)
    out = None
    for run in states:
        silver = layers.silver.rows(as_of=run)
        state = (source.limit(0) if silver is None else silver).agg(F.count(F.lit(1)).alias("rows"), F.sum("other_measure").alias("total_measure"))
        state = state.select(F.timestamp_seconds(F.lit(run)).alias("run_time"), "rows", "total_measure", F.lit(run == states[-1]).alias("live"))
        out = state if out is None else out.unionAll(state)
    return out


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log written in two appends to one table and read back."""
    path = f"{new_workspace(spark, 'append_table')}/run_log"
    log = read_table(spark, tables_dir, "run_history")
    append_rows(log.where(F.col("pipeline_run_time") < "2024-02-15"), path)
    append_rows(log.where(~(F.col("pipeline_run_time") < "2024-02-15")), path)
    return table_scan(spark, path)


def append_merge_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two appends, the second bringing ``meta``; a third with text ``other_measure`` is refused."""
    path = f"{new_workspace(spark, 'append_merge_schema')}/raw"
    source = _source(spark, tables_dir).select(*SOURCE_COLUMNS)
    early = F.col("last_updated").isNull() | (F.col("last_updated") < ts_literal(CUT))
    append_merge(source.where(early).drop("meta"), path)
    append_merge(source.where(~early), path)
    try:
        append_merge(source.withColumn("other_measure", F.col("other_measure").cast("string")), path)
    except SchemaConflictError:
        pass
    else:
        raise AssertionError("a conflicting column type was not refused")
    return table_scan(spark, path, merge_schema=True).select(*SOURCE_COLUMNS)


def partitioned_silver_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the last hour of source rows into a silver table of 256 key partitions; ``rewritten``
    marks the rows of partitions that the batch touched, all other files stay as they were."""
    cut = ts_literal(dt.datetime(2024, 3, 31, 23, tzinfo=UTC))
    source = _source(spark, tables_dir).select(*SOURCE_COLUMNS)
    silver = PartitionedTable(spark, f"{new_workspace(spark, 'partitioned_silver')}/silver", "id", "silver_partition")
    silver.upsert(latest_rows(source.where(F.col("last_updated") <= cut)))
    run = silver.upsert(latest_rows(source.where(F.col("last_updated") > cut)))
    table = silver.read()
    if table is None:
        table = source.limit(0).withColumns({"silver_partition": F.lit(None).cast("int"), "run": F.lit(None).cast("int")})
    return table.select(*SOURCE_COLUMNS, "silver_partition", F.col("run").eqNullSafe(F.lit(run)).alias("rewritten"))
