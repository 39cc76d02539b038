"""Loads that resume, keep the states they promise and admit new columns; tables that compact themselves."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.snapshots import daily_counts
from strata.plans import incremental as inc
from strata.sources.appended import CompactingTable
from strata.sources.partitioned import PartitionedTable
from tests.helpers import rows, t

SCHEMA = "id long, at timestamp, v string"


def spec(**more):
    return inc.LoadSpec(name="s", key=["id"], wm_col="at", silver_drop=["ingestion_timestamp"], **more)


def test_rows_landed_before_a_crash_are_merged_once(spark, tmp_path, monkeypatch):
    source = spark.createDataFrame([(1, t(2), "a"), (None, t(3), "n"), (2, t(6), "b")], SCHEMA)
    layers = inc.Layers(spark, str(tmp_path), "s")
    with monkeypatch.context() as m:
        m.setattr(inc, "merge_landed", lambda *a, **k: 1 / 0)  # made-up crash after landing
        with pytest.raises(ZeroDivisionError):
            inc.run_incremental_load(layers, source.where(F.col("at") < F.lit(t(5))), spec(), t(5))
    for day in (7, 8):
        inc.run_incremental_load(layers, source, spec(), t(day))
        assert rows(layers.silver.rows(), "id", "v") == rows(layers.bronze.rows(), "id", "v") == [(1, "a"), (2, "b"), (None, "n")]
    assert spark.read.parquet(layers.raw).count() == 3
    assert [r["status"] for r in inc.read_run_log(layers).orderBy("pipeline_run_time").collect()] == ["FAILED", "SUCCESS", "SUCCESS"]


def test_an_invalid_row_of_a_later_run_hides_no_valid_one(spark, tmp_path, monkeypatch):
    source = spark.createDataFrame([(1, t(2), "good"), (1, t(6), None)], SCHEMA)
    layers, rule = inc.Layers(spark, str(tmp_path), "s"), spec(valid=F.col("v").isNotNull())
    with monkeypatch.context() as m:
        m.setattr(inc, "merge_landed", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            inc.run_incremental_load(layers, source.where(F.col("at") < F.lit(t(5))), rule, t(5))
    inc.run_incremental_load(layers, source, rule, t(7))
    assert rows(layers.silver.rows(), "v") == [("good",)] and rows(layers.bronze.rows(), "v") == [(None,)]


def test_states_stay_readable_for_the_retention_time(spark, tmp_path):
    layers, upkeep = inc.Layers(spark, str(tmp_path), "s", partitions=2), inc.Upkeep(retain_hours=48)
    source = spark.createDataFrame([(i, t(1 + i), str(i)) for i in range(1, 8)], SCHEMA)
    for day in range(3, 10):
        inc.run_incremental_load(layers, source.where(F.col("at") < F.lit(t(day))), spec(), t(day), upkeep=upkeep)
    states = inc.readable_states(layers, upkeep)
    assert [dt.datetime.fromtimestamp(s, dt.timezone.utc).day for s in states] == [7, 8, 9]
    assert [layers.silver.rows(as_of=s).count() for s in states] == [5, 6, 7]
    folders = [f.parent.name for f in (tmp_path / "silver").rglob("key_part=*")]
    assert len(folders) == 4  # one copy of either partition is live, and two older states need one each


def test_other_sessions_files_are_listed_not_deleted(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id", "part", 1)
    for run in (1, 2):
        table.upsert(spark.createDataFrame([(1, t(run), "x")], SCHEMA), run)
    later = PartitionedTable(spark, str(tmp_path), "id", "part", 1)
    assert [f.split("/")[-2] for f in later.expire(2)] == ["run=1"] and later.rows(as_of=1).count() == 1
    assert table.expire(2) == [] and table.rows(as_of=1) is None and table.rows().count() == 1


def test_compaction_keeps_rows_and_states(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id", "part", 1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the write leaves many files
    try:
        table._write(spark.range(100).withColumn("part", F.lit(0)).repartition(8), 1)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    from strata.sources.tables import store_schema
    store_schema(spark, table.path, spark.range(1).withColumn("part", F.lit(0)).schema)
    count = lambda: len(table.rows().inputFiles())
    before = count()
    assert before > 1 and table.compact() == 1 and count() < before and table.compact() == 0
    assert rows(table.rows()) == [(i,) for i in sorted(range(100), key=str)] and table.newest_run() == 1


def test_new_columns_reach_every_layer(spark, tmp_path):
    layers = inc.Layers(spark, str(tmp_path), "s", partitions=2)
    old = spark.createDataFrame([(1, t(2), "a"), (2, t(2), "b")], SCHEMA)
    new = spark.createDataFrame([(1, t(4), "c", "gold")], SCHEMA + ", tier string")
    inc.run_incremental_load(layers, old, spec(), t(3))
    inc.run_incremental_load(layers, new, spec(), t(5))
    for layer in (layers.bronze, layers.silver):
        assert rows(layer.rows(), "id", "v", "tier") == [(1, "c", "gold"), (2, "b", None)]
    assert rows(inc.read_landed(layers, inc.landed_runs(layers)), "v", "tier") == [("a", None), ("b", None), ("c", "gold")]


def test_small_files_are_compacted_and_readers_see_each_row_once(spark, tmp_path):
    table = CompactingTable(spark, str(tmp_path), most_small=4)
    assert table.read() is None
    for k in range(9):
        table.append(spark.range(10 * k, 10 * k + 10).coalesce(1))
        assert table.read().count() == table.read().distinct().count() == 10 * k + 10 and table.small_files() < 4
    crashed = tmp_path / "rows-000000000-000000099"  # made-up leftovers of a compaction that never finished
    spark.range(5).write.parquet(str(crashed))
    (crashed / "_SUCCESS").unlink()
    assert table.read().count() == 90


def test_daily_counts_equal_a_look_at_each_day(spark):
    log = [(1, t(1), "a"), (1, t(3, 5), "b"), (1, t(3, 6), "a"), (2, t(2), None), (2, t(4), "a"), (3, t(9), "b"), (None, t(1), "a"), (4, None, "a"), (2, t(4), "A")]
    got = daily_counts(spark.createDataFrame(log, "k long, at timestamp, s string"), "k", "at", ["s"], F.lower("s"), dt.date(2024, 1, 2), dt.date(2024, 1, 5))
    want = Counter()
    for day in range(2, 6):
        for key in (1, 2, 3):
            seen = [(at, s or "", s) for k, at, s in log if k == key and at and at < t(day + 1)]
            if seen:
                want[dt.date(2024, 1, day), (max(seen)[2] or "").lower() or None] += 1
    assert {(r[0], r[1]): r[2] for r in got.collect()} == dict(want)
