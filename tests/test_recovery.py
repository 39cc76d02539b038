"""Faults that once lost or changed rows: crashes between steps, odd dates, paths and values."""

import os

import pytest
from pyspark.sql import functions as F
from strata.operators.merge import DuplicateKeyError, upsert_scd1
from strata.plans import incremental as inc
from strata.sources.compaction import sized_write
from strata.sources.files import read_csv_typed
from strata.streaming.sources import file_stream, relative_path
from tests.helpers import rows, t


@pytest.mark.parametrize("step", ["land_raw", "create_or_merge", "gold_aggregate", "watermark_advance"])
def test_a_load_that_stops_anywhere_is_made_up_for_by_the_next(spark, tmp_path, monkeypatch, step):
    source = spark.createDataFrame([(1, t(2), "a", 1.0, 2.0), (2, t(3), "b", 3.0, 4.0)], "id long, at timestamp, dim string, x double, y double")
    spec = inc.LoadSpec(name="s", key=["id"], wm_col="at", gold_dims=["dim"], gold_avg="x", gold_sum="y")
    layers = inc.Layers(spark, str(tmp_path), "s")

    def fail(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(inc, step, fail)
        with pytest.raises(RuntimeError):
            inc.run_incremental_load(layers, source, spec, t(5))
    assert inc.run_incremental_load(layers, source, spec, t(6)).records_processed == 2
    assert rows(layers.silver.read(), "id", "x") == rows(layers.bronze.read(), "id", "x") == [(1, 1.0), (2, 3.0)]
    assert layers.gold.read().count() == 2
    assert sorted(r["status"] for r in inc.read_run_log(layers).collect()) == ["FAILED", "SUCCESS"]


def test_file_streams_take_files_of_any_date(spark, tmp_path):
    folder = tmp_path / "landing"
    for k in (0, 1):
        spark.range(k, k + 1).coalesce(1).write.mode("append").parquet(str(folder))
    newest, old = sorted(folder.glob("*.parquet"))
    os.utime(old, (newest.stat().st_mtime - 40 * 86400,) * 2)
    (tmp_path / "later").mkdir()
    held = tmp_path / "later" / old.name
    old.rename(held)
    stream = file_stream(spark, str(folder), spark.range(1).schema, max_files_per_trigger=1)
    for k in (0, 1):  # the old file lands after the newest was read
        sink = stream.writeStream.option("checkpointLocation", str(tmp_path / "log")).format("parquet")
        sink.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
        if k == 0:
            held.rename(old)
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(0,), (1,)]


def test_a_plus_in_a_path_stays(spark):
    path = spark.range(1).select(relative_path(F.lit("file:///data/a+b%20c.parquet"), "/data"))
    assert path.first()[0] == "a+b c.parquet"


def test_quoted_empty_text_is_not_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,""\n2,\n3,x\n')
    assert rows(read_csv_typed(spark, str(tmp_path / "a.csv"))) == [(1, ""), (2, None), (3, "x")]


def test_merges_refuse_repeated_source_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(DuplicateKeyError):
        upsert_scd1(df.limit(0), df, ["k"])


def test_sized_write_sizes_rows_that_come_from_no_file(spark, tmp_path):
    made = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("x"))
    assert sized_write(made, str(tmp_path / "out"), target_bytes=2_000_000) > 3
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200_000
