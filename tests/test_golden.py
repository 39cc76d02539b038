"""Hand-derived cases for NULLs, duplicates, ties, empty batches, late rows and drift."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.functions.timestamps import EPOCH_FLOOR
from strata.operators import control as ctl
from strata.operators.aggregate import batch_measure_value, gold_aggregate
from strata.operators.change_feed import change_feed
from strata.operators.filters import add_audit_columns, incremental_extract, keep_valid
from strata.operators.maintenance import expired_files
from strata.operators.merge import DuplicateKeyError, merge_expire_on_change, merge_expire_on_match, upsert_scd1
from strata.sources.tables import SelfOverwriteError, overwrite_table
from strata.sources.workspace import new_workspace
from tests.helpers import naive, rows, t

T1, T2, T3 = t(1), t(2), t(3)
DIM = "k long, v string, effective_date timestamp, expiry_date timestamp, is_current boolean, batch_id long, surrogate_key string"


def target(spark):
    return spark.createDataFrame(
        [(1, "a", T1, None, True, 0, "s1"), (2, "b", T1, None, True, 0, "s2"), (3, "c", T1, None, True, 0, "s3")], DIM
    )


def source(spark):
    return spark.createDataFrame([(1, "a"), (2, "x"), (4, "d")], "k long, v string")


def test_upsert_scd1_replaces_matched_and_inserts_new(spark):
    out = upsert_scd1(target(spark).select("k", "v"), source(spark), ["k"])
    assert rows(out) == [(1, "a"), (2, "x"), (3, "c"), (4, "d")]
    again = upsert_scd1(out, source(spark), ["k"])
    assert rows(again) == rows(out)


def test_upsert_scd1_null_keys_never_match(spark):
    tgt = spark.createDataFrame([(None, "a")], "k long, v string")
    src = spark.createDataFrame([(None, "b")], "k long, v string")
    assert rows(upsert_scd1(tgt, src, ["k"])) == [(None, "a"), (None, "b")]


def test_duplicate_source_key_is_an_error(spark):
    src = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(DuplicateKeyError):
        upsert_scd1(target(spark).select("k", "v"), src, ["k"], validate=True)


def test_merge_expire_on_match_expires_every_matched_key(spark):
    out = merge_expire_on_match(target(spark), source(spark), ["k"], T2, 1, ["k", "v"], surrogate=F.lit("new"))
    got = {(r.k, r.v): (naive(r.expiry_date), r.is_current) for r in out.collect()}
    assert got[(1, "a")] == (naive(T2), False)
    assert got[(2, "b")] == (naive(T2), False)
    assert got[(3, "c")] == (None, True)
    assert got[(4, "d")] == (None, True)
    assert len(got) == 4


def test_merge_expire_on_change_closes_changed_rows_only(spark):
    dim = spark.createDataFrame(
        [(1, "a", T1, None, True, "a"), (2, "b", T1, None, True, "b"), (3, "c", T1, None, True, "c")],
        "id long, name string, start_date timestamp, end_date timestamp, is_current boolean, hash string",
    )
    src = spark.createDataFrame([(1, "a", "a"), (2, "x", "x"), (4, "d", "d")], "id long, name string, hash string")
    out = merge_expire_on_change(dim, src, ["id"], "hash", T2, ["id", "name", "hash"])
    got = {(r.id, r.name): (naive(r.end_date), r.is_current) for r in out.collect()}
    assert got == {
        (1, "a"): (None, True),
        (2, "b"): (naive(T2), False),
        (3, "c"): (None, True),
        (4, "d"): (None, True),
    }


def test_merge_expire_on_change_null_hash_changes_nothing(spark):
    dim = spark.createDataFrame(
        [(1, None, T1, None, True, None)],
        "id long, name string, start_date timestamp, end_date timestamp, is_current boolean, hash string",
    )
    src = spark.createDataFrame([(1, "a", "a")], "id long, name string, hash string")
    out = merge_expire_on_change(dim, src, ["id"], "hash", T2, ["id", "name", "hash"])
    assert [r.is_current for r in out.collect()] == [True]


def test_change_feed_images(spark):
    before = target(spark).select("k", "v")
    after = upsert_scd1(before, source(spark), ["k"])
    got = rows(change_feed(before, after, ["k"], ["v"]))
    assert got == [(2, "b", "update_preimage"), (2, "x", "update_postimage"), (4, "d", "insert")]


def test_watermark_edge_and_empty_batch(spark):
    df = spark.createDataFrame([(T1,), (T2,), (T3,), (None,)], "ts timestamp")
    batch = incremental_extract(df, "ts", T2)
    assert rows(batch, "ts") == [(naive(T3),)]
    assert batch_measure_value(batch, "source_watermark", T2) == (1, T3)
    empty = incremental_extract(df, "ts", T3)
    assert batch_measure_value(empty, "source_watermark", T3) == (0, T3)


def test_unseen_table_defaults_and_advance_keeps_others(spark):
    control = spark.createDataFrame([("a", T1, T1), ("a ", T2, T2)], ctl.CONTROL_SCHEMA)
    assert ctl.watermark_value(control, "b") == EPOCH_FLOOR
    advanced = ctl.watermark_advance(control, "b", T3, T3)
    assert rows(advanced, "table_name") == [("a",), ("a ",), ("b",)]


def test_run_log_row_text(spark):
    row = ctl.run_log_row(spark, dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc), "s", 3, t(2, 5).replace(microsecond=7), "SUCCESS").first()
    assert row.pipeline_run_time == "2024-04-01 00:00:00"
    assert row.last_watermark == "2024-01-02 05:00:00.000007"


def test_validity_false_and_null_are_removed(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "k long, is_valid boolean")
    assert rows(keep_valid(df)) == [(1,)]
    audited = add_audit_columns(spark.createDataFrame([(1, 5.0), (2, None)], "k long, m double"), T1, F.col("m") > 0)
    assert rows(audited, "k", "is_valid") == [(1, True), (2, False)]


def test_aggregate_skips_null_measures(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 3.0), ("g", None), ("h", None)], "d string, m double")
    got = rows(gold_aggregate(df, ["d"], "m", "m"))
    assert got == [("g", 2.0, 4.0), ("h", None, None)]


def test_self_overwrite_is_refused_and_files_stay(spark):
    path = f"{new_workspace(spark, 'golden')}/gold"
    overwrite_table(spark.createDataFrame([(1,), (2,)], "x long"), path)
    with pytest.raises(SelfOverwriteError):
        overwrite_table(spark.read.parquet(path).where("x > 1"), path)
    assert rows(spark.read.parquet(path)) == [(1,), (2,)]


def test_retention_counts_from_superseding_run(spark):
    as_of = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    listing = spark.createDataFrame(
        [
            ("/t/run-1/a.parquet", "/t", 1, 10, as_of - 300 * h),
            ("/t/run-1/_SUCCESS", "/t", 1, 0, as_of - 300 * h),
            ("/t/run-2/b.parquet", "/t", 2, 10, as_of - 250 * h),
            ("/t/run-2/_SUCCESS", "/t", 2, 0, as_of - 169 * h),
            ("/t/run-3/c.parquet", "/t", 3, 10, as_of - 200 * h),
            ("/t/run-3/_SUCCESS", "/t", 3, 0, as_of - 167 * h),
        ],
        "path string, table_path string, run_id long, size_bytes long, modified_at timestamp",
    )
    got = rows(expired_files(listing, as_of), "path")
    assert got == [("/t/run-1/_SUCCESS",), ("/t/run-1/a.parquet",)]


def test_retry_after_crash_leaves_the_crashed_attempt_alone(spark):
    """A version folder without its completion marker (a crashed writer, made up for the test)
    is not deleted; the retry lands beside it and readers see only the completed attempt."""
    import os
    import tempfile

    from strata.sources.tables import VersionedTable

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, f"{root}/t")
    spark.createDataFrame([(1, "old")], "k long, v string").write.parquet(f"{root}/t/run-000000000000")
    os.remove(f"{root}/t/run-000000000000/_SUCCESS")
    crashed = sorted(os.listdir(f"{root}/t/run-000000000000"))
    assert table.read() is None and not table.is_complete(0)
    assert table.write(spark.createDataFrame([(2, "new")], "k long, v string"), version=0) == 0
    assert sorted(os.listdir(f"{root}/t/run-000000000000")) == crashed
    assert [tuple(r) for r in table.read().collect()] == [(2, "new")]
    assert table.versions() == [0]
    assert table.write(spark.createDataFrame([(3, "again")], "k long, v string"), version=0) == 0
    assert [tuple(r) for r in table.read(0).collect()] == [(2, "new")]
