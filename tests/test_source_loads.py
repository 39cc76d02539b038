"""Balanced key ranges, loads of several sources, dimensions from full extracts, restarts of streams, and
profiles and standard spelling of columns."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.profile import column_profile
from strata.operators.standardize import ONE_AT_SIGN, empty_unusable, standard_text
from strata.plans.incremental import LoadSpec, read_run_log
from strata.plans.snapshot_dimension import SnapshotDimension
from strata.streaming.drift_stream import ingest_widening, read_output
from strata.streaming.sinks import drain_and_stop, stream_append
from strata.streaming.sources import file_stream
from tests.helpers import rows, t


def sizes(keys, bounds):
    return [sum(1 for k in keys if low <= k < high) for low, high in zip([min(keys), *bounds[1:]], [*bounds[1:], max(keys) + 1])]


def test_full_extracts_close_changed_and_deleted_rows(spark, tmp_path):
    dim = SnapshotDimension(spark, str(tmp_path / "dim"), "id", ["v"])
    extracts = {1: [(1, "a"), (2, None)], 2: [(1, "b"), (2, None)], 3: [(2, None)], 4: [(1, "b"), (2, None)], 5: []}
    for day, found in extracts.items():
        for _ in range(2):  # the second time changes nothing
            dim.apply(spark.createDataFrame(found, "id long, v string"), t(day))
    dim.apply(spark.createDataFrame([(9, "old")], "id long, v string"), t(2))  # older than what is stored
    got = rows(dim.read().select("id", "v", F.dayofmonth("effective_date").alias("a"), F.dayofmonth("expiry_date").alias("b"), "is_current", "deleted"))
    assert got == [(1, "a", 1, 2, False, False), (1, "b", 2, 3, False, True), (1, "b", 4, 5, False, True), (2, None, 1, 5, False, True)]


def test_a_new_column_restarts_the_stream_once(spark, tmp_path):
    landing, out, schema_path = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "schema.json")
    declared = T.StructType([T.StructField("id", T.LongType())])
    run = lambda: ingest_widening(spark, f"{landing}/*/*.parquet", out, schema_path, str(tmp_path / "checkpoint"), declared)
    spark.range(2).coalesce(1).write.parquet(f"{landing}/a")
    assert run() == 0
    spark.range(2, 4).withColumn("tier", F.lit("gold")).coalesce(1).write.parquet(f"{landing}/b")
    spark.range(4, 5).coalesce(1).write.parquet(f"{landing}/c")
    assert run() == 1 and run() == 0
    assert rows(read_output(spark, out), "id", "tier") == [(0, None), (1, None), (2, "gold"), (3, "gold"), (4, None)]


def test_a_running_stream_reads_what_lands_and_stops_cleanly(spark, tmp_path):
    landing, out, checkpoint = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    spark.range(3).write.parquet(f"{landing}/0")
    stream = lambda: file_stream(spark, f"{landing}/*/*.parquet", T.StructType([T.StructField("id", T.LongType())]))
    query = stream_append(stream(), out, checkpoint, processing_time="1 second")
    query.processAllAvailable()
    for k in (1, 2):
        spark.range(3 * k, 3 * k + 3).write.parquet(f"{landing}/{k}")
    drain_and_stop(query)
    assert not query.isActive and query.exception() is None
    for _ in range(2):
        assert rows(spark.read.parquet(out)) == rows(spark.range(9).toDF("id"))
        stream_append(stream(), out, checkpoint)  # nothing new


def test_profile_of_odd_values(spark):
    df = spark.createDataFrame(
        [("a", 0.0, [None], (None,)), (" A", -0.0, [], None), ("  ", float("nan"), [], (None,)), (None, float("nan"), None, (1,))],
        "text string, `number.x` double, list array<string>, pair struct<n:int>",
    )
    got = {r["column_name"]: tuple(r)[2:] for r in column_profile(df, "odd").collect()}
    assert got == {"text": (4, 1, 3, 1, 2), "number.x": (4, 0, 2, None, None), "list": (4, 1, 2, None, None), "pair": (4, 1, 2, None, None)}
    assert rows(column_profile(df.limit(0), "none"), "rows", "distinct_values", "blanks") == [(0, 0, 0), (0, 0, None), (0, 0, None), (0, 0, None)]


def test_standard_spelling_and_unusable_values(spark):
    df = spark.createDataFrame([(" A  b\t",), ("x@Y.org ",), ("x@@y",), ("\n",), (None,)], "email string")
    clean = df.select(standard_text(F.col("email"), lower=True).alias("email"))
    assert [r[0] for r in clean.collect()] == ["a b", "x@y.org", "x@@y", None, None]
    assert clean.select(standard_text(F.col("email"), lower=True).alias("email")).collect() == clean.collect()
    judged = empty_unusable(clean, [("email", F.col("email").rlike(ONE_AT_SIGN))])
    assert [tuple(r) for r in judged.collect()] == [(None, "email"), ("x@y.org", None), (None, "email"), (None, None), (None, None)]
