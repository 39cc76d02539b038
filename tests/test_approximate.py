"""Approximate aggregates against exact brute-force answers over the real tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from strata.jobs import entities, lake


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_distinct_entities_within_five_percent(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = {r.event_date: r for r in entities.approx_daily_distinct_entities(spark, tables).collect()}
    ids, rows = defaultdict(set), defaultdict(int)
    for r in spark.read.parquet(f"{tables}/event_log.parquet").select("event_timestamp", "id").collect():
        if r.event_timestamp is not None and r.id is not None:
            day = r.event_timestamp.date()
            ids[day].add(r.id)
            rows[day] += 1
    assert set(got) == set(ids)
    for day, r in got.items():
        assert r.rows == rows[day]
        assert abs(r.distinct_entities - len(ids[day])) <= 0.05 * len(ids[day])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_size_quantiles_within_rank_tolerance(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = {r.table_path: r for r in lake.approx_file_size_quantiles(spark, tables).collect()}
    sizes = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/file_listing.parquet").select("table_path", "path", "size_bytes").collect():
        if not r.path.endswith("_SUCCESS"):
            sizes[r.table_path].append(r.size_bytes)
    assert set(got) == set(sizes)
    for table, r in got.items():
        s = sorted(sizes[table])
        n = len(s)
        assert r.files == n
        tol = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(s) if v == value]
            assert ranks, f"{value} is not a listed size of {table}"
            target = q * n
            assert any(abs(i - target) <= tol or abs(i + 1 - target) <= tol for i in ranks)
