"""Laws of the change fingerprint and the surrogate key, and the per-arrival type-2 run against
the one-shot history, over the real tables and hand-made odd tuples."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from strata.jobs import customers

TRACKED = ["name", "email", "address", "status"]


def _bijective(pairs):
    """Each value maps to one fingerprint and each fingerprint to one value."""
    fwd, back = defaultdict(set), defaultdict(set)
    for value, fp in pairs:
        fwd[value].add(fp)
        back[fp].add(value)
    return all(len(v) == 1 for v in fwd.values()) and all(len(v) == 1 for v in back.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_surrogate_key_is_a_retry_stable_function_of_key_and_time(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    job = customers.surrogate_key(spark, tables)
    first = [((r.customer_id, r.effective_date), r.surrogate_key) for r in job.collect()]
    assert all(k is not None for _, k in first)
    assert _bijective(first)
    again = dict(((r.customer_id, r.effective_date), r.surrogate_key) for r in job.repartition(5).orderBy(F.rand(3)).collect())
    assert dict(first) == again


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_per_arrival_run_ends_equal_to_one_shot(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    stepped = customers.scd2_late_arrival_batches(spark, tables)
    one_shot = customers.customer_scd2_apply(spark, tables)
    fixed = [c for c in one_shot.columns if c not in ("surrogate_key", "batch_id")]
    assert stepped.select(fixed).exceptAll(one_shot.select(fixed)).count() == 0
    assert one_shot.select(fixed).exceptAll(stepped.select(fixed)).count() == 0
    assert stepped.select("surrogate_key").distinct().count() == stepped.count()
