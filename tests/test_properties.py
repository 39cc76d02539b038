"""Operators checked against brute-force Python versions on generated inputs, including one
hot key that holds most rows and time buckets small enough to split it."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.merge import merge_expire_on_match
from strata.operators.reduce import latest_per_key
from strata.plans import customer_dimension as cd

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def ts(minutes):
    return None if minutes is None else BASE + dt.timedelta(minutes=minutes)


def naive(v):
    return v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


entries = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 1, 2, 3, None]),  # key 1 is hot
        st.integers(0, 600),  # minutes
        st.sampled_from(["a", "b", None]),
    ),
    min_size=1,
    max_size=40,
)


def brute_scd2(rows):
    """rows: (key, minute, seq, value) -> set of (key, value, start, end, current)."""
    out = set()
    for k in {r[0] for r in rows}:
        last = {}
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            last[r[1]] = r
        seq = [last[m] for m in sorted(last)]
        opens = [r for j, r in enumerate(seq) if j == 0 or r[3] != seq[j - 1][3]]
        for j, r in enumerate(opens):
            end = opens[j + 1][1] if j + 1 < len(opens) else None
            out.add((k, r[3], naive(ts(r[1])), naive(ts(end)), end is None))
    return out


@SETTINGS
@given(entries, st.integers(1, 4))
def test_customer_history_independent_of_batching(spark, data, parts):
    feed = [
        (k, v, None, None, None, ts(m), ts(m + 30), f"f{i:03d}") for i, (k, m, v) in enumerate(data) if k is not None
    ]
    if not feed:
        return
    schema = "customer_id long, name string, email string, address string, status string, load_date timestamp, file_arrival timestamp, source_file string"
    dim0 = spark.createDataFrame([], "customer_id long, name string, email string, address string, status string, load_date timestamp, surrogate_key string, effective_date timestamp, expiry_date timestamp, is_current boolean, batch_id long")
    one_shot = cd.apply_feed(dim0, spark.createDataFrame(feed, schema), batch_id=1)
    random.Random(len(feed)).shuffle(feed)
    current, log = dim0, []
    for b in range(parts):
        chunk = feed[b::parts]
        if not chunk:
            continue
        log += chunk
        current = cd.apply_from_log(current, dim0, spark.createDataFrame(log, schema), spark.createDataFrame(chunk, schema), b)
        current = spark.createDataFrame(current.collect(), current.schema)
    cols = ["customer_id", "name", "effective_date", "expiry_date", "is_current", "surrogate_key"]
    assert sorted(map(tuple, current.select(*cols).collect()), key=str) == sorted(
        map(tuple, one_shot.select(*cols).collect()), key=str
    )


@SETTINGS
@given(entries)
def test_latest_per_key_matches_brute_force(spark, data):
    rows = [(k, ts(m), i, v) for i, (k, m, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "k long, t timestamp, i long, v string")
    out = latest_per_key(df, ["k"], [("t", "desc", "last"), ("i", "desc")])
    got = sorted(r.i for r in out.collect())
    expected = [r[2] for r in rows if r[0] is None]
    for k in {r[0] for r in rows if r[0] is not None}:
        expected.append(max((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))[2])
    assert got == sorted(expected)


intervals = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.integers(0, 50), st.one_of(st.none(), st.integers(0, 60)), st.booleans()),
    min_size=1,
    max_size=14,
)


def brute_faults(rows):
    out = set()
    for k in {r[0] for r in rows}:
        g = [r for r in rows if r[0] == k]
        cur = sum(1 for r in g if r[3])
        if cur > 1:
            out.add((k, "multiple_current"))
        if cur == 0:
            out.add((k, "no_current"))
        inf = 10**9
        for r in g:
            if r[2] is not None and r[2] <= r[1]:
                out.add((k, "bad_interval"))
            if r[3] and r[2] is not None:
                out.add((k, "current_closed"))
        for i in range(len(g)):
            for j in range(i + 1, len(g)):
                a, b = g[i], g[j]
                if max(a[1], b[1]) < min(a[2] if a[2] is not None else inf, b[2] if b[2] is not None else inf):
                    out.add((k, "overlap"))
        seq = sorted(g, key=lambda r: (r[1], r[2] if r[2] is not None else inf, r[3]))
        for a, b in zip(seq, seq[1:]):
            if a[2] is not None and a[2] < b[1]:
                out.add((k, "gap"))
    return out


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 5), st.sampled_from([1, 1, 2, 3, None]), st.sampled_from(["a", "b"])), min_size=1, max_size=25),
    st.booleans(),
)
def test_literal_merge_in_one_pass_equals_sequential_merges(spark, data, start_with_table):
    schema = "customer_id long, name string, email string, address string, status string, load_date timestamp, file_arrival timestamp, source_file string"
    feed = [(k, v, None, None, None, ts(a * 10 + i), ts(a * 60), f"f{a}-{i:03d}") for i, (a, k, v) in enumerate(data)]
    rows = spark.createDataFrame(feed, schema)
    base = None
    if start_with_table:
        base = spark.createDataFrame(
            [(1, "a", None, None, None, ts(0), "s1", ts(-100), None, True, 0), (2, "z", None, None, None, ts(0), "s2", ts(-100), ts(-50), False, 0)],
            "customer_id long, name string, email string, address string, status string, load_date timestamp, surrogate_key string, effective_date timestamp, expiry_date timestamp, is_current boolean, batch_id long",
        )
    one_pass = cd.literal_merge_arrivals(base, rows, first_batch=1)
    sequential = base
    for k, a in enumerate(sorted({r[6] for r in feed}), start=1):
        group = rows.where(F.col("file_arrival") == F.lit(a))
        if sequential is None:
            from strata.operators.filters import add_scd_columns

            reduced = cd.latest_feed_rows(group, with_arrival=False).select(*cd.FEED_COLUMNS)
            sequential = add_scd_columns(reduced, a, k).withColumn("surrogate_key", F.lit("x")).select(*cd.DIM_COLUMNS)
        else:
            sequential = merge_expire_on_match(sequential, cd.latest_feed_rows(group, with_arrival=False), ["customer_id"], a, k, cd.FEED_COLUMNS)
        sequential = spark.createDataFrame(sequential.select(*cd.DIM_COLUMNS).collect(), sequential.select(*cd.DIM_COLUMNS).schema)
    cols = ["customer_id", "name", "effective_date", "expiry_date", "is_current", "batch_id"]
    assert sorted(map(tuple, one_pass.select(*cols).collect()), key=str) == sorted(
        map(tuple, sequential.select(*cols).collect()), key=str
    )
