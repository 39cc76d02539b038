"""Facts joined to the versions valid at their time, against brute force."""

import datetime as dt
import random

from strata.operators import temporal
from tests.helpers import rows


def test_versions_are_found_however_long_they_last_and_however_busy_a_key_is(spark, monkeypatch):
    monkeypatch.setattr(temporal, "FACTS_PER_BUCKET", 20)
    rng = random.Random(5)
    day = lambda: dt.datetime(1700, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rng.randrange(10**10))
    facts = [(rng.choice([1, 1, 1, 2, 3, 4, None]), day() if rng.random() < 0.95 else None, n) for n in range(300)]
    versions = [(rng.choice([1, 2, 3, None]), day(), day() if rng.random() < 0.8 else None, f"v{n}") for n in range(40)]
    versions += [(3, start, start + dt.timedelta(seconds=9), "short") for _, start, _ in facts if start][:50]
    want = []
    for key, at, n in facts:
        found = [v for k, start, end, v in versions if at and k == key is not None and start <= at and (end is None or at < end)]
        want += [(n, v) for v in found or [None]]
    f = spark.createDataFrame(facts, "k long, at timestamp, n long")
    d = spark.createDataFrame(versions, "k long, start timestamp, end timestamp, v string")
    got = temporal.join_valid_version(f, d, "k", "at", "start", "end", [("v", "v")], bucket_seconds=1)
    assert sorted(map(str, rows(got, "n", "v"))) == sorted(map(str, want))
