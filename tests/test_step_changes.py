import datetime as dt

from strata.plans import customer_dimension as cd

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DIM = (
    "customer_id long, name string, email string, address string, status string, load_date timestamp, surrogate_key string, "
    "effective_date timestamp, expiry_date timestamp, is_current boolean, batch_id long"
)
FEED = "customer_id long, name string, email string, address string, status string, load_date timestamp, file_arrival timestamp, source_file string"


def test_deltas_grow_with_the_feed_and_give_every_step(spark):
    at = lambda day: BASE + dt.timedelta(days=day)
    dim = [(1, "a", None, None, None, at(0), "first", at(0), None, True, 0), (2, "z", None, None, None, at(0), "other", at(0), None, True, 0)]
    # Every seventh row is late, and some rows repeat the state before them.
    feed = [(1, "abc"[i // 2 % 3], None, None, None, at(i - 4 if i % 7 == 6 else i), at(i), f"f{i:03d}") for i in range(1, 61)]
    dim, rows = spark.createDataFrame(dim, DIM), spark.createDataFrame(feed, FEED)
    steps = spark.createDataFrame([(at(i), i) for i in range(1, 61)], "file_arrival timestamp, step long")
    deltas = cd.step_deltas(dim, rows, steps).localCheckpoint()
    assert deltas.count() <= 4 * len(feed)  # all histories together would have about 900 rows
    fixed = [c for c in cd.DIM_COLUMNS if c not in ("surrogate_key", "batch_id")]
    for step in (1, 6, 20, 60):
        expected = cd.apply_feed(dim, rows.where(rows.file_arrival <= at(step)), batch_id=1)
        assert sorted(cd.dimension_at_step(dim, deltas, step).select(fixed).collect(), key=str) == sorted(expected.select(fixed).collect(), key=str)
