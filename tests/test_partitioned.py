"""A merge into a partitioned table leaves the files of untouched partitions as they are."""

import os

from strata.sources.partitioned import PartitionedTable
from tests.helpers import rows


def test_only_touched_partitions_are_written(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), "id", "part", partitions=4)
    frame = lambda *made: spark.createDataFrame(list(made), "id long, v string")
    assert table.read() is None and table.upsert(frame()) is None
    table.upsert(frame((1, "a"), (2, "b"), (-3, "c"), (None, "n")))
    before = {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "t").rglob("*.parquet"))}
    assert table.upsert(frame((5, "d"), (1, "A"))) == 1
    crashed = tmp_path / "t" / "run=2" / "part=2"  # made-up leftovers of a run that never finished
    frame((2, "lost")).write.parquet(str(crashed))
    assert rows(table.read(), "id", "v", "part", "run") == [(-3, "c", 1, 1), (1, "A", 1, 1), (2, "b", 2, 0), (5, "d", 1, 1), (None, "n", None, 0)]
    assert before == {f: os.stat(f).st_mtime_ns for f in before}
    assert table.upsert(frame((None, "m"))) == 3
    assert rows(table.read([None]), "v") == [("m",), ("n",)]
