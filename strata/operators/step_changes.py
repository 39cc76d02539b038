"""What each step of a growing change log changes in type-2 history.

A step adds entries to the log, some of them late. Only versions beside a new entry can begin,
end or change with it, so the changes of all steps together grow with the log, while the histories
after each step would grow with the number of steps too.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 10_000


def _finder(key: str):
    """The function that tasks run; defined in here so that it travels to the Python workers by value."""

    def changes_of_key(rows: Iterable[tuple]) -> Iterator[tuple]:
        """``(key, step, start, end, step of the opening entry)`` from one key's ``(key, step, time, state)``."""
        times, entries = [], {}  # all times in order; time -> (state, step) of the entry that counts
        starts, shown = [], {}  # times that open a version, in order; start -> (end, step) as last reported
        for (key, step), added in groupby(rows, itemgetter(0, 1)):
            new = []
            for _, _, time, state in added:
                if time not in entries:
                    insort(times, time)
                entries[time] = (state, step)
                new.append(time)
            # A new entry can change whether it and the next one open a version.
            beside = {t for i in [bisect_left(times, time) for time in new] for t in times[i:i + 2]}
            gone = []
            for time in beside:
                before, i = bisect_left(times, time) - 1, bisect_left(starts, time)
                opens = before < 0 or entries[times[before]][0] != entries[time][0]
                opened = i < len(starts) and starts[i] == time
                if opens and not opened:
                    starts.insert(i, time)
                elif opened and not opens:
                    del starts[i]
                    gone.append(time)
            if step == 0:
                continue
            # The versions that hold new entries are always reported, so each touch of a key can be seen.
            touched = {starts[bisect_right(starts, time) - 1] for time in new}
            near = {starts[i - 1] for time in beside for i in (bisect_left(starts, time), bisect_right(starts, time)) if i}
            for start in near if shown else list(starts):
                i = bisect_right(starts, start)
                version = (starts[i] if i < len(starts) else None, entries[start][1])
                if start in touched or shown.get(start) != version:
                    shown[start] = version
                    yield key, step, start, *version
            for time in gone:
                if shown.pop(time, None):
                    yield key, step, time, None, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        found = (change for _, of_key in groupby(entries, itemgetter(0)) for change in changes_of_key(of_key))
        while part := list(islice(found, BATCH_ROWS)):
            columns = [pa.array(values, pa.int64()) for values in zip(*part)]
            yield pa.RecordBatch.from_arrays(columns, [key, "step", "start", "end", "opened_at"])

    return run


def step_changes(log: DataFrame, key: str, step: str, time: str, state: str) -> DataFrame:
    """Versions that begin, end or change at each step: ``key``, ``step``, ``start``, ``end`` (NULL for
    the last version) and ``opened_at``, the step of the entry that opens the version. A version that
    is no more has no ``opened_at``.

    ``log`` holds at most one entry for each key, step and ``time``, all whole numbers; of entries sharing
    a time the one of the latest step counts. An entry opens a version when its ``state`` differs from
    the previous entry's. Entries of step 0 are there from the start; the versions they make are
    reported with the first later step of their key. A task holds times and states of one key."""
    rows = log.select(F.col(key).cast("long").alias("key"), F.col(step).cast("long").alias("step"), F.col(time).alias("time"), F.col(state).alias("state"))
    ordered = rows.repartition("key").sortWithinPartitions("key", "step", "time")
    return ordered.mapInArrow(_finder(key), f"`{key}` long, step long, start long, end long, opened_at long")
