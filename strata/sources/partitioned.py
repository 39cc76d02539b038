"""Parquet tables in key partitions: a merge writes only the partitions that it touches.

The files lie in ``<table>/run=<id>/<partition column>=<value>/``. Each merge writes the touched
partitions, merged, to a new run folder; readers take every partition from its newest complete run.
Files once written are never changed, a crashed run stays invisible, and the cost of a merge
follows the partitions of its batch instead of the table.

A run's id also tells what the table holds: after a merge as run ``n`` it holds all up to ``n``. The
table as it was after an earlier run stays readable until ``expire`` lets its files go.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.merge import upsert_scd1
from strata.sources import fs
from strata.sources.compaction import MAX_FILE_BYTES, file_count
from strata.sources.tables import MARKER, check_and_widen_schema, store_schema, stored_schema

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition value


def _run_and_attempt(folder_name: str) -> tuple[int, int]:
    """``run=7`` is the first attempt of run 7, ``run=7.2`` its third."""
    run, _, attempt = folder_name.split("=", 1)[1].partition(".")
    return int(run), int(attempt or 0)


class PartitionedTable:
    """Rows dealt to ``partitions`` parts by the remainder of a whole-number key; rows without a
    key form one more part. The driver holds one path for each part and run, never one for each file."""

    def __init__(self, spark: SparkSession, path: str, key: str, column: str, partitions: int = 256):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.column, self.partitions = key, column, partitions
        self._written: set[str] = set()  # run folders that this object wrote, the only ones it may delete

    def _complete(self) -> list[str]:
        return [m.rsplit("/", 2)[-2] for m in fs.glob_names(self.spark, f"{self.path}/run=*/{MARKER}")]

    def newest_run(self) -> int:
        """Id of the newest complete run, -1 without one."""
        return max((_run_and_attempt(name)[0] for name in self._complete()), default=-1)

    def _copies(self) -> dict[str, list[tuple[int, int, str]]]:
        """Partition value as its folder spells it -> (run, attempt, folder) of its complete copies,
        oldest first."""
        complete, copies = set(self._complete()), {}
        for folder in fs.glob_names(self.spark, f"{self.path}/run=*/{self.column}=*"):
            _, run, part = folder.rsplit("/", 2)
            if run in complete:
                copies.setdefault(part.split("=", 1)[1], []).append((*_run_and_attempt(run), folder))
        return {value: sorted(found) for value, found in copies.items()}

    def _live(self, as_of: int | None = None) -> dict[str, str]:
        """Partition value -> folder of its newest copy, or of the newest one up to run ``as_of``."""
        kept = {v: [folder for run, _, folder in found if as_of is None or run <= as_of] for v, found in self._copies().items()}
        return {value: folders[-1] for value, folders in kept.items() if folders}

    def _load(self, folders: Sequence[str]) -> DataFrame:
        """Rows of partition folders under the table's stored schema: a column that came later reads
        NULL in older files."""
        schema = T.StructType(stored_schema(self.spark, self.path).fields + [T.StructField("run", T.StringType())])
        found = self.spark.read.option("basePath", self.path).schema(schema).parquet(*folders)
        return found.withColumns({self.column: F.col(self.column).cast("int"), "run": F.substring_index("run", ".", 1).cast("int")})

    def read(self, only: Sequence[int | None] | None = None, as_of: int | None = None) -> DataFrame | None:
        """The table with its partition column and ``run``, the run that last wrote the partition;
        ``only`` names the partitions to read, ``as_of`` a run after which to see the table. None when
        there are none."""
        live = self._live(as_of)
        wanted = live if only is None else {NULL_PARTITION if p is None else str(p) for p in only}
        folders = [folder for value, folder in live.items() if value in wanted]
        return self._load(folders) if folders else None

    def rows(self, as_of: int | None = None) -> DataFrame | None:
        """The table's own columns, without partition and run."""
        found = self.read(as_of=as_of)
        return None if found is None else found.drop(self.column, "run")

    def _write(self, df: DataFrame, run: int) -> None:
        """Writes a run folder, or a further attempt if the run has one."""
        attempt, target = 0, f"{self.path}/run={run}"
        while fs.exists(self.spark, target):
            attempt += 1
            target = f"{self.path}/run={run}.{attempt}"
        # Rebalancing gives a partition few files and still splits one that holds very many rows.
        df.hint("rebalance", F.col(self.column)).write.partitionBy(self.column).parquet(target)
        self._written.add(target.rsplit("/", 1)[1])

    def upsert(self, batch: DataFrame, run: int | None = None, merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> int | None:
        """Merges ``batch`` (one row per key; rows without a key are added) and returns the id of
        the run written; an empty batch writes nothing and returns None.

        ``merge(old, batch)`` makes the new rows of the touched partitions; by default the batch's rows
        replace those of their keys. With ``run``, a table that already holds that run stays as it is.
        New columns are admitted, a column of another type is refused before anything is written."""
        if run is not None and run <= self.newest_run():
            return run
        batch = batch.withColumn(self.column, F.pmod(self.key, F.lit(self.partitions)).cast("int"))
        touched = [r[0] for r in batch.select(self.column).distinct().collect()]
        if not touched:
            return None
        schema = check_and_widen_schema(self.spark, self.path, batch.schema)
        old = self.read(touched)
        merged = batch if old is None else (merge or self._replace)(old.drop("run"), batch)
        if run is None:
            run = max((_run_and_attempt(n)[0] for n in fs.list_names(self.spark, self.path) if n.startswith("run=")), default=-1) + 1
        store_schema(self.spark, self.path, schema)
        self._write(merged, run)
        return run

    def _replace(self, old: DataFrame, batch: DataFrame) -> DataFrame:
        return upsert_scd1(old, batch, [self.key], validate=False)

    def compact(self, max_bytes: int = MAX_FILE_BYTES) -> int:
        """Rewrites the partitions that lie in more files than their bytes need, rows unchanged, and
        returns how many there were. Readers see the old files until the new ones are complete."""
        crowded = []
        for folder in self._live().values():
            sizes = [size for name, size in fs.list_files(self.spark, folder) if name.endswith(".parquet")]
            if len(sizes) > file_count(sum(sizes), max_bytes):
                crowded.append(folder)
        if crowded:
            self._write(self._load(crowded).drop("run"), self.newest_run())
        return len(crowded)

    def expire(self, run: int) -> list[str]:
        """Deletes copies of partitions that a run up to ``run`` replaced, so the table can no longer
        be read as of earlier runs. Only folders that this object wrote itself are deleted; those of
        earlier sessions are returned, for their owner to remove."""
        others = []
        for copies in self._copies().values():
            for (_, _, folder), (replaced_by, _, _) in zip(copies, copies[1:]):
                if replaced_by > run:
                    break
                if folder.rsplit("/", 2)[-2] in self._written:
                    fs.delete_own(self.spark, folder)
                else:
                    others.append(folder)
        return others


def create_or_merge(table: PartitionedTable, batch: DataFrame, run: int, merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """The first batch creates the table, later ones merge into it, each run once."""
    table.upsert(batch, run, merge)
