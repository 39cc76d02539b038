"""An append-only Parquet table that compacts itself when small files pile up.

Each append writes a folder ``rows-<n>-<n>`` of its own. Compaction writes the rows of neighbouring
appends ``a`` to ``b`` again, in few files, as ``rows-<a>-<b>``. Spark's committer marks a folder as the
last step, and readers leave out folders whose range lies within that of another complete one. So
they see every row once before, during and after a compaction, and nothing of a crashed one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.sources import fs
from strata.sources.compaction import MAX_FILE_BYTES, file_count
from strata.sources.tables import MARKER, check_and_widen_schema, store_schema, stored_schema

SMALL_FILE_BYTES = 67_108_864  # a file under 64 MiB is small


@dataclass(frozen=True)
class Stretch:
    """The rows of appends ``first`` to ``last`` and the sizes of their files."""

    first: int
    last: int
    folder: str
    sizes: tuple[int, ...]

    def small(self, limit: int) -> int:
        return sum(size < limit for size in self.sizes)


class CompactingTable:
    """``most_small`` small files are too many: an append that leaves as many compacts them."""

    def __init__(self, spark: SparkSession, path: str, most_small: int = 50, small_bytes: int = SMALL_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES):
        self.spark, self.path = spark, path.rstrip("/")
        self.most_small, self.small_bytes, self.max_bytes = most_small, small_bytes, max_bytes
        self._sizes: dict[str, tuple[int, ...]] = {}  # complete folders never change, so each is listed once

    def _files(self, folder: str) -> tuple[int, ...]:
        if folder not in self._sizes:
            self._sizes[folder] = tuple(size for name, size in fs.list_files(self.spark, folder) if name.endswith(".parquet"))
        return self._sizes[folder]

    def stretches(self) -> list[Stretch]:
        """What readers read, in the order of the appends."""
        found = []
        for marker in fs.glob_names(self.spark, f"{self.path}/rows-*/{MARKER}"):
            folder = marker.rsplit("/", 1)[0]
            first, last = map(int, folder.rsplit("/", 1)[1].split(".")[0].split("-")[1:])
            found.append((first, -last, folder))
        out: list[Stretch] = []
        for first, last, folder in sorted(found):  # a wider range comes before those within it
            if not out or -last > out[-1].last:
                out.append(Stretch(first, -last, folder, self._files(folder)))
        return out

    def small_files(self) -> int:
        return sum(s.small(self.small_bytes) for s in self.stretches())

    def read(self) -> DataFrame | None:
        """All rows, each once; None before the first append."""
        folders = [s.folder for s in self.stretches()]
        return self.spark.read.schema(stored_schema(self.spark, self.path)).parquet(*folders) if folders else None

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        attempt, target = 0, f"{self.path}/rows-{first:09d}-{last:09d}"
        while fs.exists(self.spark, target):  # left incomplete by a crash
            attempt += 1
            target = f"{self.path}/rows-{first:09d}-{last:09d}.{attempt}"
        df.write.parquet(target)

    def append(self, df: DataFrame) -> None:
        """Appends rows, which may bring new columns, and compacts the table if it is time to."""
        schema = check_and_widen_schema(self.spark, self.path, df.schema)
        store_schema(self.spark, self.path, schema)
        before = self.stretches()
        number = before[-1].last + 1 if before else 0
        self._write(df.hint("rebalance"), number, number)
        if self.small_files() >= self.most_small:
            self.compact()

    def compact(self) -> int:
        """Rewrites each row of neighbouring stretches that hold small files; returns how many
        stretches were written. Large files between them stay as they are."""
        groups: list[list[Stretch]] = [[]]
        for s in self.stretches():
            if s.small(self.small_bytes) or not s.sizes:
                groups[-1].append(s)
            elif groups[-1]:
                groups.append([])
        schema, written = stored_schema(self.spark, self.path), 0
        for group in groups:
            sizes = [size for s in group for size in s.sizes]
            files = file_count(sum(sizes), self.max_bytes)
            if len(sizes) > files:
                rows = self.spark.read.schema(schema).parquet(*(s.folder for s in group))
                self._write(rows.repartition(files), group[0].first, group[-1].last)
                written += 1
        return written
