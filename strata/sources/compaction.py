"""File sizing: write tables in files near a target size, and compact small files.

The file count is derived from the input's bytes on storage, so each output file holds about
``target_bytes`` of the same encoding. Compaction merges read partitions without a shuffle when
there are enough of them, and always writes to a new location.
"""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame

from strata.sources import fs
from strata.sources.tables import SelfOverwriteError, _location, _reads_from
from strata.sources.workspace import new_workspace

MAX_FILE_BYTES = 134_217_728  # target size of a written file (128 MiB)


def input_bytes(df: DataFrame) -> int:
    """Bytes on storage of the files ``df`` reads (one listing per input folder)."""
    spark = df.sparkSession
    files = df.inputFiles()
    wanted = {_location(f) for f in files}  # file:/x and file:///x are one place
    folders = {posixpath.dirname(f) for f in files}
    return sum(size for folder in folders for path, size in fs.list_files(spark, folder) if _location(path) in wanted)


def file_count(nbytes: int, target_bytes: int) -> int:
    return max(1, math.ceil(nbytes / target_bytes))


def sized_write(df: DataFrame, path: str, target_bytes: int = MAX_FILE_BYTES, nbytes: int | None = None) -> int:
    """Writes ``df`` to ``path`` in ``max(1, ceil(bytes / target_bytes))`` files of about equal
    size, whatever the number of tasks upstream. Returns the file count planned. Rows that come
    from no file, such as those of a database, are first written to the shared folder, which
    tells their size and reads them only once. Refuses to replace files that ``df`` reads."""
    if _reads_from(df, path):
        raise SelfOverwriteError(f"refusing to overwrite {path}: the plan reads its files")
    if nbytes is None and not df.inputFiles():
        staged = new_workspace(df.sparkSession, "sized-write")
        df.write.parquet(staged)
        df = df.sparkSession.read.schema(df.schema).parquet(staged)
    n = file_count(input_bytes(df) if nbytes is None else nbytes, target_bytes)
    df.repartition(n).write.mode("overwrite").parquet(path)
    return n


def compact_table(df: DataFrame, dst: str, max_bytes: int = MAX_FILE_BYTES) -> int:
    """Rewrites the table ``df`` reads into ``dst`` with ``max(1, ceil(bytes / max_bytes))``
    files, rows unchanged. Neighbouring read partitions are merged without a shuffle when
    there are at least that many; the source is never written."""
    if _reads_from(df, dst):
        raise SelfOverwriteError(f"compaction must write a new location, not {dst}")
    n = file_count(input_bytes(df), max_bytes)
    merged = df.coalesce(n) if df.rdd.getNumPartitions() >= n else df.repartition(n)
    merged.write.mode("errorifexists").parquet(dst)
    return n
