"""Parquet tables: appends, guarded overwrites and versioned tables.

A versioned table is a folder of complete snapshots ``<table>/run-<id>/``; Spark's committer
writes ``_SUCCESS`` after the last file, and readers take the highest id that has it. A merge
therefore never overwrites the path it reads, a crashed write is invisible, and writing an id
that is already complete is skipped, which makes replays idempotent. A retry after a crash
writes a fresh attempt folder ``run-<id>.<n>`` and leaves the crashed one as it is. This is a
single-writer naming convention, not a transaction log.
"""

from __future__ import annotations

import json
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources import fs

RUN_PREFIX = "run-"
MARKER = "_SUCCESS"


class SelfOverwriteError(RuntimeError):
    """Raised when a write would replace files that its own plan reads."""


class SchemaConflictError(TypeError):
    """Raised when appended columns clash in type with the table's columns."""


def table_scan(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Reads a Parquet table (folder or file)."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def _location(uri: str) -> tuple[str, str, str]:
    """(scheme, authority, path) of a location; ``file:/x`` and ``file:///x`` are equal."""
    u = urlparse(uri)
    return u.scheme, u.netloc, unquote(u.path).rstrip("/")


def _reads_from(df: DataFrame, path: str) -> list[str]:
    """Files of ``df``'s plan that lie under ``path``."""
    scheme, auth, root = _location(fs.qualify(df.sparkSession, path))
    out = []
    for f in df.inputFiles():
        s, a, p = _location(f)
        if s == scheme and a == auth and (p == root or p.startswith(root + "/")):
            out.append(f)
    return out


def overwrite_table(df: DataFrame, path: str) -> None:
    """Full refresh of ``path``; refuses when the plan reads files under ``path`` (Spark would
    delete them before reading them)."""
    clash = _reads_from(df, path)
    if clash:
        raise SelfOverwriteError(f"refusing to overwrite {path}: the plan reads {len(clash)} of its files")
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Appends rows; earlier files are untouched."""
    df.write.mode("append").parquet(path)


def _type_conflicts(old: T.StructType, new: T.StructType) -> list[str]:
    known = {f.name: f.dataType for f in old.fields}
    return [
        f"{f.name}: {known[f.name].simpleString()} vs {f.dataType.simpleString()}"
        for f in new.fields
        if f.name in known and known[f.name] != f.dataType
    ]


SCHEMA_FILE = "_schema.json"


def widen(old: T.StructType | None, new: T.StructType) -> T.StructType:
    """``old`` plus the columns of ``new`` it lacks, all nullable."""
    if old is None:
        return new
    known = set(old.fieldNames())
    return T.StructType(old.fields + [T.StructField(f.name, f.dataType, True) for f in new.fields if f.name not in known])


def stored_schema(spark: SparkSession, folder: str) -> T.StructType | None:
    """The schema kept in ``folder/_schema.json``."""
    text = fs.read_text(spark, f"{folder}/{SCHEMA_FILE}")
    return None if text is None else T.StructType.fromJson(json.loads(text))


def check_and_widen_schema(spark: SparkSession, folder: str, incoming: T.StructType) -> T.StructType:
    """Checks ``incoming`` against the schema stored in ``folder/_schema.json`` (raising
    ``SchemaConflictError`` on a type clash) and returns the widened schema, not yet stored."""
    stored = stored_schema(spark, folder)
    if stored is not None:
        clash = _type_conflicts(stored, incoming)
        if clash:
            raise SchemaConflictError("append refused, column types differ: " + "; ".join(clash))
    return widen(stored, incoming)


def store_schema(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    fs.write_text(spark, f"{folder}/{SCHEMA_FILE}", schema.json())


def append_merge_schema(df: DataFrame, path: str) -> None:
    """Appends rows that may bring new columns (older rows read NULL for them). A column whose
    type differs from the table's is refused before any file is written. The table's widened
    schema is kept in ``_schema.json`` beside the data, so the check reads no data files."""
    spark = df.sparkSession
    widened = check_and_widen_schema(spark, path, df.schema)
    df.write.mode("append").parquet(path)
    store_schema(spark, path, widened)


class VersionedTable:
    """A table kept as complete snapshots ``run-<id>`` under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: set[str] = set()  # folders that this object wrote, the only ones it may delete

    def _version_path(self, version: int, attempt: int = 0) -> str:
        base = f"{self.path}/{RUN_PREFIX}{version:012d}"
        return base if attempt == 0 else f"{base}.{attempt}"

    def _complete(self) -> dict[int, str]:
        """Complete snapshots: version id -> folder of the attempt that holds the marker."""
        out: dict[int, str] = {}
        for marker in fs.glob_names(self.spark, f"{self.path}/{RUN_PREFIX}*/{MARKER}"):
            folder = marker.rstrip("/").rsplit("/", 1)[0]
            name = folder.rsplit("/", 1)[-1]
            out.setdefault(int(name[len(RUN_PREFIX):].split(".")[0]), folder)
        return out

    def versions(self) -> list[int]:
        """Ids of complete snapshots, ascending."""
        return sorted(self._complete())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def is_complete(self, version: int) -> bool:
        return version in self._complete()

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest complete snapshot (or ``version``); None when the table does not exist."""
        complete = self._complete()
        if not complete:
            return None
        v = max(complete) if version is None else version
        return self.spark.read.parquet(complete[v])

    def read_all(self) -> DataFrame | None:
        """The rows of all complete snapshots together, for tables whose snapshots add to each other."""
        complete = self._complete()
        return self.spark.read.parquet(*complete.values()) if complete else None

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Writes ``df`` as snapshot ``version`` (default: next id). An id that is already
        complete is left as it is. A folder left incomplete by a crashed attempt is not touched:
        the retry writes a fresh attempt folder beside it, and readers take the attempt that
        completed."""
        if version is None:
            cur = self.current_version()
            version = 0 if cur is None else cur + 1
        if self.is_complete(version):
            return version
        attempt = 0
        while fs.exists(self.spark, self._version_path(version, attempt)):
            attempt += 1
        target = self._version_path(version, attempt)
        clash = _reads_from(df, target)
        if clash:
            raise SelfOverwriteError(f"refusing to overwrite {target}: the plan reads its files")
        df.write.mode("errorifexists").parquet(target)
        self._written.add(target.rsplit("/", 1)[1])
        return version

    def expire(self, version: int) -> list[str]:
        """Deletes the snapshots that one up to ``version`` replaced. Only folders that this object
        wrote itself are deleted; those of earlier sessions are returned, for their owner to remove."""
        complete = self._complete()
        order, others = sorted(complete), []
        for old, new in zip(order, order[1:]):
            if new <= version:
                if complete[old].rsplit("/", 1)[1] in self._written:
                    fs.delete_own(self.spark, complete[old])
                else:
                    others.append(complete[old])
        return others


def create_or_merge(table: VersionedTable, source: DataFrame, merge, version: int | None = None) -> int:
    """First run creates the table from ``source``; later runs write ``merge(current, source)``
    as the next complete snapshot."""
    current = table.read()
    result = source if current is None else merge(current, source)
    return table.write(result, version)
