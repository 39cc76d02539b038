"""Small file-system operations through Spark's Hadoop configuration (any supported store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(full path, size) of the files directly under ``path``."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().toString(), int(s.getLen())) for s in fs.listStatus(p) if s.isFile()]


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included), for comparing locations."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def delete_own(spark: SparkSession, path: str) -> None:
    """Removes a folder this process created in the same run (an abandoned attempt)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a glob pattern, in one listing call."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [st.getPath().toString() for st in found]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file (replacing it)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
