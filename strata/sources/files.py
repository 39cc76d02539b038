"""Batch reads of landing files: merged Parquet schemas, typed CSV, file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_merge_schema(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files with differing columns read as one table (union of columns; NULL where a
    file lacks one). A column whose type differs between files fails the read rather than
    losing values; use ``strata.sources.drift.read_drifted`` to rescue such files instead."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_csv_typed(spark: SparkSession, path: str, prefer_long: bool = True) -> DataFrame:
    """CSV with a header read with inferred column types. Quoted fields may span lines; an
    unquoted empty field is NULL and a quoted empty string stays an empty string. Inferred
    32-bit integer columns are widened to 64 bits, since keys are 64-bit."""
    df = (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", "\u0001")  # never in a file: an unquoted empty field is NULL, a quoted one is not
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    if not prefer_long:
        return df
    return df.select(
        *[
            F.col(f.name).cast("long").alias(f.name) if isinstance(f.dataType, (T.IntegerType, T.ShortType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def list_paths(spark: SparkSession, path: str) -> list[str]:
    """Paths of the files under ``path`` (a folder or glob), listed by Spark without reading
    their contents."""
    rows = spark.read.format("binaryFile").load(path).select("path").collect()
    return sorted(r["path"] for r in rows)
