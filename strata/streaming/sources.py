"""Stream sources: landing files, file paths and append-only tables."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import fs

#: Spark's file source skips files this much older than the newest one it has seen; landing files
#: may carry any date, so by default none is too old.
MAX_FILE_AGE = "36500d"

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Each new file under ``path`` (a folder or glob) read once, under a declared schema.

    Files are taken in modification-time order; the source's file log lives in the query's
    checkpoint, so a restarted query reads only files it has not seen.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def stored_schema(spark: SparkSession, schema_path: str) -> T.StructType | None:
    text = fs.read_text(spark, schema_path)
    return None if text is None else T.StructType.fromJson(json.loads(text))


def file_stream_inferred(
    spark: SparkSession,
    path: str,
    schema_path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """As ``file_stream``, with the schema inferred once from the files present at the first
    run and stored at ``schema_path`` (keep it beside the checkpoint); later runs reuse it, so
    columns that appear later stay out until the stored schema is widened on purpose. Text formats
    get types too, as far as ``options`` ask for them (``inferTimestamp`` for times in JSON)."""
    schema = stored_schema(spark, schema_path)
    if schema is None:
        schema = spark.read.format(fmt).options(**(options or {})).load(path).schema
        fs.write_text(spark, schema_path, schema.json())
    return file_stream(spark, path, schema, fmt, max_files_per_trigger, options)


def path_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """New file paths (and modification times) under ``path``, without reading contents.

    Used when files must be read natively per micro-batch, e.g. because their schemas drift.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path).select("path", "modificationTime")


def table_stream(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """An append-only Parquet table read as a stream. For a folder written by a streaming file
    sink only committed files (those in its ``_spark_metadata`` log) are read."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(path)


def relative_path(file_path: Column, root: str) -> Column:
    """``file_path`` (a URI) relative to the folder ``root``."""
    root_path = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    root_path = "/" + root_path.lstrip("/")
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))  # a plus in a path is no space
    return F.regexp_replace(decoded, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/").substr(len(root_path.rstrip("/")) + 2, 1 << 30)


def with_source_file(df: DataFrame, root: str, name: str = "source_file") -> DataFrame:
    """Adds the path of each row's input file relative to ``root``."""
    return df.withColumn(name, relative_path(F.col("_metadata.file_path"), root))
