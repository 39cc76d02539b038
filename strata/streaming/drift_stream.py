"""Landing-file streams whose files may carry new or retyped columns.

The stream carries file paths only; each micro-batch reads its files natively, grouped by
footer schema, so a new column or a changed type never breaks the scan. Output is written per
micro-batch into ``batch=<id>`` folders, rewritten whole if a batch is delivered again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources import fs
from strata.sources.drift import UnknownColumnsError, footer_columns, footer_groups, schema_add_columns
from strata.streaming.sinks import run_foreach_batch
from strata.streaming.sources import path_stream, stored_schema


def _batch_paths(batch: DataFrame) -> list[str]:
    return [r["path"] for r in batch.orderBy("modificationTime", "path").select("path").collect()]


def read_output(spark: SparkSession, out: str) -> DataFrame:
    """Rows written by a drift-aware stream, columns merged across batches."""
    return spark.read.option("mergeSchema", "true").parquet(out).drop("batch")


def ingest_widening(
    spark: SparkSession,
    landing_glob: str,
    out: str,
    schema_path: str,
    checkpoint: str,
    declared: T.StructType,
    options: dict[str, str] | None = None,
) -> int:
    """Ingests landing files, widening the stored schema whenever files bring new columns.

    A micro-batch with new columns writes nothing: it stores the wider schema and stops the stream, which
    is then started again and reads the same files under that schema. So every folder is written under
    one schema (files without a column read NULL for it), and later runs start from the stored one.
    Returns how often the stream was started again.
    """
    widened: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch)
        if not paths:
            return
        schema = wider = stored_schema(spark, schema_path) or declared
        files = [spark.read.parquet(*group) for group in footer_groups(spark, paths)]
        for df in files:
            _, wider = schema_add_columns(df, wider)
        if len(wider) > len(schema):
            fs.write_text(spark, schema_path, wider.json())
            widened.append(batch_id)
            raise UnknownColumnsError([f.name for f in wider[len(schema):]])
        rows = reduce(DataFrame.unionByName, [schema_add_columns(df, schema)[0] for df in files])
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    if stored_schema(spark, schema_path) is None:
        fs.write_text(spark, schema_path, declared.json())
    while True:
        starts = len(widened)
        try:
            run_foreach_batch(path_stream(spark, landing_glob, options=options), write, checkpoint)
            return starts
        except StreamingQueryException:
            if len(widened) == starts:  # it failed for another reason
                raise


def ingest_strict(
    spark: SparkSession,
    landing_glob: str,
    out: str,
    checkpoint: str,
    declared: T.StructType,
    options: dict[str, str] | None = None,
) -> None:
    """Ingests landing files in arrival order under the declared schema and stops at the first
    file carrying an unknown column, raising ``UnknownColumnsError`` naming it. Files before it
    are written; nothing of it or of later files is."""
    names = set(declared.fieldNames())

    def merge(batch: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch)
        if not paths:
            return
        cols = footer_columns(spark, paths)
        accepted: list[str] = []
        refused: list[str] | None = None
        for p in paths:
            extra = [n for n, _ in cols[p] if n not in names]
            if extra:
                refused = extra
                break
            accepted.append(p)
        if accepted:
            rows = spark.read.schema(declared).parquet(*accepted)
            rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")
        if refused:
            raise UnknownColumnsError(refused)

    run_foreach_batch(path_stream(spark, landing_glob, options=options), merge, checkpoint)
