"""Shared helpers and run parameters of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.functions.timestamps import UTC

AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)  # end of the loaded span: the run time of the jobs
CUT = dt.datetime(2024, 2, 15, tzinfo=UTC)  # the instant that splits history into two loads


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
