"""Jobs over the lake's file listing and commit table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import AS_OF, read_table
from strata.operators import maintenance as mt
from strata.operators.profile import profile_tables
from strata.operators.quality import hot_keys
from strata.sources.appended import CompactingTable
from strata.sources.workspace import new_workspace

#: Columns that loads merge or deduplicate on.
MERGE_KEYS = [
    ("source_records", "id"),
    ("customer_feed", "customer_id"),
    ("customer_dim", "customer_id"),
    ("event_log", "primary_key"),
    ("event_log", "id"),
    ("entity_dim", "id"),
]


def current_table_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files of each table's newest complete run."""
    return mt.current_files(read_table(spark, tables_dir, "file_listing"))


def expired_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files superseded more than 168 hours before the run time; live files never appear."""
    return mt.expired_files(read_table(spark, tables_dir, "file_listing"), AS_OF)


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of runs that never committed or that the commit table does not know."""
    return mt.orphan_files(read_table(spark, tables_dir, "file_listing"), read_table(spark, tables_dir, "table_commits"))


def table_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: live size, small files, compacted file count and what retention removes."""
    return mt.maintenance_plan(read_table(spark, tables_dir, "file_listing"), AS_OF)


def commit_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily write activity per lake layer."""
    return mt.commit_activity(read_table(spark, tables_dir, "table_commits"))


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile file size per table."""
    return mt.file_size_quantiles(read_table(spark, tables_dir, "file_listing"))


def hot_key_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the most rows of every merge key column, to choose where a join or merge
    needs salting."""
    parts = []
    for table, key in MERGE_KEYS:
        found = hot_keys(read_table(spark, tables_dir, table).select(F.col(key).cast("bigint").alias(key)), key)
        parts.append(found.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*"))
    return reduce(DataFrame.unionByName, parts)


def auto_compacted_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the event log day by day to a table that compacts itself, and returns what each append
    left behind. The log is dealt to days first, so no append scans more than its own day."""
    root = new_workspace(spark, "compacted_appends")
    day = F.try_to_date(F.regexp_extract("source_file", r"^raw/events/(\d{4}-\d{2}-\d{2})/", 1))
    events = read_table(spark, tables_dir, "event_log").withColumn("arrival_date", day)
    events.hint("rebalance", F.col("arrival_date")).write.partitionBy("arrival_date").parquet(f"{root}/days")
    staged = spark.read.schema(events.schema).parquet(f"{root}/days")
    days = dict(map(tuple, staged.groupBy("arrival_date").count().collect()))  # bounded by the calendar
    table, out = CompactingTable(spark, f"{root}/bronze"), []
    for d in sorted(days, key=lambda d: (d is None, d)):
        folder = f"{root}/days/arrival_date={'__HIVE_DEFAULT_PARTITION__' if d is None else d}"
        table.append(spark.read.schema(events.drop("arrival_date").schema).parquet(folder))
        out.append((d, days[d], table.read().count(), table.small_files()))
    return spark.createDataFrame(out, "arrival_date date, rows_appended long, table_rows long, small_files long")


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and distinct values of every column of the raw sources, and how many of the distinct
    ones differ only in spelling: the quality check before bronze."""
    names = ["source_records", "customer_feed", "event_log"]
    return profile_tables({name: read_table(spark, tables_dir, name) for name in names})
