"""Jobs over the customer change feed and the customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import hashing
from strata.functions.timestamps import UTC, from_micros, ts_literal
from strata.jobs.common import CUT, read_table
from strata.operators import change_feed as cf
from strata.operators.filters import label_rejects, null_key_rules, valid_at
from strata.operators.merge import upsert_scd1 as upsert
from strata.operators.quality import arrival_lag, integrity_faults, status_transitions
from strata.operators.scd2 import repair_versions
from strata.operators.sequence import number_in_time_order
from strata.operators.snapshots import daily_counts
from strata.operators.standardize import ONE_AT_SIGN, empty_unusable, standard_text
from strata.plans import customer_dimension as cd
from strata.sources.tables import VersionedTable, overwrite_table, table_scan
from strata.sources.workspace import new_workspace


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_feed")


def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_dim")


def row_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change fingerprint of each feed row's tracked attributes."""
    return _feed(spark, tables_dir).select("customer_id", "source_file", hashing.row_hash(*cd.TRACKED).alias("row_hash"))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry-stable surrogate key of each dimension row version."""
    return _dim(spark, tables_dir).select(
        "customer_id", "effective_date", hashing.surrogate_key("customer_id", "effective_date").alias("surrogate_key")
    )


def customer_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes by from- and to-status over each customer's feed history."""
    return status_transitions(_feed(spark, tables_dir))


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrival lag of customer changes."""
    return arrival_lag(_feed(spark, tables_dir))


def scd2_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 integrity faults per customer of the customer dimension."""
    return integrity_faults(_dim(spark, tables_dir), "customer_id", "effective_date", "expiry_date")


def dimension_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer versions valid at 2023-11-15 00:00:00."""
    t = dt.datetime(2023, 11, 15, tzinfo=UTC)
    return valid_at(_dim(spark, tables_dir), t).select(*cd.FEED_COLUMNS, "effective_date", "expiry_date")


def upsert_scd1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest feed row per customer replaces that customer's current dimension row."""
    target = _dim(spark, tables_dir).where(F.col("is_current")).select(*cd.FEED_COLUMNS)
    source = cd.latest_feed_rows(_feed(spark, tables_dir)).select(*cd.FEED_COLUMNS)
    return upsert(target, source, [cd.KEY], validate=False)


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, deletes and update images between the current dimension and the latest feed."""
    before = cd.current_snapshot(_dim(spark, tables_dir))
    after = cd.latest_feed_rows(_feed(spark, tables_dir)).where(F.col(cd.KEY).isNotNull())
    return cf.change_feed(before, after, [cd.KEY], cd.TRACKED)


def customer_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per customer from the versions built from the feed."""
    versions = cd.feed_versions(_feed(spark, tables_dir))
    return versions.where(F.col("is_current")).select(*cd.FEED_COLUMNS, "effective_date")


# Reference SQL (DuckDB, input tables as views) of the deterministic columns of
# customer_scd2_apply: every column except the surrogate keys of new versions and batch ids.
CUSTOMER_HISTORY_SQL = """
WITH f AS (SELECT * FROM customer_feed WHERE customer_id IS NOT NULL AND load_date IS NOT NULL),
touched AS (SELECT DISTINCT customer_id FROM f),
log AS (
    SELECT d.customer_id, d.name, d.email, d.address, d.status, d.load_date, d.effective_date AS t, 0 AS src,
           CAST(NULL AS TIMESTAMPTZ) AS fa, CAST(NULL AS VARCHAR) AS sf
    FROM customer_dim d JOIN touched USING (customer_id)
    UNION ALL
    SELECT customer_id, name, email, address, status, load_date, load_date, 1, file_arrival, source_file FROM f
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, t
                                     ORDER BY src DESC, fa DESC NULLS LAST, sf DESC NULLS LAST, name DESC NULLS LAST,
                                              email DESC NULLS LAST, address DESC NULLS LAST, status DESC NULLS LAST,
                                              load_date DESC NULLS LAST) AS rn
        FROM log) WHERE rn = 1
), ch AS (
    SELECT *, row_number() OVER w AS k,
           (name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
            OR address IS DISTINCT FROM lag(address) OVER w OR status IS DISTINCT FROM lag(status) OVER w) AS chg
    FROM last WINDOW w AS (PARTITION BY customer_id ORDER BY t)
), v AS (SELECT * FROM ch WHERE k = 1 OR chg)
SELECT customer_id, name, email, address, status, load_date, t AS effective_date,
       lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS expiry_date,
       lead(t) OVER (PARTITION BY customer_id ORDER BY t) IS NULL AS is_current
FROM v
UNION ALL
SELECT customer_id, name, email, address, status, load_date, effective_date, expiry_date, is_current
FROM customer_dim WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM touched)
"""


def customer_scd2_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed applied to the dimension as complete type-2 history."""
    return cd.apply_feed(_dim(spark, tables_dir), _feed(spark, tables_dir), batch_id=1)


def merge_expire_on_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One literal micro-batch merge: the first file arrival on or after the cut."""
    feed = _feed(spark, tables_dir)
    first = feed.where(F.col("file_arrival") >= ts_literal(CUT)).agg(F.unix_micros(F.min("file_arrival")).alias("t")).first()
    as_of = from_micros(first["t"])
    batch = feed.where(F.col("file_arrival") == ts_literal(as_of))
    return cd.literal_batch_merge(_dim(spark, tables_dir), batch, as_of, batch_id=1000)


def scd2_late_arrival_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed applied arrival by arrival (late rows included); returns the last step's
    dimension.

    Step k (the k-th distinct file arrival) gives every customer it touches the history of the
    original dimension rows plus all feed rows of steps up to k, so a late row lands where its
    time puts it. All steps are computed in one pass, and what each changes is written as one folder
    (``step=k``) in a single job; rewriting a step writes the same rows, and the dimension after
    any step is readable with ``dimension_at_step``.
    """
    feed = _feed(spark, tables_dir)
    path = f"{new_workspace(spark, 'scd2_steps')}/customer_dim_steps"
    base = _dim(spark, tables_dir).select(*cd.DIM_COLUMNS)
    steps = arrival_steps(feed)
    # Rebalancing gives a step few files and still splits one that holds very many rows.
    cd.step_deltas(base, feed, steps).hint("rebalance", F.col("step")).write.partitionBy("step").mode("overwrite").parquet(path)
    return cd.dimension_at_step(base, spark.read.parquet(path))


def arrival_steps(feed: DataFrame) -> DataFrame:
    """Step number (from 1) of each distinct file arrival, in arrival order.

    One row per distinct arrival time, numbered day by day so no single task sees them all.
    """
    return number_in_time_order(feed, "file_arrival", "step")


def customer_dim_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension with consistent history: per customer, versions in effective-date
    order (then batch id, then surrogate key), each expiring where the next starts, only the
    last current. Attributes, keys and batch ids are kept; exact repeats count once."""
    return repair_versions(
        _dim(spark, tables_dir), "customer_id", "effective_date", "expiry_date", tie_cols=["batch_id", "surrogate_key"]
    )


def customer_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row labelled accepted (NULL reason) or quarantined; both sets written to their
    own tables and read back together."""
    root = new_workspace(spark, "quarantine")
    labelled = label_rejects(_feed(spark, tables_dir), null_key_rules("customer_id", "load_date"))
    labelled.where(F.col("reject_reason").isNull()).write.parquet(f"{root}/accepted")
    labelled.where(F.col("reject_reason").isNotNull()).write.parquet(f"{root}/quarantine")
    accepted = spark.read.parquet(f"{root}/accepted")
    return accepted.unionByName(spark.read.parquet(f"{root}/quarantine"))


def daily_customers_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of how many customers held each status at the end of each day of the quarter."""
    columns = ["name", "email", "address", "status", "load_date"]
    nothing = {"file_arrival": F.lit(None).cast("timestamp"), "source_file": F.lit(None).cast("string")}
    old = _dim(spark, tables_dir).withColumns(nothing).withColumns({"at": F.col("effective_date"), "origin": F.lit(0)})
    new = _feed(spark, tables_dir).withColumns({"at": F.col("load_date"), "origin": F.lit(1)})
    wanted = ["customer_id", "at", "origin", "file_arrival", "source_file", *columns]
    log = old.select(*wanted).unionAll(new.select(*wanted)).where("customer_id IS NOT NULL")
    status = F.lower(F.trim("status"))
    counts = daily_counts(log, "customer_id", "at", wanted[2:], status, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    path = f"{new_workspace(spark, 'customers_by_status')}/gold"
    overwrite_table(counts.select("snapshot_date", F.col("state").alias("status"), F.col("members").alias("customers")), path)
    return table_scan(spark, path)


STATUSES = ["active", "inactive", "suspended", "closed"]


def standardized_customer_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean silver table of the newest row of each customer. Unusable e-mail addresses and statuses are
    emptied; as they came, they are kept with their customer in the table ``rejected`` beside it."""
    root = new_workspace(spark, "standardized_customers")
    newest = cd.latest_feed_rows(_feed(spark, tables_dir)).where(F.col(cd.KEY).isNotNull()).select(*cd.FEED_COLUMNS)
    newest = newest.withColumns({"_email": F.col("email"), "_status": F.col("status")})
    clean = newest.withColumns({c: standard_text(F.col(c), lower=c in ("email", "status")) for c in cd.TRACKED})
    rules = [("email", F.col("email").rlike(ONE_AT_SIGN)), ("status", F.col("status").isin(STATUSES))]
    empty_unusable(clean, rules).write.parquet(f"{root}/checked")
    checked = table_scan(spark, f"{root}/checked")
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}").alias("value")) for c, _ in rules))).alias("v")
    rejected = checked.where("rejected IS NOT NULL").select(cd.KEY, "rejected", values)
    rejected.where("array_contains(split(rejected, ','), v.column_name)").select(cd.KEY, "v.*").write.parquet(f"{root}/rejected")
    checked.drop("_email", "_status").write.parquet(f"{root}/silver")
    return table_scan(spark, f"{root}/silver")
