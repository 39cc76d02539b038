"""Customer dimension (type 2) maintained from the customer change feed.

The complete merge rebuilds every touched customer from a change log made of its existing
dimension rows and its feed rows, so late rows, replays and re-batching cannot change the
answer. The literal merges reproduce the original micro-batch behaviour for comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.hashing import row_hash, surrogate_key
from strata.operators.filters import current_rows
from strata.operators.merge import merge_expire_on_match
from strata.operators.reduce import latest_per_key, sort_columns
from strata.operators.scd2 import scd2_versions, touched_keys, untouched_rows
from strata.operators.sequence import number_in_time_order
from strata.operators.step_changes import step_changes

KEY = "customer_id"
TRACKED = ["name", "email", "address", "status"]
FEED_COLUMNS = [KEY, *TRACKED, "load_date"]
DIM_COLUMNS = [*FEED_COLUMNS, "surrogate_key", "effective_date", "expiry_date", "is_current", "batch_id"]
# Order of feed rows that share a load_date, earliest first; of such rows the last one counts.
ARRIVAL_ORDER = ["file_arrival", "source_file", *TRACKED]


def latest_feed_rows(feed: DataFrame, with_arrival: bool = True) -> DataFrame:
    """One feed row per non-NULL customer: greatest load_date (NULL lowest), ties broken by the
    later arrival, then the greater attributes; NULL-id rows all pass through."""
    ties = ARRIVAL_ORDER if with_arrival else ["source_file", *TRACKED]
    order = [("load_date", "desc", "last"), *[(c, "desc", "last") for c in ties]]
    return latest_per_key(feed, [KEY], order)


def usable_feed(feed: DataFrame) -> DataFrame:
    """Feed rows that can enter history: a customer id and a change time."""
    return feed.where(F.col(KEY).isNotNull() & F.col("load_date").isNotNull())


def feed_versions(feed: DataFrame, batch_id: int = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type-2 versions built from feed rows alone (rows without key or time are left out).

    Columns: the feed's six, ``carry`` columns of the opening row, ``surrogate_key`` (stable,
    from customer and effective date), validity interval, ``is_current`` and ``batch_id``.
    """
    rows = usable_feed(feed).select(*FEED_COLUMNS, "file_arrival", "source_file", *carry)
    versions = scd2_versions(
        rows,
        [KEY],
        "load_date",
        ARRIVAL_ORDER,
        TRACKED,
        start_col="effective_date",
        end_col="expiry_date",
    )
    return versions.select(
        *FEED_COLUMNS,
        *carry,
        surrogate_key(KEY, "effective_date").alias("surrogate_key"),
        "effective_date",
        "expiry_date",
        "is_current",
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def apply_feed(dim: DataFrame, feed: DataFrame, batch_id: int) -> DataFrame:
    """Complete type-2 merge of ``feed`` into ``dim``; only touched customers are rebuilt.

    Each touched customer's change log holds its dimension rows (time ``effective_date``) and
    its feed rows (time ``load_date``); dimension rows sort first at equal times. Versions opened
    by a dimension row keep its surrogate key and batch id; new versions get a key derived from
    customer and effective date and ``batch_id``.
    """
    changes = usable_feed(feed)
    keep = untouched_rows(dim, changes, [KEY]).select(*DIM_COLUMNS)
    touched = dim.join(touched_keys(changes, [KEY]), on=KEY, how="left_semi")
    dim_log = touched.select(
        *FEED_COLUMNS,
        F.col("effective_date").alias("_time"),
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("file_arrival"),
        F.lit(None).cast("string").alias("source_file"),
        F.col("surrogate_key").alias("_sk"),
        F.col("batch_id").alias("_batch"),
    )
    feed_log = changes.select(
        *FEED_COLUMNS,
        F.col("load_date").alias("_time"),
        F.lit(1).alias("_src"),
        "file_arrival",
        "source_file",
        F.lit(None).cast("string").alias("_sk"),
        F.lit(None).cast("long").alias("_batch"),
    )
    versions = scd2_versions(
        dim_log.unionByName(feed_log),
        [KEY],
        "_time",
        ["_src", *ARRIVAL_ORDER],
        TRACKED,
        start_col="effective_date",
        end_col="expiry_date",
    )
    rebuilt = versions.select(
        *FEED_COLUMNS,
        F.coalesce(F.col("_sk"), surrogate_key(KEY, "effective_date")).alias("surrogate_key"),
        "effective_date",
        "expiry_date",
        "is_current",
        F.coalesce(F.col("_batch"), F.lit(batch_id).cast("long")).alias("batch_id"),
    )
    return keep.unionByName(rebuilt)


def apply_from_log(
    current: DataFrame, base: DataFrame, log: DataFrame, changes: DataFrame, batch_id: int
) -> DataFrame:
    """Merges one batch of ``changes`` into ``current`` by rebuilding each touched customer from
    its full retained history: its ``base`` dimension rows plus every ``log`` row (the log must
    already hold ``changes``). Versions alone are not enough, because a state that equalled its
    predecessor was absorbed and must reappear when a late row lands between them."""
    touched = touched_keys(usable_feed(changes), [KEY])
    keep = current.join(touched, on=KEY, how="left_anti").select(*DIM_COLUMNS)
    base_t = base.join(touched, on=KEY, how="left_semi")
    log_t = log.join(touched, on=KEY, how="left_semi")
    return keep.unionByName(apply_feed(base_t, log_t, batch_id))


def step_deltas(base: DataFrame, feed: DataFrame, steps: DataFrame) -> DataFrame:
    """The dimension after every arrival step, as per-step deltas, computed in one pass.

    ``steps`` maps each ``file_arrival`` to its step number (from 1). At step k a touched customer has the
    history of its ``base`` rows plus its feed rows of steps up to k, exactly as a merge run at that step
    would give it; the delta of step k holds the versions that this begins, ends or changes, and with
    ``removed`` those that are no more. A customer's first delta holds all its versions. ``batch_id``
    is NULL for versions opened by the feed: they count to the last step that touched the customer.
    """
    usable = usable_feed(feed).join(steps, on="file_arrival", how="inner")
    feed_log = usable.select(
        *FEED_COLUMNS,
        "step",
        F.col("load_date").alias("_time"),
        "file_arrival",
        "source_file",
        F.lit(None).cast("string").alias("_sk"),
        F.lit(None).cast("long").alias("_batch"),
    )
    base_log = base.join(touched_keys(usable, [KEY]), on=KEY, how="left_semi").select(
        *FEED_COLUMNS,
        F.lit(0).cast("long").alias("step"),
        F.col("effective_date").alias("_time"),
        F.lit(None).cast("timestamp").alias("file_arrival"),
        F.lit(None).cast("string").alias("source_file"),
        F.col("surrogate_key").alias("_sk"),
        F.col("batch_id").alias("_batch"),
    )
    log = base_log.unionByName(feed_log)
    # Of a customer's entries of one step that share a time only the last counts.
    same = Window.partitionBy(KEY, "_time", "step").orderBy(*sort_columns(log, [(c, "desc", "last") for c in ARRIVAL_ORDER]))
    entries = log.withColumn("_n", F.row_number().over(same)).where("_n = 1")
    entries = entries.withColumns({"_start": F.unix_micros("_time"), "_state": F.unhex(row_hash(*TRACKED))})
    changes = step_changes(entries, KEY, "step", "_start", "_state")
    opening = entries.drop("_n", "_state").withColumnRenamed("step", "opened_at").withColumnRenamed("_start", "start")
    found = changes.join(opening, on=[KEY, "start", "opened_at"], how="left").withColumn("effective_date", F.timestamp_micros("start"))
    return found.select(
        *FEED_COLUMNS,
        F.coalesce(F.col("_sk"), surrogate_key(KEY, "effective_date")).alias("surrogate_key"),
        "effective_date",
        F.timestamp_micros("end").alias("expiry_date"),
        (F.col("end").isNull() & F.col("opened_at").isNotNull()).alias("is_current"),
        F.col("_batch").alias("batch_id"),
        F.col("opened_at").isNull().alias("removed"),
        F.col("step").cast("int").alias("step"),
    )


def dimension_at_step(base: DataFrame, deltas: DataFrame, step: int | None = None) -> DataFrame:
    """The dimension after ``step`` (default: the last): the newest state of each version of the
    customers touched so far, and the base rows of the others."""
    d = deltas if step is None else deltas.where(F.col("step") <= step)
    touched = d.groupBy(KEY).agg(F.max("step").cast("long").alias("_touched"))
    newest = d.groupBy(KEY, "effective_date").agg(F.max_by(F.struct(*d.columns), "step").alias("_row")).select("_row.*")
    rebuilt = newest.where(~F.col("removed")).join(touched, on=KEY).withColumn("batch_id", F.coalesce("batch_id", "_touched"))
    kept = base.join(touched, on=KEY, how="left_anti").select(*DIM_COLUMNS)
    return kept.unionByName(rebuilt.select(*DIM_COLUMNS))


def literal_batch_merge(dim: DataFrame, batch: DataFrame, as_of: dt.datetime, batch_id: int) -> DataFrame:
    """The original per-micro-batch merge: reduce the batch to one row per customer, expire
    every matched current row, insert only customers without a current row."""
    reduced = latest_feed_rows(batch, with_arrival=False)
    return merge_expire_on_match(
        dim.select(*DIM_COLUMNS),
        reduced,
        [KEY],
        as_of,
        batch_id,
        FEED_COLUMNS,
        validate=False,
    ).select(*DIM_COLUMNS)


def literal_merge_arrivals(current: DataFrame | None, rows: DataFrame, first_batch: int) -> DataFrame:
    """Applies the literal merge once per file arrival in ``rows`` (in arrival order, batch ids
    ``first_batch``, ``first_batch + 1``, ...) and returns the final table, in one pass.

    Under that merge every arrival of a customer flips whether it has a current row: a current
    row is expired (``expiry_date`` = the arrival, ``batch_id`` = its batch), otherwise the
    arrival's row is inserted as current. So the n-th arrival of a customer inserts when
    ``n`` is odd and the customer started without a current row, or ``n`` is even and it started
    with one; an inserted row is expired by the customer's next arrival, if any. NULL ids are
    always inserted. Windows run per customer over one row per arrival.
    """
    numbered = number_in_time_order(rows, "file_arrival", "_k", start=first_batch)
    per_arrival = latest_per_key(
        rows.select(*FEED_COLUMNS, "file_arrival", "source_file"),
        ["file_arrival", KEY],
        [("load_date", "desc", "last"), ("source_file", "desc", "last"), *[(c, "desc", "last") for c in TRACKED]],
    ).join(numbered, on="file_arrival")
    keyed = per_arrival.where(F.col(KEY).isNotNull())
    if current is None:
        had = keyed.select(KEY).distinct().withColumn("_h0", F.lit(False))
    else:
        cur_keys = current.where(F.col("is_current") & F.col(KEY).isNotNull()).select(KEY).distinct()
        had = keyed.select(KEY).distinct().join(cur_keys.withColumn("_h0", F.lit(True)), on=KEY, how="left")
    w = Window.partitionBy(KEY).orderBy("_k")
    seq = keyed.join(had, on=KEY).select(
        "*",
        F.row_number().over(w).alias("_n"),
        F.lead("file_arrival").over(w).alias("_next_at"),
        F.lead("_k").over(w).alias("_next_k"),
    )
    started_with = F.coalesce(F.col("_h0"), F.lit(False))
    inserts_keyed = seq.where((F.col("_n") % 2 == 1) != started_with)
    inserted = inserts_keyed.select(
        *FEED_COLUMNS,
        F.expr("uuid()").alias("surrogate_key"),
        F.col("file_arrival").alias("effective_date"),
        F.col("_next_at").alias("expiry_date"),
        F.col("_next_at").isNull().alias("is_current"),
        F.coalesce(F.col("_next_k"), F.col("_k")).cast("long").alias("batch_id"),
    )
    null_ids = per_arrival.where(F.col(KEY).isNull()).select(
        *FEED_COLUMNS,
        F.expr("uuid()").alias("surrogate_key"),
        F.col("file_arrival").alias("effective_date"),
        F.lit(None).cast("timestamp").alias("expiry_date"),
        F.lit(True).alias("is_current"),
        F.col("_k").cast("long").alias("batch_id"),
    )
    out = inserted.unionByName(null_ids)
    if current is None:
        return out
    first_hit = seq.where(F.col("_n") == 1).select(KEY, F.col("file_arrival").alias("_at"), F.col("_k").alias("_hit_k"))
    marked = current.select(*DIM_COLUMNS).join(first_hit, on=KEY, how="left")
    expire = F.coalesce(F.col("is_current") & F.col("_at").isNotNull(), F.lit(False))
    updated = marked.select(
        *[
            F.when(expire, F.col("_at")).otherwise(F.col(c)).alias(c) if c == "expiry_date"
            else F.when(expire, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.when(expire, F.col("_hit_k").cast("long")).otherwise(F.col(c)).alias(c) if c == "batch_id"
            else F.col(c)
            for c in DIM_COLUMNS
        ]
    )
    return updated.unionByName(out)


def current_snapshot(dim: DataFrame) -> DataFrame:
    """One current row per non-NULL customer; of two current rows the later effective one."""
    cur = current_rows(dim).where(F.col(KEY).isNotNull())
    return latest_per_key(cur, [KEY], [("effective_date", "desc", "last")], pass_null_keys=False)
