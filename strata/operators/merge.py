"""Merges into a table held as a DataFrame (the result is written as a new table version).

- ``upsert_scd1``: a matched key is replaced by the source row, a new key is inserted.
- ``merge_expire_on_match``: literal micro-batch merge that expires every matched current row.
- ``merge_expire_on_change``: literal hash-guarded merge that closes changed current rows.

Keys are compared with ``=``, so a NULL key never matches and such rows are always kept or
inserted. All three expect at most one source row per key; run ``latest_per_key`` first, or
pass ``validate=True`` to check (one extra aggregation job).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.timestamps import ts_literal


class DuplicateKeyError(ValueError):
    """Raised when a merge source holds more than one row for a key."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raises ``DuplicateKeyError`` when two rows share a non-NULL key."""
    nonnull = df
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    dup = nonnull.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source holds several rows for key {dup[0].asDict()}")


def _key_set(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    out = df.select(*keys)
    for k in keys:
        out = out.where(F.col(k).isNotNull())
    return out.distinct()


def upsert_scd1(target: DataFrame, source: DataFrame, keys: Sequence[str], validate: bool = True) -> DataFrame:
    """Target rows whose key the source holds are replaced by the source row; new keys are
    inserted; other target rows stay. New source columns are admitted (NULL for old rows)."""
    keys = list(keys)
    if validate:
        assert_unique_keys(source, keys)
    kept = target.join(_key_set(source, keys), on=keys, how="left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def merge_expire_on_match(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    as_of: dt.datetime,
    batch_id: int,
    insert_columns: Sequence[str],
    surrogate: F.Column | None = None,
    validate: bool = True,
) -> DataFrame:
    """Every current target row whose key the batch holds is expired (``expiry_date = as_of``,
    ``is_current = false``, ``batch_id``), changed or not. A batch row is inserted only when its
    key had no current target row; NULL keys are always inserted."""
    keys = list(keys)
    if validate:
        assert_unique_keys(batch, keys)
    hits = _key_set(batch, keys).withColumn("_hit", F.lit(True))
    marked = target.join(hits, on=keys, how="left")
    expire = F.coalesce(F.col("is_current") & F.col("_hit"), F.lit(False))
    updated = marked.select(
        *[
            F.when(expire, ts_literal(as_of)).otherwise(F.col(c)).alias(c) if c == "expiry_date"
            else F.when(expire, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.when(expire, F.lit(batch_id).cast("long")).otherwise(F.col(c)).alias(c) if c == "batch_id"
            else F.col(c)
            for c in target.columns
        ]
    )
    current_keys = _key_set(target.where(F.col("is_current")), keys)
    inserts = batch.join(current_keys, on=keys, how="left_anti").select(
        *[F.col(c) for c in insert_columns],
        (surrogate if surrogate is not None else F.expr("uuid()")).alias("surrogate_key"),
        ts_literal(as_of).alias("effective_date"),
        F.lit(None).cast("timestamp").alias("expiry_date"),
        F.lit(True).alias("is_current"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )
    return updated.unionByName(inserts, allowMissingColumns=True)


def merge_expire_on_change(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    hash_col: str,
    as_of: dt.datetime,
    insert_columns: Sequence[str],
    start_col: str = "start_date",
    end_col: str = "end_date",
    validate: bool = True,
) -> DataFrame:
    """A current target row whose key matches and whose hash differs (both non-NULL) is closed
    (``end_col = as_of``, ``is_current = false``). A source row whose key matches no target row,
    current or not, is inserted as current from ``as_of``. No replacement is inserted for a
    closed row; that is the literal behaviour the complete type-2 merge corrects."""
    keys = list(keys)
    if validate:
        assert_unique_keys(source, keys)
    src = source.select(*keys, F.col(hash_col).alias("_src_hash"))
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    marked = target.join(src, on=keys, how="left")
    close = F.coalesce(
        F.col("is_current") & F.col("_src_hash").isNotNull() & F.col(hash_col).isNotNull()
        & (F.col(hash_col) != F.col("_src_hash")),
        F.lit(False),
    )
    updated = marked.select(
        *[
            F.when(close, ts_literal(as_of)).otherwise(F.col(c)).alias(c) if c == end_col
            else F.when(close, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.col(c)
            for c in target.columns
        ]
    )
    inserts = source.join(_key_set(target, keys), on=keys, how="left_anti").select(
        *[F.col(c) for c in insert_columns],
        ts_literal(as_of).alias(start_col),
        F.lit(None).cast("timestamp").alias(end_col),
        F.lit(True).alias("is_current"),
    )
    return updated.unionByName(inserts, allowMissingColumns=True)
