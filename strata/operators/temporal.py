"""Point-in-time joins against a type-2 dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_JOIN_BUCKET_SECONDS = 86_400

#: Facts of one key that a bucket holds on average, at most.
FACTS_PER_BUCKET = 100_000


def join_valid_version(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    ts_col: str,
    start_col: str,
    end_col: str,
    dim_columns: Sequence[tuple[str, str]],
    bucket_seconds: int = DEFAULT_JOIN_BUCKET_SECONDS,
) -> DataFrame:
    """Each fact row joined to every dimension row of equal ``key`` valid at its time
    (``start <= ts < end``, open end = forever); unmatched facts appear once with NULLs.

    An equi-join on the key alone would pair every fact of a hot key with every version of it in
    one task. Instead each fact falls in one time bucket and each version is repeated in the
    buckets its interval covers, clipped to the facts' time range (one small aggregate fetched to
    the driver). The join key is ``(key, bucket)``, so a hot key spreads over its buckets.

    Each key has buckets as wide as its versions last on average, but at least ``bucket_seconds``,
    and narrower ones if it has very many facts. So copies of versions grow no faster than the
    tables, however long versions stay valid.
    """
    bounds = facts.agg(F.unix_micros(F.min(ts_col)).alias("lo"), F.unix_micros(F.max(ts_col)).alias("hi")).first()
    fact_cols = facts.columns
    select_dim = [F.col(src).alias(dst) for src, dst in dim_columns]
    if bounds is None or bounds["lo"] is None:
        empty = dim.where(F.lit(False)).select(*select_dim)
        return facts.join(empty, how="left", on=F.lit(False)).select(*fact_cols, *[dst for _, dst in dim_columns])
    lo = F.timestamp_micros(F.lit(bounds["lo"]))
    hi = F.timestamp_micros(F.lit(bounds["hi"]))
    d = dim.where(
        F.col(key).isNotNull()
        & F.col(start_col).isNotNull()
        & (F.col(start_col) <= hi)
        & (F.col(end_col).isNull() | (F.col(end_col) > lo))
    )
    d = d.select(
        F.col(key).alias("_dk"),
        F.col(start_col).alias("_ds"),
        F.col(end_col).alias("_de"),
        F.unix_micros(F.greatest(F.col(start_col), lo)).alias("_from"),
        F.unix_micros(F.least(F.coalesce(F.col(end_col), hi), hi)).alias("_to"),
        *select_dim,
    )
    span = bounds["hi"] - bounds["lo"] + 1
    busy = facts.groupBy(F.col(key).alias("_dk")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > FACTS_PER_BUCKET)
    lasting = d.groupBy("_dk").agg(F.avg(F.greatest(F.lit(0), F.col("_to") - F.col("_from"))).alias("_mean"))
    width = F.least(F.col("_mean"), F.coalesce(F.lit(float(span * FACTS_PER_BUCKET)) / F.col("_n"), F.col("_mean")))
    widths = lasting.join(busy, "_dk", "left").select("_dk", F.greatest(width, F.lit(bucket_seconds * 1_000_000)).cast("long").alias("_w"))

    f = facts.join(widths.withColumnRenamed("_dk", "_fk"), F.col(key) == F.col("_fk"), "left")
    f = f.select(*fact_cols, F.floor(F.unix_micros(ts_col) / F.col("_w")).alias("_b"))
    first_b, last_b = (F.floor(F.col(c) / F.col("_w")) for c in ("_from", "_to"))
    # Spark knows the size before versions are repeated only, so it must not broadcast them by it.
    d = d.join(widths, "_dk").withColumn("_db", F.explode(F.sequence(first_b, F.greatest(first_b, last_b)))).hint("merge")
    at = F.col(f"f.{ts_col}")
    cond = (
        (F.col(f"f.{key}") == F.col("d._dk"))
        & (F.col("f._b") == F.col("d._db"))
        & (F.col("d._ds") <= at)
        & (F.col("d._de").isNull() | (at < F.col("d._de")))
    )
    return f.alias("f").join(d.alias("d"), on=cond, how="left").select(*[f"f.{c}" for c in fact_cols], *[f"d.{dst}" for _, dst in dim_columns])
