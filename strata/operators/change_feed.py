"""Row-level change feed between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """``_change_type`` rows turning ``before`` into ``after`` (both unique per key): ``insert``
    (after's values), ``delete`` (before's values), and ``update_preimage`` / ``update_postimage``
    when a compared column differs NULL-safely. Equal rows produce nothing. One full outer join."""
    keys = list(keys)
    b = before.select(*keys, F.struct(*[F.col(c) for c in compared]).alias("_b"))
    a = after.select(*keys, F.struct(*[F.col(c) for c in compared]).alias("_a"))
    j = b.join(a, on=keys, how="full_outer")

    def img(side: str, kind: str) -> F.Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in compared], F.lit(kind).alias("_change_type"))

    changes = (
        F.when(F.col("_b").isNull(), F.array(img("_a", "insert")))
        .when(F.col("_a").isNull(), F.array(img("_b", "delete")))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.array(img("_b", "update_preimage"), img("_a", "update_postimage")))
        .otherwise(F.array())
    )
    return j.select(*keys, F.explode(changes).alias("_c")).select(*keys, "_c.*")
