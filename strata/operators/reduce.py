"""Per-key reductions that stay balanced when one key holds a large share of the rows.

Picking "the latest row per key" with ``row_number()`` over a window sends every row of a key to
one task, which fails when a single key holds a third of the data. Here the choice is made by
``min_by`` / ``max_by`` over an order-key struct: Spark computes the pick partially inside every
map task, so only one row per key and map task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.ordering import OrderSpec, _normalise, order_key, orderable_columns

_FLIPPABLE = (
    T.TimestampType, T.TimestampNTZType, T.DateType, T.ByteType, T.ShortType, T.IntegerType,
    T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType,
)


def _reverse(spec: tuple[str, str, str]) -> tuple[str, str, str]:
    name, direction, nulls = spec
    return name, "desc" if direction == "asc" else "asc", "last" if nulls == "first" else "first"


def _with_tie_breaks(df: DataFrame, specs: Sequence[OrderSpec]) -> tuple[list, list, bool]:
    """``specs`` in full, the tie-breaks after them, and whether the whole ordering is served reversed."""
    norm = [_normalise(s) for s in specs]
    named = {n for n, _, _ in norm}
    tail = [(c, "asc", "first") for c in orderable_columns(df, exclude=named)]
    reverse = any(d == "desc" and not isinstance(df.schema[n].dataType, _FLIPPABLE) for n, d, _ in norm)
    return norm, tail, reverse


def sort_columns(df: DataFrame, specs: Sequence[OrderSpec]) -> list[Column]:
    """Sort columns that put the row which ``first_in_order`` picks first."""
    norm, tail, reverse = _with_tie_breaks(df, specs)
    full = norm + ([_reverse(s) for s in tail] if reverse else tail)
    return [getattr(F.col(name), f"{direction}_nulls_{nulls}")() for name, direction, nulls in full]


def first_in_order(df: DataFrame, value: Column, specs: Sequence[OrderSpec]) -> Column:
    """Aggregate expression: ``value`` of the first row in the order ``specs``.

    Every other orderable column is appended as a final tie-break, so the pick is deterministic
    whatever the partitioning. Descending order on a string is served by reversing the whole
    ordering and taking the maximum.
    """
    norm, tail, needs_reverse = _with_tie_breaks(df, specs)
    if needs_reverse:
        bad = [n for n, d, _ in norm if d == "asc" and not isinstance(df.schema[n].dataType, _FLIPPABLE)]
        if bad:
            raise TypeError(f"cannot mix descending and ascending text columns in one order: {bad}")
        return F.max_by(value, order_key(df, [_reverse(s) for s in norm] + tail))
    return F.min_by(value, order_key(df, norm + tail))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderSpec],
    pass_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the first row in ``order``. Rows with a NULL key pass through unchanged.

    ``order`` lists the preferred row first, e.g. ``[("event_timestamp", "desc"), ...]``.
    """
    keys = list(keys)
    cols = df.columns
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    keyed = df.where(~has_null)
    picked = (
        keyed.groupBy(*keys)
        .agg(first_in_order(keyed, F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
        .select("_row.*")
    )
    if not pass_null_keys:
        return picked
    return picked.unionByName(df.where(has_null))


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[OrderSpec]) -> DataFrame:
    """One row per distinct key tuple, NULL equal to NULL: the first row in ``order``."""
    cols = df.columns
    return (
        df.groupBy(*keys)
        .agg(first_in_order(df, F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
        .select("_row.*")
    )


def rows_missing(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key tuple ``table`` does not hold, NULL equal to NULL."""
    held = table.select(*(F.col(k).alias(f"_held_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys]
    return df.join(held, same, "left_anti")


def duplicate_groups(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) that occur more than once."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
