"""Order keys: one struct column whose natural ascending order is a multi-column ordering.

Spark compares structs field by field with NULL fields first. Encoding an ordering such as
"greatest timestamp (NULL lowest), then smallest file name" into one struct lets per-key
reductions use ``min_by`` / ``max_by``, which aggregate partially on the map side. A hot key is
then reduced inside every map task instead of being sorted in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# (column name, "asc" | "desc", "first" | "last") ; a bare name means ascending, NULLs first.
OrderSpec = str | tuple[str, str] | tuple[str, str, str]


def _normalise(spec: OrderSpec) -> tuple[str, str, str]:
    if isinstance(spec, str):
        return spec, "asc", "first"
    if len(spec) == 2:
        name, direction = spec
        return name, direction, "first" if direction == "asc" else "last"
    return spec  # type: ignore[return-value]


def _descending(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.TimestampType):
        return F.bitwise_not(F.unix_micros(c))
    if isinstance(dt, T.TimestampNTZType):
        return F.bitwise_not(F.unix_micros(c.cast("timestamp")))
    if isinstance(dt, T.DateType):
        return -F.unix_date(c)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.bitwise_not(c.cast("long"))
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dt, T.BooleanType):
        return ~c
    raise TypeError(f"descending order is not supported for {dt.simpleString()}")


def order_key(df: DataFrame, specs: Sequence[OrderSpec]) -> Column:
    """Struct column ordering rows of ``df`` by ``specs``; smaller struct = earlier row.

    Each spec is a column name (ascending, NULLs first) or ``(name, direction[, nulls])``.
    Descending order is available for numeric, temporal and boolean columns.
    """
    fields: list[Column] = []
    for i, spec in enumerate(specs):
        name, direction, nulls = _normalise(spec)
        c = F.col(name)
        dt = df.schema[name].dataType
        fields.append((c.isNull() if nulls == "last" else c.isNotNull()).alias(f"n{i}"))
        fields.append((c if direction == "asc" else _descending(c, dt)).alias(f"v{i}"))
    return F.struct(*fields)


def orderable_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Columns that Spark can order (no maps, no variants), for final tie-breaks."""

    def ok(dt: T.DataType) -> bool:
        if isinstance(dt, (T.MapType, T.VariantType)):
            return False
        if isinstance(dt, T.ArrayType):
            return ok(dt.elementType)
        if isinstance(dt, T.StructType):
            return all(ok(f.dataType) for f in dt.fields)
        return True

    return [f.name for f in df.schema.fields if f.name not in exclude and ok(f.dataType)]
