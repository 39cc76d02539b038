"""Sets aside the rows that a join by id cannot meet, so that their texts are not shuffled for it.

The ids that the join looks for set bits in a bitmap of fixed size, which is broadcast. A row whose bit
is not set has none of these ids. The others may have one, and the join itself then tells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the bitmap, 4 MB of them, and in one of its rows, as ``bitmap_construct_agg`` makes them.
BITS, ROW_BITS = 1 << 25, 1 << 15


def part_by_ids(rows: DataFrame, id: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``id`` may be in the only column of ``ids``, and those whose is not. Ids are read
    as whole numbers; a null counts as an id of its own. Every row is in one of the two."""

    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value.cast("long")), F.lit(BITS))

    at = ids.select(place(F.col(ids.columns[0])).alias("at"))
    bitmap = at.groupBy((F.col("at") / ROW_BITS).cast("int").alias("__row_of_bits")).agg(F.bitmap_construct_agg(F.col("at") % ROW_BITS).alias("__bits"))
    own = place(F.col(id))
    marked = rows.join(F.broadcast(bitmap), (own / ROW_BITS).cast("int") == F.col("__row_of_bits"), "left")
    byte = F.conv(F.hex(F.substring("__bits", (own % ROW_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.coalesce(F.getbit(byte, (own % 8).cast("int")) == 1, F.lit(False))
    return tuple(marked.where(x).drop("__row_of_bits", "__bits") for x in (is_set, ~is_set))
