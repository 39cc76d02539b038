"""A type-2 dimension kept from full extracts of its source.

A watermark load never hears of rows that the source deletes. A full extract does: what it lacks is gone.
Each extract is compared with the open versions only and adds one snapshot to the stored table: the
versions that it closed and all that are open after it. So an extract costs what the source is large, however
long the history has grown, and one that was applied already changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timestamps import ts_literal, utc
from strata.sources.tables import VersionedTable


def compare_extract(current: DataFrame, extract: DataFrame, key: str, tracked: Sequence[str], at: dt.datetime) -> DataFrame:
    """The open versions ``current`` after ``extract`` of time ``at`` (one row for each non-NULL key), together
    with those that it closes: changed ones, and those of keys that it lacks (``deleted``)."""
    now, never = ts_literal(at), F.lit(None).cast("timestamp")
    old, new = F.col("old"), F.col("new")
    both = current.select(F.col(key).alias("_key"), F.struct("*").alias("old")).join(
        extract.select(F.col(key).alias("_key"), F.struct(key, *tracked).alias("new")), "_key", "full_outer"
    )
    same = old.isNotNull() & new.isNotNull()
    for c in tracked:
        same = same & old[c].eqNullSafe(new[c])

    def version(row, start, end, deleted):
        values = [row[c].alias(c) for c in (key, *tracked)]
        return F.struct(*values, start.alias("effective_date"), end.alias("expiry_date"), end.isNull().alias("is_current"), deleted.alias("deleted"))

    kept = F.when(old.isNotNull(), version(old, old["effective_date"], F.when(~same, now), new.isNull()))
    opened = F.when(new.isNotNull() & ~same, version(new, now, never, F.lit(False)))
    return both.select(F.explode(F.array_compact(F.array(kept, opened))).alias("v")).select("v.*")


class SnapshotDimension:
    """The stored dimension: ``apply`` extracts in order of their time, ``read`` all versions."""

    def __init__(self, spark: SparkSession, path: str, key: str, tracked: Sequence[str]):
        self.table, self.key, self.tracked = VersionedTable(spark, path), key, list(tracked)

    def apply(self, extract: DataFrame, at: dt.datetime) -> None:
        """Applies the extract taken at ``at``. An extract no newer than the last one is left out."""
        version, last = int(utc(at).timestamp()), self.table.current_version()
        if last is not None and version <= last:
            return
        current = self.table.read()
        if current is None:
            current = extract.select(self.key, *self.tracked, ts_literal(at).alias("effective_date")).limit(0)
        else:
            current = current.where("is_current").select(self.key, *self.tracked, "effective_date")
        self.table.write(compare_extract(current, extract, self.key, self.tracked, at), version)

    def read(self) -> DataFrame | None:
        """Every version, open and closed; None before the first extract."""
        newest = self.table.read()
        return None if newest is None else self.table.read_all().where("NOT is_current").unionByName(newest.where("is_current"))
