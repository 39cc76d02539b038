"""Daily snapshots of a change log, without copying anything once per day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(log: DataFrame, key: str, time: str, order: Sequence[str], state: Column, first: dt.date, last: dt.date) -> DataFrame:
    """``snapshot_date, state, members``: how many keys were in each state at the end of each day from
    ``first`` to ``last``. States that no key is in are absent; NULL is a state.

    A key's state is that of its last log row before the day's end; among rows of one ``time`` the
    greatest by ``order`` counts, NULLs lowest. Rows without key or time are left out.

    The log is first reduced to one row for each key and day on which it changed (tasks do this before
    any row is shuffled, so a hot key is no matter). Each change then adds one to the new state and takes
    one from the old, and running sums over days give the counts."""
    day = F.greatest(F.to_date(time), F.lit(first))  # all that came before counts from the first day on
    rows = log.where(F.col(key).isNotNull() & F.col(time).isNotNull() & (F.to_date(time) <= F.lit(last)))
    newest = F.max_by(F.struct(state.alias("state")), F.struct(time, *order)).alias("now")
    daily = rows.groupBy(F.col(key).alias("key"), day.alias("day")).agg(newest)
    changed = daily.withColumn("before", F.lag("now").over(Window.partitionBy("key").orderBy("day")))
    changed = changed.where(F.col("before").isNull() | ~F.col("now.state").eqNullSafe(F.col("before.state")))
    steps = F.array(F.struct(F.col("now.state").alias("state"), F.lit(1).alias("step")), F.struct(F.col("before.state").alias("state"), F.when(F.col("before").isNotNull(), -1).otherwise(0).alias("step")))
    moves = changed.select("day", F.explode(steps).alias("m")).where("m.step <> 0").groupBy("m.state", "day").agg(F.sum("m.step").alias("step"))

    # From here on there is at most one row for each state and day.
    total = moves.withColumns({
        "members": F.sum("step").over(Window.partitionBy("state").orderBy("day")),
        "until": F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("state").orderBy("day")), 1), F.lit(last)),
    })
    days = F.explode(F.sequence("day", "until")).alias("snapshot_date")
    return total.where("members > 0").select(days, "state", F.col("members").cast("long").alias("members"))
