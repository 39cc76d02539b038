"""Column profiles of tables, for checks of data quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(field: T.StructField):
    """A text that is equal exactly when the column's values are; NULL stays NULL."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        text = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})
    elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        text = (value + F.lit(0.0)).cast("string")  # minus zero equals zero
    else:
        text = value.cast("string")
    return F.when(value.isNotNull(), text)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row for each column of ``df``: ``rows``, ``nulls`` and ``distinct_values``, and for text columns
    also ``blanks`` (empty or only spaces) and ``folded_values`` (different ones but for case and outer spaces).

    All columns are counted in one scan. Equal values meet in the map tasks first, so a value that fills a
    column costs no more than a rare one, and no task holds all values of a column."""
    fields = df.schema.fields
    text_columns = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    cells = F.explode(F.array(*(F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields))).alias("cell")
    values = df.select(cells).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    folded = F.when(F.col("column_name").isin(text_columns), F.lower(F.trim("value"))).otherwise(F.col("value"))
    groups = values.groupBy("column_name", folded.alias("folded")).agg(F.sum("n").alias("n"), F.count("value").alias("spellings"))
    counts = groups.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("folded").isNull(), F.col("n"))).alias("nulls"),
        F.sum("spellings").alias("distinct_values"),
        F.sum(F.when(F.col("folded") == "", F.col("n"))).alias("blanks"),
        F.count("folded").alias("folded_values"),
    )
    names = df.sparkSession.createDataFrame([(f.name, f.name in text_columns) for f in fields], "column_name string, is_text boolean")
    some = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
    for_text = lambda c: F.when(F.col("is_text"), some(c)).alias(c)
    return names.join(counts, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", some("rows"), some("nulls"), some("distinct_values"), for_text("blanks"), for_text("folded_values")
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The column profiles of several tables, by name."""
    return reduce(DataFrame.unionAll, [column_profile(df, name) for name, df in tables.items()])
