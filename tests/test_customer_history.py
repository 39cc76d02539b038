"""The complete type-2 customer history over the real tables: deterministic columns against
reference SQL, surrogate keys unique, untouched customers' rows unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.jobs import customers
from tests.compare import diff, duck, duck_rows, same, spark_rows

FIXED = ["customer_id", "name", "email", "address", "status", "load_date", "effective_date", "expiry_date", "is_current"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_customer_history_matches_sql(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    df = customers.customer_scd2_apply(spark, tables)
    got = spark_rows(df, FIXED)
    want = duck_rows(duck(tables), customers.CUSTOMER_HISTORY_SQL, FIXED)
    assert same(got, want), diff(got, want)
    assert df.where(F.col("surrogate_key").isNull()).count() == 0
    assert df.select("surrogate_key").distinct().count() == df.count()
    dim = spark.read.parquet(f"{tables}/customer_dim.parquet")
    feed = spark.read.parquet(f"{tables}/customer_feed.parquet").where(
        F.col("customer_id").isNotNull() & F.col("load_date").isNotNull()
    )
    untouched = dim.join(feed.select("customer_id").distinct(), "customer_id", "left_anti")
    assert untouched.select(*df.columns).exceptAll(df).count() == 0
