"""Every job with reference SQL returns exactly what its SQL computes (DuckDB over the same tables)."""

from __future__ import annotations

import pytest

from strata.jobs import control, customers, entities, lake, loads
from strata.jobs.reference_sql import reference_names, reference_sql
from tests.compare import diff, duck, duck_rows, same, spark_rows

JOBS = {
    name: fn
    for module in (control, customers, entities, lake, loads)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", None) == module.__name__
}

# The daily loop runs the full load 91 times; it is checked at the smallest scale only.
SMALL_SCALE_ONLY = {"incremental_load_daily_batches"}

# Columns that depend on how files are laid out, which SQL over the tables cannot tell.
OPEN_COLUMNS = {"auto_compacted_appends": ["small_files"]}


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql_tiny(spark, tiny, name):
    _check(spark, tiny, name)


@pytest.mark.parametrize("name", [n for n in reference_names() if n not in SMALL_SCALE_ONLY])
def test_job_matches_reference_sql_small(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", [n for n in reference_names() if n not in SMALL_SCALE_ONLY])
def test_job_matches_reference_sql_odd_rows(spark, data_root, name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    _check(spark, f"{data_root}/odd", name)


def _check(spark, tables_dir, name):
    df = JOBS[name](spark, tables_dir)
    columns = [c for c in df.columns if c not in OPEN_COLUMNS.get(name, ())]
    got = spark_rows(df, columns)
    want = duck_rows(duck(tables_dir), reference_sql(name), columns)
    assert same(got, want), diff(got, want)
