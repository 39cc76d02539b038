"""strata: layered incremental loading (raw, bronze, silver, gold) on stock Apache Spark.

The package is organised by role:

- ``strata.functions``: column expressions (fingerprints, surrogate keys, order keys, timestamp text).
- ``strata.operators``: pure ``DataFrame -> DataFrame`` transformations (filters, merges, type-2
  history, change feeds, aggregates, load control, data-quality checks, lake-file planning).
- ``strata.sources``: reading and writing tables (versioned Parquet tables, guarded overwrite,
  schema drift, JDBC, compaction).
- ``strata.streaming``: Structured Streaming sources, sinks and per-micro-batch merges.
- ``strata.plans``: the end-to-end pipelines that compose the above.
- ``strata.jobs``: ready-made jobs over a folder of input tables, one function per job.
"""

__version__ = "0.1.0"
