"""Ready-made jobs over a folder of input tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``; input tables are read as
``<tables_dir>/<name>.parquet``. Jobs that write tables do so in a fresh folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) and return what they wrote.
"""
