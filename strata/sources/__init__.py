"""Reading and writing tables: versioned Parquet tables, appends, guarded overwrites, drift."""
