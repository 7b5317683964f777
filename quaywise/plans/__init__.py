"""End-to-end batch queries. Each takes ``(spark, tables_dir, ...)`` and returns a DataFrame."""
