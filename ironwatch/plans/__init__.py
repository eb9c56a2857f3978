"""Named jobs and queries.  Each takes ``(spark, tables_dir, **params)`` and returns a DataFrame."""
