"""Jobs over the landed tables: each takes ``(spark, tables_dir)`` plus
keyword parameters and returns the result DataFrame."""
