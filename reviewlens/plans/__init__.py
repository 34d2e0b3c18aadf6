"""Jobs over a folder of tables: each function takes ``(spark, data_dir)`` and returns a DataFrame."""
