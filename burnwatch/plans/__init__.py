"""Jobs of the burnout-risk service. Every public job takes ``(spark, data_dir)`` where
``data_dir`` holds the stored tables as ``<name>.parquet``, and returns a DataFrame."""
