"""Named jobs and reports. Each is a function ``(spark, data_dir)`` that reads
the stored tables under ``data_dir`` and returns a DataFrame."""
