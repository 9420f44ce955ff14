"""Named queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that wrap a batch or streaming job write to a new
directory under ``spark.checkpoint.dir`` and return the job's output.
"""
