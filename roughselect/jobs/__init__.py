"""Named jobs that run on a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Reuse the same
``output_dir`` to append to a report, resume a run or restart a stream from its checkpoint.

Results represent feature sets as comma-separated indices in ascending order. A set's *score*,
``pos_count``, is the size of its positive region: the number of rows whose equivalence class has a
single label. Each module has a ``*_sql`` counterpart with the DuckDB reference queries that the
tests compare against.
"""
