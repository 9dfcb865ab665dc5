"""Table-level jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the stored tables (``{name}.parquet``).
Jobs whose purpose includes publishing output also take ``out``, the folder
to write to; by default they create a fresh folder under the cluster's shared
``spark.checkpoint.dir``.
"""
