"""Preconfigured entry points that run each job and report against a directory of stored tables.

Each public function in these modules takes ``(spark, data_dir)`` and returns the result. Streaming jobs process all
available input and write their topics, tables and checkpoints to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory contains independent DuckDB reference queries that the tests compare the results against.
"""
