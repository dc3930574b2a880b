"""Batch jobs. Each reads a data directory, writes its output and returns a DataFrame describing it.

If no output directory is given, a job creates one under ``spark.checkpoint.dir``. Companion
``*_sql`` modules define the exact expected results in DuckDB SQL for comparison in tests.
"""
