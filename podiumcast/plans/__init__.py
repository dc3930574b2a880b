"""Report queries. Each takes a SparkSession and a data directory, returns a DataFrame and writes no output.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, which the tests use as a reference.
"""
