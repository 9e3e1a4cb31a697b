"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that wrap a job run it and return its output. They write to `output_dir` or `lake_dir`
if given, and to a scratch directory otherwise.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as the
reference implementation.
"""
