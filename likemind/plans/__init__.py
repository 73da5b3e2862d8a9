"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns its main result as a DataFrame.

Jobs with an ``output_dir`` also write tables, reports or models there, overwriting the output of earlier runs.
Each ``*_sql`` module is a plain DuckDB SQL reference implementation of the corresponding job, used by the tests.
"""
