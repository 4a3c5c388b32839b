"""Queries and jobs over the stored tables.

Each takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write output also take an
``output_dir``, under which each run gets its own subdirectory; it defaults to the cluster's shared directory.
The ``*_sql`` modules provide reference implementations in DuckDB SQL, and the tests compare the two.
"""
