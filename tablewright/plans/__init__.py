"""Analyses bound to named input tables.

Each public query function takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns a lazy DataFrame.  Where SQL can state a
query's result, the module keeps that SQL beside the query as a constant
named for what it computes; the tests run it on DuckDB over the same tables
and compare.
"""
