"""Named Parquet tables in a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly one table's file, for sources that need a pattern.

    Streaming file sources take a folder or a glob, not a single file; the
    last letter is written as a one-letter class so the path is a pattern.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
