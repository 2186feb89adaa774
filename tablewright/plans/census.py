"""Inventory of the project's raw tables: sizes and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import catalog
from ..sources.tables import read_table

PROJECT_TABLES = [
    "price_bars", "ticker_listing", "stock_splits", "wiki_pages", "forum_posts", "play_apps", "car_ads",
    "loan_records", "crime_incidents", "funding_deals", "session_traffic", "seq_reads",
]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in PROJECT_TABLES}


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column count and row count of every project table."""
    return catalog.table_census(_tables(spark, data_dir))


def table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every project table with position, type and nullability."""
    return catalog.table_columns(spark, _tables(spark, data_dir))


TABLE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns, "
    f"(SELECT count(*) FROM {t}) AS rows"
    for t in PROJECT_TABLES
)

# DuckDB type names of the project tables, spelled as Spark SQL names them.
_TYPE_NAMES = (
    "CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
    "WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
    "WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(column_type) END"
)

TABLE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, CAST(row_number() OVER () AS INTEGER) AS position, "
    f"{_TYPE_NAMES} AS data_type, \"null\" = 'YES' AS nullable FROM (DESCRIBE {t})"
    for t in PROJECT_TABLES
)
