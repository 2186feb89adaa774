"""Typed, constrained tables in the session catalog, and catalog inventories.

Tables live in a namespace whose files sit below the shared checkpoint
folder, so every executor writes to and reads from the same place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

DEFAULT_NAMESPACE = "tablewright_loads"


class ConstraintViolation(Exception):
    """Raised by a strict load when any input row breaks a table rule."""


def ensure_namespace(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> str:
    location = f"{checkpoint_root(spark)}/warehouse/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    return namespace


def fresh_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_table(spark: SparkSession, qualified: str, columns_ddl: str) -> None:
    """CREATE TABLE with a declared schema (VARCHAR(n) lengths are enforced on insert)."""
    spark.sql(f"CREATE TABLE {qualified} ({columns_ddl}) USING parquet")


def typed_table_load(
    spark: SparkSession,
    rows: DataFrame,
    violations: DataFrame,
    table: str,
    columns_ddl: str,
    namespace: str = DEFAULT_NAMESPACE,
    strict: bool = False,
) -> tuple[str, int]:
    """Create ``namespace.table`` with the declared columns and insert ``rows``.

    ``violations`` holds the rows that break a rule (already split off from
    ``rows``).  In strict mode any violation fails the load before anything
    is written.  Returns the qualified table name and the row count read
    back from the table.
    """
    ensure_namespace(spark, namespace)
    qualified = f"{namespace}.{table}"
    if strict and not violations.isEmpty():
        raise ConstraintViolation(f"{qualified}: input breaks table rules; nothing was written")
    create_table(spark, qualified, columns_ddl)
    rows.write.insertInto(qualified)
    return qualified, spark.table(qualified).count()


def append_batches(df: DataFrame, qualified: str) -> None:
    """Append to a catalog table; every task appends its own batch of rows.

    Running it again appends the same rows again.
    """
    df.write.mode("append").saveAsTable(qualified)


def table_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, position, data_type, nullable) from the schemas.

    Only schemas are read, so the result is built from metadata.
    """
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString(), f.nullable)
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean"
    )


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, columns, rows): one count per table, stacked with UNION ALL."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("columns"), "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_columns(spark: SparkSession, qualified: str) -> list[tuple[str, str]]:
    """(name, type) of a catalog table's columns, as the catalog reports them."""
    return [(c.name, c.dataType) for c in spark.catalog.listColumns(qualified)]


def drop_created_tables(spark: SparkSession, qualified: Sequence[str]) -> None:
    """Drop tables this process created earlier."""
    for name in qualified:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
