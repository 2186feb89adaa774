"""Inferring column types from text and choosing the narrowest storage type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import DECIMAL_TEXT
from .profiling import unpivot_values

# Signed integer types, narrowest first, with their ranges.
INTEGER_TYPES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]

# Storage width in bytes of fixed-width types.
TYPE_WIDTH = {"bigint": 8, "double": 8, "int": 4, "date": 4, "boolean": 1, "float": 4, "smallint": 2, "tinyint": 1}


def looks_numeric(col: Column) -> Column:
    return F.trim(col).rlike(DECIMAL_TEXT)


def batch_column_types(df: DataFrame, batch: str, columns: Sequence[str]) -> DataFrame:
    """(batch, column, type): 'empty', 'numeric' or 'string' for each column in each batch.

    One grouped aggregate counts, per batch and column, the filled values and
    the filled values that are not numbers; the type follows from the two.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count(c).alias(f"_f{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~looks_numeric(F.col(c))).alias(f"_t{i}"))
    per_batch = df.groupBy(batch).agg(*aggs)
    kinds = [
        F.struct(
            F.lit(c).alias("column"),
            F.when(F.col(f"_f{i}") == 0, F.lit("empty"))
            .when(F.col(f"_t{i}") == 0, F.lit("numeric"))
            .otherwise(F.lit("string"))
            .alias("type"),
        )
        for i, c in enumerate(columns)
    ]
    return per_batch.select(batch, "_rows", F.explode(F.array(*kinds)).alias("k")).select(
        batch, F.col("_rows").alias("rows"), "k.column", "k.type"
    )


def type_census(types: DataFrame, batch: str) -> DataFrame:
    """Per batch: rows and the number of numeric, string and empty columns."""
    return types.groupBy(batch).agg(
        F.first("rows").alias("rows"),
        F.count_if(F.col("type") == "numeric").cast("int").alias("numeric_columns"),
        F.count_if(F.col("type") == "string").cast("int").alias("string_columns"),
        F.count_if(F.col("type") == "empty").cast("int").alias("empty_columns"),
    )


def type_drift(types: DataFrame, batch: str) -> DataFrame:
    """Columns numeric in some batch and text in another, with batches per type."""
    per_type = types.groupBy("column", "type").agg(
        F.count(F.lit(1)).alias("batches"), F.min(batch).alias("first_batch")
    )
    drifting = per_type.groupBy("column").agg(
        (F.count_if(F.col("type") == "numeric") > 0).alias("has_numeric"),
        (F.count_if(F.col("type") == "string") > 0).alias("has_string"),
    ).where("has_numeric AND has_string").select("column")
    return per_type.join(drifting, "column", "left_semi")


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: all values whole, any NULL, min, max, float-safe; one scan."""
    structs = []
    for c in columns:
        v = F.col(c).cast("double")
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(v).alias("filled"),
                F.bool_and(v == F.floor(v)).alias("all_whole"),
                (F.count(F.lit(1)) > F.count(v)).alias("has_null"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
                F.bool_and(v.cast("float").cast("double") == v).alias("float_safe"),
            )
        )
    one = df.agg(*[s.alias(f"_s{i}") for i, s in enumerate(structs)])
    return one.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(structs))])).alias("s")).select("s.*")


def narrowest_type(profile: DataFrame) -> DataFrame:
    """Smallest signed integer for whole, NULL-free columns, else float or double."""
    planned = F.lit(None).cast("string")
    for name, lo, hi in reversed(INTEGER_TYPES):
        planned = F.when(
            F.col("all_whole") & ~F.col("has_null") & (F.col("min") >= lo) & (F.col("max") <= hi), F.lit(name)
        ).otherwise(planned)
    fallback = F.when(F.col("float_safe"), F.lit("float")).otherwise(F.lit("double"))
    return profile.where(F.col("filled") > 0).select(
        "column", "all_whole", "has_null", "min", "max", F.coalesce(planned, fallback).alias("planned_type")
    )


def apply_type_plan(df: DataFrame, plan: dict[str, str]) -> DataFrame:
    """Cast the planned columns that exist; leave every other column as it is."""
    return df.select(*[F.col(c).cast(plan[c]).alias(c) if c in plan else F.col(c) for c in df.columns])


def logical_bytes(col: Column, data_type: str) -> Column:
    """Bytes a column's values take: UTF-8 length for text, type width otherwise."""
    if data_type == "string":
        return F.coalesce(F.sum(F.octet_length(col)), F.lit(0)).cast("bigint")
    return (F.count(F.lit(1)) * TYPE_WIDTH[data_type]).cast("bigint")


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, code, rows): a global code table per column.

    Codes are 0-based positions of the distinct values in code-point order.
    The numbering window runs per column over distinct values only.
    """
    counts = unpivot_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column").orderBy("value")
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"), "rows")


def encode_with_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each coded column's values by their codes, joined from the code table."""
    out = df
    for c in columns:
        table = codes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(f"_{c}_code"))
        out = out.join(table, c, "left").withColumn(c, F.col(f"_{c}_code")).drop(f"_{c}_code")
    return out.select(*df.columns)
