"""Column profiles computed for all columns in one job.

Per-column statistics are gathered by a single aggregate (one scan), then
turned into one row per column by exploding an array of per-column structs.
Value-level profiles (distinct counts, most common value) first unpivot the
columns into (column, value) pairs and count them with a grouped aggregate,
whose map-side partial aggregation absorbs dominant values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .quantiles import exact_quantiles


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def column_list(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """A small table of column names with their schema position (metadata only)."""
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "column string, _pos int")


def unpivot_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column, value) for every non-NULL value of the named columns."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("_p")
    return df.select(*keep, pairs).select(*keep, "_p.column", "_p.value").where(F.col("value").isNotNull())


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str],
    approx_rank_error: float | None = None,
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column.

    One scan gives the plain statistics of all columns and a second one their
    exact quartiles, interpolated between order statistics at (count - 1) * p.
    With ``approx_rank_error`` the quartiles come from a mergeable quantile
    sketch in the first scan, whose rank error is at most that fraction of the count.
    """
    probs, names = [0.25, 0.5, 0.75], ["q25", "q50", "q75"]

    def statistics(c: str) -> Column:
        value = F.col(c)
        plain = [
            F.lit(c).alias("column"), F.count(value).alias("count"), F.avg(value).cast("double").alias("mean"),
            F.stddev_samp(value).cast("double").alias("std"), F.min(value).cast("double").alias("min"), F.max(value).cast("double").alias("max"),
        ]
        if approx_rank_error is not None:
            plain.append(F.percentile_approx(value.cast("double"), probs, round(1 / approx_rank_error)).alias("q"))
        return F.struct(*plain)

    one_row = df.agg(F.array(*map(statistics, columns)).alias("columns"))
    described = one_row.select(F.inline("columns"))
    if approx_rank_error is None:
        # One row per column.
        described = described.join(F.broadcast(exact_quantiles(df, columns, probs).toDF("column", *names)), "column", "left")
    else:
        described = described.select("*", *[F.get("q", F.lit(i)).alias(q) for i, q in enumerate(names)])
    return described.select("column", "count", "mean", "std", "min", *names, "max")


def describe_categorical(df: DataFrame, columns: Sequence[str], threshold: float = 0.99) -> DataFrame:
    """Filled count, distinct values, most common value (ties to the smallest) and its count.

    ``near_constant`` flags columns whose top value holds at least
    ``threshold`` of the filled values.  Columns without values still get a
    row (count 0, top NULL).
    """
    counts = unpivot_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = counts.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("top_s"),
    )
    names = column_list(df.sparkSession, columns)
    joined = names.join(per_column, "column", "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    freq = F.coalesce(-F.col("top_s.neg"), F.lit(0)).cast("bigint")
    return joined.select(
        "column", count.alias("count"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        F.col("top_s.value").alias("top"), freq.alias("freq"),
        ((count > 0) & (freq >= F.lit(threshold) * count)).alias("near_constant"),
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL and non-NULL counts and NULL share of every column, one scan."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    rows = one.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(columns)])).alias("s"),
    )
    return rows.select(
        "s.column", "s.nulls", (F.col("_rows") - F.col("s.nulls")).alias("non_nulls"),
        F.try_divide(F.col("s.nulls"), F.col("_rows").cast("double")).alias("null_share"),
    )


def cardinality_profile(df: DataFrame, columns: Sequence[str], max_distinct: int = 50) -> DataFrame:
    """Non-NULL values, exact distinct values, their ratio and a category flag."""
    counts = unpivot_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = counts.groupBy("column").agg(F.sum("n").alias("values"), F.count(F.lit(1)).alias("distinct"))
    return _cardinality_rows(df.sparkSession, columns, per_column, max_distinct)


def _cardinality_rows(spark, columns, per_column: DataFrame, max_distinct: int) -> DataFrame:
    joined = column_list(spark, columns).join(per_column, "column", "left")
    values = F.coalesce(F.col("values"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint")
    return joined.select(
        "column", values.alias("values"), distinct.alias("distinct"),
        F.try_divide(distinct.cast("double"), F.when(values > 0, values)).alias("unique_ratio"),
        ((distinct > 0) & (distinct <= max_distinct)).alias("category_candidate"),
    )


def approx_cardinality_profile(
    df: DataFrame, columns: Sequence[str], max_distinct: int = 50, relative_error: float = 0.05
) -> DataFrame:
    """Like ``cardinality_profile`` with sketched distinct counts for big columns.

    One scan estimates every column's distinct count with a mergeable HLL
    sketch whose size is chosen so that ``relative_error`` is five standard
    errors.  Columns whose estimate is small enough to be a category
    candidate are then counted exactly in a second, cheap scan (their few
    values collapse in the map-side aggregate), so small counts, and with
    them the category flag, are exact.
    """
    lg_k = next(k for k in range(4, 22) if 5 * 1.04 / math.sqrt(2**k) <= relative_error or k == 21)
    est = df.agg(
        *[
            F.struct(F.lit(c).alias("column"), F.count(c).alias("values"),
                     F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias("distinct")).alias(f"_s{i}")
            for i, c in enumerate(columns)
        ]
    )
    estimates = est.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(columns))])).alias("s")).select("s.*")
    # The estimate table has one row per column: metadata-sized.
    small = [r["column"] for r in estimates.where(F.col("distinct") <= 2 * max_distinct + 10).collect()]
    if small:
        exact = (
            unpivot_values(df, small).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("column").agg(F.count(F.lit(1)).alias("exact_distinct"))
        )
        estimates = estimates.join(exact, "column", "left").select(
            "column", "values",
            F.when(F.col("column").isin(small), F.coalesce("exact_distinct", F.lit(0))).otherwise(F.col("distinct")).alias("distinct"),
        )
    return _cardinality_rows(df.sparkSession, columns, estimates, max_distinct)


def length_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Greatest length of each string column, in characters and in UTF-8 bytes."""
    one = df.agg(
        *[
            F.struct(F.lit(c).alias("column"), F.max(F.length(c)).cast("int").alias("max_length"),
                     F.max(F.octet_length(c)).cast("int").alias("max_bytes")).alias(f"_s{i}")
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(columns))])).alias("s")).select("s.*")
