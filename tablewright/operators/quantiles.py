"""Exact quantiles of columns whose distinct values are too many for one task.

Spark's ``percentile`` merges a map of distinct values to counts in a single
final task, which is right for bounded domains (years, prices in cents) but
not for columns with billions of distinct values.  Here the distinct values of
all columns are counted in one job, running totals place them within their
column, and the order statistics at the interpolation ranks are picked out by
an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import running_totals


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """One row per column that has values: ``column, q0, q1, ...``.

    A quantile is interpolated between the order statistics at (n - 1) * p;
    NULL values are ignored.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
    values = df.select(cells.alias("cell")).select("cell.*").where(F.col("value").isNotNull())
    counts = values.groupBy("column", "value").agg(F.count("*").alias("n"))
    placed = running_totals(counts, ["value"], {"before": F.col("n")}, within=["column"])

    def at(rank: Column) -> Column:
        """The value whose run of equal values covers a 0-based rank."""
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("n")), F.col("value")))

    picks = []
    for i, p in enumerate(probs):
        rank = (F.col("before_total") - 1) * F.lit(p)
        picks += [at(F.floor(rank)).alias(f"low{i}"), at(F.ceil(rank)).alias(f"high{i}"), F.max(rank - F.floor(rank)).alias(f"part{i}")]
    between = [(F.col(f"low{i}") + F.col(f"part{i}") * (F.col(f"high{i}") - F.col(f"low{i}"))).alias(f"q{i}") for i in range(len(probs))]
    return placed.groupBy("column").agg(*picks).select("column", *between)
