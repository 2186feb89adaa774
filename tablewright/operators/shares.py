"""Frequency tables and shares of a whole.

The grand total is a scalar subquery over the per-group counts: Spark
computes the one-row sum in its own small job (reusing the counts' shuffle)
and feeds the value into the per-group projection, so no join, cross
product or second scan of the input is needed to divide by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency_table(
    df: DataFrame,
    keys: Sequence[str | Column],
    count_name: str = "n",
    share_name: str = "share",
    scale: float = 1.0,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Rows per key value (NULL is its own value) and their share of all rows.

    The share is ``scale * n / total``; use ``scale=100`` for percentages.
    ``also`` holds further aggregates, taken in the same pass.
    The aggregation is partial on the map side, so a dominant value costs
    one counter per task, not one task for all its rows.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *also)
    total = counts.select(F.sum(count_name)).scalar()
    return counts.withColumn(share_name, F.lit(scale) * F.col(count_name) / total)


def share_of_total(value: Column, total_df: DataFrame) -> Column:
    """``value`` divided by the single value of a one-row, one-column DataFrame."""
    return value / total_df.scalar()
