"""Histograms and pairwise joint distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def histogram(df: DataFrame, column: str, bins: int, lo: float, hi: float) -> DataFrame:
    """Equal-width bins on [lo, hi]; the last bin also holds ``hi``.

    Values outside the range are ignored; empty bins are kept with n = 0 by
    starting from a generated table of the ``bins`` bin numbers.
    """
    width = (hi - lo) / bins
    v = F.col(column).cast("double")
    in_range = (v >= lo) & (v <= hi)
    bin_no = F.when(v == hi, F.lit(bins - 1)).otherwise(F.floor((v - lo) / width)).cast("int")
    counts = df.where(in_range).groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * width).alias("bin_lo"),
        (F.lit(lo) + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def _bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    return (
        F.when(hi == lo, F.lit(0))
        .otherwise(F.least(F.floor((v - lo) / ((hi - lo) / bins)), F.lit(bins - 1)))
        .cast("int")
    )


def pair_relationships(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Per column pair: 2-D bin counts and the Pearson correlation.

    For each pair only rows where both values are present count; each column
    is cut into ``bins`` equal-width bins between its min and max over those
    rows.  Equal rows are counted once at first, so the input is read once, and
    both the statistics and the bins follow from the different rows.
    """
    checkpoint_root(df.sparkSession)
    rows = df.groupBy(*[F.col(c).cast("double").alias(c) for c in columns]).agg(F.count("*").alias("n")).checkpoint()
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    a, b, n = F.col("a"), F.col("b"), F.col("n")

    def statistics(x: str, y: str) -> Column:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        x_value, y_value = F.when(both, F.col(x)), F.when(both, F.col(y))
        return F.struct(
            F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), F.min(x_value).alias("min_a"), F.max(x_value).alias("max_a"),
            F.min(y_value).alias("min_b"), F.max(y_value).alias("max_b"),
            F.try_divide(F.sum(n * x_value), F.sum(F.when(both, n))).alias("mean_a"),
            F.try_divide(F.sum(n * y_value), F.sum(F.when(both, n))).alias("mean_b"),
        )

    # One row per pair of columns.
    known = F.broadcast(rows.agg(F.array(*[statistics(x, y) for x, y in pairs]).alias("s")).select(F.inline("s")))
    cells = F.array(*[F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs])
    long = rows.select("n", F.inline(cells)).where(a.isNotNull() & b.isNotNull()).join(known, ["col_a", "col_b"])
    off_a, off_b = a - F.col("mean_a"), b - F.col("mean_b")
    place = [_bin(a, F.col("min_a"), F.col("max_a"), bins).alias("bin_a"), _bin(b, F.col("min_b"), F.col("max_b"), bins).alias("bin_b")]
    counts = long.groupBy("col_a", "col_b", *place).agg(
        F.sum(n).alias("n"), F.sum(n * off_a * off_b).alias("ab"), F.sum(n * off_a * off_a).alias("aa"), F.sum(n * off_b * off_b).alias("bb"),
        F.bool_and((F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))).alias("varies"),
    )
    # At most ``bins`` squared rows per pair.
    pair = Window.partitionBy("col_a", "col_b")
    spread = F.sqrt(F.sum("aa").over(pair)) * F.sqrt(F.sum("bb").over(pair))
    corr = F.when(F.col("varies"), F.try_divide(F.sum("ab").over(pair), spread))
    return counts.select("col_a", "col_b", "bin_a", "bin_b", "n", corr.alias("corr"))
