"""Small, general DataFrame operations used across the analyses."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import DECIMAL_TEXT
from .ranking import top_n_per_group


def normalize_headers(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Trimmed, snake_case column names ('Select Page' -> 'select_page'), then explicit renames."""

    def snake(name: str) -> str:
        name = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
        return re.sub(r"[^0-9a-zA-Z]+", "_", name).strip("_").lower()

    renamed = df.toDF(*[snake(c) for c in df.columns])
    return renamed.withColumnsRenamed(overrides) if overrides else renamed


def quarantine_non_numeric(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, quarantined): quarantined when ``column`` is NULL or not a number."""
    numeric = F.coalesce(F.trim(F.col(column)).rlike(DECIMAL_TEXT), F.lit(False))
    return df.where(numeric), df.where(~numeric)


def prune_columns(df: DataFrame, drop: Sequence[str] = (), keep: Sequence[str] | None = None) -> DataFrame:
    """Keep only ``keep`` (when given), then drop ``drop``; unknown names are ignored."""
    out = df.select(*[c for c in keep if c in df.columns]) if keep is not None else df
    return out.drop(*[c for c in drop if c in out.columns])


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in any column, or in the ``subset`` columns."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def filter_values(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Equality (scalar) and membership (list or set) tests joined by AND."""
    out = df
    for column, wanted in conditions.items():
        if isinstance(wanted, (list, tuple, set, frozenset)):
            out = out.where(F.col(column).isin(list(wanted)))
        else:
            out = out.where(F.col(column) == F.lit(wanted))
    return out


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with lo <= column <= hi."""
    return df.where(F.col(column).between(lo, hi))


def filter_not_after(df: DataFrame, year_col: str, month_col: str, year: int, month: int) -> DataFrame:
    """Drop rows in ``year`` with a month after ``month``; a NULL month stays."""
    late = (F.col(year_col) == year) & (F.col(month_col) > month)
    return df.where(~F.coalesce(late, F.lit(False)))


def dedupe_keep_max(df: DataFrame, key: Sequence[str], score: str, order: str) -> DataFrame:
    """One row per key: the highest score, the earliest ``order`` among ties."""
    ranked = top_n_per_group(df, key, [F.col(score).desc(), F.col(order)], 1, "_pos")
    return ranked.drop("_pos")


def first_n_per_group(df: DataFrame, key: Sequence[str], order: str, n: int = 10) -> DataFrame:
    """The first n rows of each group in ``order``."""
    return top_n_per_group(df, key, [F.col(order)], n, "_pos").drop("_pos")


def group_mean(df: DataFrame, key: Sequence[str] | str, value: str) -> DataFrame:
    """Rows and mean value per group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias(f"mean_{value}"))


def capped_group_mean(df: DataFrame, key: str, value: str, cap: float) -> DataFrame:
    """Mean of the values strictly under ``cap`` per group (NULL when none)."""
    below = F.col(value) < cap
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(below).alias("n_below_cap"),
        F.avg(F.when(below, F.col(value))).alias(f"capped_mean_{value}"),
    )


def dominant_group_means(df: DataFrame, key: str, values: Sequence[str], min_share: float) -> DataFrame:
    """Share and truncated means of the groups holding more than ``min_share`` of rows."""
    counts = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(v).cast("bigint").alias(f"mean_{v}") for v in values]
    )
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n") / total).where(F.col("share") > min_share)


def duplicate_census(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Distinct keys and surplus rows (rows beyond one per key)."""
    keys = [key] if isinstance(key, str) else list(key)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count(F.lit(1)).alias("distinct_keys"), (F.sum("n") - F.count(F.lit(1))).alias("surplus_rows"))


def align_metrics(left: DataFrame, right: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Every left row with the right side's columns for its key, NULL where missing."""
    return left.join(right, key, "left")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The set of a column's values (NULL included once)."""
    return df.select(column).distinct()


def ranking_overlap(df: DataFrame, key: str, a: str, b: str, k: int = 10) -> DataFrame:
    """How many keys are in both the top k by ``a`` and the top k by ``b`` (ties to the smaller key)."""
    top_a = df.orderBy(F.col(a).desc(), F.col(key)).limit(k).select(key)
    top_b = df.orderBy(F.col(b).desc_nulls_last(), F.col(key)).limit(k).select(key)
    return top_a.intersect(top_b).agg(F.count(F.lit(1)).alias("overlap"))


def extremes(df: DataFrame, by: str, key: str, k: int = 3) -> DataFrame:
    """The k lowest and k highest rows by ``by``, labelled 'lowest' and 'highest'."""
    low = df.orderBy(F.col(by).asc(), F.col(key)).limit(k).withColumn("rank", F.lit("lowest"))
    high = df.orderBy(F.col(by).desc(), F.col(key)).limit(k).withColumn("rank", F.lit("highest"))
    return low.unionByName(high)


def with_group_mean(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Attach each group's mean of ``value``: a grouped aggregate joined back on the group."""
    means = df.groupBy(*group).agg(F.avg(value).alias(out))
    return df.join(means, list(group), "left")


__all__ = [
    "prune_columns", "drop_nulls", "filter_values", "filter_range", "filter_not_after", "dedupe_keep_max",
    "first_n_per_group", "group_mean", "capped_group_mean", "dominant_group_means", "duplicate_census",
    "align_metrics", "distinct_values", "ranking_overlap", "extremes",
    "with_group_mean",
]
