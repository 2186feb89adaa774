"""Top-k lists, both ends of a ranking, and top-n within groups.

A global top-k is an ``orderBy().limit()``, which Spark runs as
TakeOrderedAndProject: every task keeps only its own k best rows, so no
full sort or shuffle of the input happens.  Per-group top-n uses a
``row_number`` filter, which Spark turns into a WindowGroupLimit that trims
each group to n rows before the shuffle, so a hot group costs no more than
a cold one after the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = None) -> DataFrame:
    """The first k rows in ``order``; ``order`` must end with a unique key.

    With ``position`` the rows are numbered 1..k in that column; the window
    that numbers them sees only the k surviving rows.
    """
    head = df.orderBy(*order).limit(k)
    if position is None:
        return head
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def both_ends(
    df: DataFrame,
    low_order: Sequence[Column],
    high_order: Sequence[Column],
    k: int,
    label: str,
    low_name: str,
    high_name: str,
    position: str | None = None,
    materialize: bool = True,
) -> DataFrame:
    """The k first rows of two orderings, labelled, stacked into one result.

    With ``materialize`` the ranked input (typically a per-key aggregate) is
    checkpointed once below ``spark.checkpoint.dir``, so the two orderings
    read it instead of computing it twice; the checkpoint also cuts its
    lineage.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    low = top_k(df, low_order, k, position).withColumn(label, F.lit(low_name))
    high = top_k(df, high_order, k, position).withColumn(label, F.lit(high_name))
    return low.unionByName(high)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, position: str = "position"
) -> DataFrame:
    """The first n rows of each group in ``order``, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)
