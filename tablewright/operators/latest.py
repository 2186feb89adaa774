"""Keep the latest version of each keyed row.

A grouped aggregate instead of a ``row_number`` window: partial aggregation
collapses repeated captures of a key inside each task before the shuffle,
so a key re-sent many times costs one row per task.  When every carried
column has a fixed width (numbers, dates, timestamps, booleans) each one is
picked with its own ``max_by``, which Spark runs as a hash aggregate with no
sort at all; otherwise the columns travel together in one struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``, columns in input order.

    Rows that tie on the version must be identical (or any of them will do).
    """
    others = [f for f in df.schema.fields if f.name not in keys]
    if all(isinstance(f.dataType, FIXED_WIDTH) for f in others):
        aggs = [
            (F.max(version) if f.name == version else F.max_by(f.name, F.col(version))).alias(f.name) for f in others
        ]
        return df.groupBy(*keys).agg(*aggs).select(*df.columns)
    names = [f.name for f in others]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*names), F.col(version)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in names]).select(*df.columns)
