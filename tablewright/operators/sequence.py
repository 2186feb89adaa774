"""Global positions, slices and running totals without a single-task window.

An unpartitioned window sends every row to one task.  Here Spark's distributed
sort deals the rows out in ranges of the order, each range counts its own rows,
and a small table with one row per range says where each of them starts.  More
rows make more ranges, so no task grows with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..session import checkpoint_root

# A row's number is that of its range and, in the lower bits, its place there.
PLACE_BITS = 33


def sorted_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The rows in order over the whole table, with ``_range`` and the ``_place`` in it.

    They are written down so that all later steps see the same ranges.  Rows
    that tie are told apart by where they were read, so that many equal rows
    still spread over several ranges.
    """
    checkpoint_root(df.sparkSession)
    number = F.monotonically_increasing_id()
    rows = df.withColumn("_copy", number).orderBy(*order, "_copy").withColumn("_row", number)
    place = F.col("_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return rows.select(*df.columns, F.shiftright("_row", PLACE_BITS).alias("_range"), place.alias("_place")).checkpoint()


def _before(rows: WindowSpec) -> WindowSpec:
    return rows.rowsBetween(Window.unboundedPreceding, -1)


def positions(df: DataFrame, order: Sequence[Column | str], out: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``order`` over the whole table."""
    rows = sorted_rows(df, order)
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_n"))
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(_before(Window.orderBy("_range"))), F.lit(0)).alias("_start"))
    # One row per range of the sort, which the session's number of partitions bounds.
    return rows.join(F.broadcast(starts), "_range").select((F.col("_start") + F.col("_place")).alias(out), *df.columns)


def slice_rows(df: DataFrame, order: Sequence[Column | str], start: int = 0, end: int | None = None, out: str = "position") -> DataFrame:
    """The rows from position ``start`` up to, not including, ``end``, with their positions.

    Negative numbers count back from the end; places outside the table give no rows.
    """
    placed = positions(df, order, out)
    if start < 0 or (end is not None and end < 0):
        start, end, _ = slice(start, end).indices(placed.count())
    rows = placed.where(F.col(out) >= start)
    return rows if end is None else rows.where(F.col(out) < end)


def running_totals(df: DataFrame, order: Sequence[Column | str], weights: dict[str, Column], within: Sequence[str] = ()) -> DataFrame:
    """Add, for each ``out: weight``, the sum of ``weight`` over all rows before each row.

    With ``within``, sums start anew for each combination of these columns,
    which must not be NULL; such a group may be as large as the table.
    ``<out>_total`` holds the sum over the whole group.
    """
    names = list(weights)
    rows = sorted_rows(df.withColumns({f"_w{i}": weights[n].cast("bigint") for i, n in enumerate(names)}), [*within, *order])
    inside = _before(Window.partitionBy("_range", *within).orderBy("_place"))
    group = Window.partitionBy(*within)
    sums = rows.groupBy("_range", *within).agg(*[F.sum(f"_w{i}").alias(f"_s{i}") for i in range(len(names))])
    starts = sums.select(
        "_range", *within,
        *[F.coalesce(F.sum(f"_s{i}").over(_before(group.orderBy("_range"))), F.lit(0)).alias(f"_before{i}") for i in range(len(names))],
        *[F.sum(f"_s{i}").over(group).alias(f"{n}_total") for i, n in enumerate(names)],
    )
    for i, n in enumerate(names):
        rows = rows.withColumn(n, F.coalesce(F.sum(f"_w{i}").over(inside), F.lit(0)))
    joined = rows.join(starts, ["_range", *within])
    totals = [(F.col(n) + F.col(f"_before{i}")).alias(n) for i, n in enumerate(names)]
    return joined.select(*df.columns, *totals, *[f"{n}_total" for n in names])


def dense_positions(df: DataFrame, key: str, out: str = "position", width: int = 1_000_000) -> DataFrame:
    """0-based position of each row in the order of ``key``, a unique integer.

    Rows are numbered inside stretches of ``width`` key values, so there are
    as many tasks as the keys need and none numbers more than ``width`` rows.
    Stretches start where those below them end, which is summed up in two
    levels as sparse keys make many of them.
    """

    def below(rows: WindowSpec) -> Column:
        return F.coalesce(F.sum("_n").over(_before(rows)), F.lit(0))

    placed = df.withColumn("_stretch", F.expr(f"`{key}` div {width}"))
    sizes = placed.groupBy("_stretch").agg(F.count("*").alias("_n")).withColumn("_upper", F.expr(f"_stretch div {width}"))
    uppers = sizes.groupBy("_upper").agg(F.sum("_n").alias("_n")).select("_upper", below(Window.orderBy("_upper")).alias("_below"))
    inside = sizes.select("_stretch", "_upper", below(Window.partitionBy("_upper").orderBy("_stretch")).alias("_inside"))
    starts = inside.join(uppers, "_upper").select("_stretch", (F.col("_below") + F.col("_inside")).alias("_start"))
    number = F.row_number().over(Window.partitionBy("_stretch").orderBy(key)) - 1
    numbered = placed.withColumn("_number", number).join(starts, "_stretch")
    return numbered.select(*df.columns, (F.col("_start") + F.col("_number")).alias(out))
