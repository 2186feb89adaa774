"""Expressions over arrays that stay inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once per row and use it any number of times in ``body``."""
    return F.transform(F.array(value), body)[0]


def totals_before(values: Column) -> Column:
    """For every number of an array, the sum of those before it, as array<bigint>.

    Sums are taken inside blocks of about the square root of the array's size
    and over the blocks, so long arrays stay far from quadratic time.
    """
    zero = F.lit(0).cast("bigint")

    def total(part: Column) -> Column:
        return F.aggregate(part, zero, lambda a, x: a + x)

    def in_blocks(blocks: Column) -> Column:
        def inside(before: Column, i: Column) -> Column:
            sums = F.aggregate(blocks[i], F.array(before), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))
            return F.slice(sums, 1, F.size(blocks[i]))

        sums = F.transform(blocks, total)
        return bind(sums, lambda s: F.flatten(F.transform(F.transform(s, lambda _, i: total(F.slice(s, 1, i))), inside)))

    def cut(v: Column) -> Column:
        width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(v))).cast("int"))
        starts = F.when(F.size(v) > 0, F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), width)).otherwise(F.array().cast("array<int>"))
        return bind(F.transform(starts, lambda s: F.slice(v, s, width)), in_blocks)

    return bind(values, cut)
