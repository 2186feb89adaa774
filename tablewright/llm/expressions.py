"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.arrays import bind, totals_before

# The ASCII white-space characters: space, and tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """White-space separated words of a text; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.filter(F.split(trimmed, "[\\x20\\x09-\\x0D]+", -1), lambda w: w != "")


def document_hash(key: str, text: str) -> Column:
    """Tells documents apart; rows with equal key and text are one document."""
    return F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as structs (start, end, value); offsets count code points from 0."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g).cast("bigint"))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(both: Column) -> Column:
        steps = F.transform(both["values"], lambda v, i: both["gaps"][i] + F.char_length(v))
        return bind(
            totals_before(steps),
            lambda before: F.transform(
                both["values"],
                lambda v, i: F.struct(
                    (before[i] + both["gaps"][i]).alias("start"),
                    (before[i] + both["gaps"][i] + F.char_length(v)).alias("end"),
                    v.alias("value"),
                ),
            ),
        )

    return bind(F.struct(gaps.alias("gaps"), values.alias("values")), placed)


def in_groups(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose column ``text`` has about ``size`` bytes each."""
    group = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(batch)]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)
