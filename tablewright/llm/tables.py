"""Tables between the passes of corpus operators, and a filter that spares rows a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import fresh_dir

# Size of a filter as a power of two in bits: 16 MB whatever the data.
FILTER_BITS = 27


def stored(rows: DataFrame, purpose: str = "corpus") -> DataFrame:
    """The rows written to the shared folder, which later passes read column by column."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Among:
    """A bitmap of fixed size that knows some whole numbers, and takes few others for them."""

    def __init__(self, numbers: DataFrame) -> None:
        """``numbers`` has one column.  The more of them there are, the more others pass."""
        column = F.col(numbers.columns[0]).cast("bigint")
        place = column.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        bit = F.expr(f"shiftleft(1L, cast(`{numbers.columns[0]}` & 63 as int))")
        words = numbers.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
        bits[words["word"].to_numpy()] = words["bits"].to_numpy()
        self.bits = numbers.sparkSession.sparkContext.broadcast(bits)

    def holds(self, numbers: np.ndarray) -> np.ndarray:
        """True for all known numbers and few others."""
        word = self.bits.value[(numbers & (1 << FILTER_BITS) - 1) >> 6]
        return (word >> (numbers & 63) & 1).astype(bool)

    def __call__(self, column: Column) -> Column:
        """The same test for a column without nulls."""

        @F.arrow_udf("boolean")
        def holds(numbers: pa.Array) -> pa.Array:
            return pa.array(self.holds(numbers.to_numpy(zero_copy_only=False).astype(np.int64)))

        return holds(column)
