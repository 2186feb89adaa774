"""Statistical expressions for aggregated rows."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Critical value of the chi-square distribution with 3 degrees of freedom at
# the 5% level: reject uniformity when the statistic exceeds it.
CHI2_3DF_CRITICAL_05 = 7.814727903251179


@F.pandas_udf(DoubleType())
def chi_square_sf_3df(x: pd.Series) -> pd.Series:
    """Upper-tail probability of the chi-square distribution with 3 degrees of freedom.

    P(X > x) = erfc(sqrt(x / 2)) + sqrt(2x / pi) * exp(-x / 2); meant for
    aggregated rows.
    """
    return x.map(lambda v: math.erfc(math.sqrt(v / 2)) + math.sqrt(2 * v / math.pi) * math.exp(-v / 2))


def chi_square_uniform(counts: list[Column]) -> Column:
    """Pearson's statistic of the counts against equal expected counts; 0 without any count."""
    expected = sum(counts[1:], counts[0]) / len(counts)
    squares = [(c - expected) * (c - expected) for c in counts]
    return F.coalesce(F.try_divide(sum(squares[1:], squares[0]), expected), F.lit(0.0))
