"""Monthly web-shop funnel per site and device.

Raw traffic exports spell months two ways ('201801' and '2018-01'), write
counts with thousands separators and rates with '%'.  Cleaning normalises
them; the funnel then derives paying sessions and checkout completion, and a
per-site-month baseline averages the devices without weighting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import clean_count, clean_percent
from ..functions.text import whitespace_trim
from ..operators.basics import normalize_headers
from ..sources.tables import read_table

DEVICES = ["Desktop", "Mobile", "Tablet"]
_MONTH = r"^([0-9]{4})-?([0-9]{2})$"


def month_label(col: Column) -> Column:
    """'yyyyMM' or 'yyyy-MM' to 'yyyy-MM'; other spellings give NULL."""
    text = whitespace_trim(col)
    return F.when(
        text.rlike(_MONTH),
        F.concat(F.regexp_extract(text, _MONTH, 1), F.lit("-"), F.regexp_extract(text, _MONTH, 2)),
    )


def clean_traffic(raw: DataFrame, devices: Sequence[str] | None = None) -> DataFrame:
    """Cleaned rows: blank-month rows dropped, counts as integers, rate as a number."""
    rows = normalize_headers(raw).where(F.col("month").isNotNull() & (whitespace_trim(F.col("month")) != ""))
    if devices is not None:
        rows = rows.where(F.col("device").isin(list(devices)))
    return rows.select(
        "site", "device", month_label(F.col("month")).alias("month"),
        clean_count(F.col("sessions")).alias("sessions"),
        clean_count(F.col("select_page")).alias("select_page"),
        clean_count(F.col("checkout_page")).alias("checkout_page"),
        clean_percent(F.col("conversion_rate")).alias("conversion_rate"),
    )


def funnel(clean: DataFrame) -> DataFrame:
    """Paying sessions, checkout completion and the site-month baselines.

    The baselines are a grouped aggregate joined back on (site, month)
    rather than a window, so a site-month with very many rows is split by
    the join instead of landing in a single window task.
    """
    paid = F.col("sessions") * F.col("conversion_rate") / 100
    with_funnel = clean.withColumn("paid", paid).withColumn(
        "completion",
        F.when((F.col("checkout_page") == 0) | F.col("paid").isNull(), F.lit(0.0)).otherwise(
            F.col("paid") / F.col("checkout_page") * 100
        ),
    )
    base = with_funnel.groupBy("site", "month").agg(
        F.avg("conversion_rate").alias("baseline_conversion"), F.avg("completion").alias("baseline_completion")
    )
    joined = with_funnel.join(
        base, (with_funnel.site == base.site) & with_funnel.month.eqNullSafe(base.month)
    ).drop(base.site).drop(base.month)
    return joined.select(
        "site", "device", "month", "sessions", "select_page", "checkout_page", "conversion_rate", "paid",
        "completion", "baseline_conversion", "baseline_completion",
    )


def traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_traffic")


def session_funnel_report(spark: SparkSession, data_dir: str, devices: Sequence[str] | None = None) -> DataFrame:
    """Cleaned monthly traffic with the checkout funnel and its site-month baseline."""
    return funnel(clean_traffic(traffic(spark, data_dir), devices))


def session_device_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per site and month with one column per device."""
    clean = clean_traffic(traffic(spark, data_dir)).where(F.col("device").isin(DEVICES))
    grid = clean.groupBy("site", "month").pivot("device", DEVICES).agg(F.sum("sessions"))
    return grid.select(
        "site", "month", *[F.col(d).cast("bigint").alias(d.lower()) for d in DEVICES]
    )


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_CLEAN_SQL = r"""
c0 AS (SELECT site, device, regexp_replace(month, '^\s+|\s+$', '', 'g') AS m, sessions, select_page, checkout_page,
              conversion_rate FROM session_traffic
       WHERE month IS NOT NULL AND regexp_replace(month, '^\s+|\s+$', '', 'g') <> ''),
clean AS (
  SELECT site, device,
         CASE WHEN regexp_full_match(m, '[0-9]{4}-?[0-9]{2}') THEN substr(m, 1, 4) || '-' || substr(m, -2) END AS month,
         coalesce(CASE WHEN regexp_full_match(trim(replace(sessions, ',', '')), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(replace(sessions, ',', '')) AS BIGINT) END, 0) AS sessions,
         coalesce(CASE WHEN regexp_full_match(trim(replace(select_page, ',', '')), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(replace(select_page, ',', '')) AS BIGINT) END, 0) AS select_page,
         coalesce(CASE WHEN regexp_full_match(trim(replace(checkout_page, ',', '')), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(replace(checkout_page, ',', '')) AS BIGINT) END, 0) AS checkout_page,
         CASE WHEN regexp_full_match(trim(regexp_replace(conversion_rate, '%+$', '')),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(regexp_replace(conversion_rate, '%+$', '')) AS DOUBLE) END AS conversion_rate
  FROM c0)
"""

SESSION_FUNNEL_REPORT_SQL = f"""
WITH {_CLEAN_SQL},
f AS (SELECT *, sessions * conversion_rate / 100 AS paid FROM clean),
g AS (SELECT *, CASE WHEN checkout_page = 0 OR paid IS NULL THEN 0.0 ELSE paid / checkout_page * 100 END AS completion
      FROM f)
SELECT site, device, month, sessions, select_page, checkout_page, conversion_rate, paid, completion,
       avg(conversion_rate) OVER (PARTITION BY site, month) AS baseline_conversion,
       avg(completion) OVER (PARTITION BY site, month) AS baseline_completion
FROM g
"""

SESSION_DEVICE_GRID_SQL = f"""
WITH {_CLEAN_SQL}
SELECT site, month,
       sum(sessions) FILTER (WHERE device = 'Desktop') AS desktop,
       sum(sessions) FILTER (WHERE device = 'Mobile') AS mobile,
       sum(sessions) FILTER (WHERE device = 'Tablet') AS tablet
FROM clean WHERE device IN ('Desktop', 'Mobile', 'Tablet') GROUP BY site, month
"""
