"""Used-car classified ads: cleaning, brand report and distributions.

Cleaning turns decorated text into numbers (``$5,000`` and ``150,000km``),
drops columns that carry no information and removes implausible rows.  The
brand report's shares are taken after filtering, so the filters run first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import clean_number
from ..operators.distribution import histogram, pair_relationships
from ..operators.profiling import describe_categorical, describe_numeric, string_columns
from ..operators.shares import frequency_table
from ..session import fresh_dir
from ..sources.tables import read_table

DROPPED = ["num_photos", "seller", "offer_type"]
CLEAN_COLUMNS = [
    "date_crawled", "name", "price", "ab_test", "vehicle_type", "registration_year", "gearbox", "power_ps",
    "model", "odometer_km", "registration_month", "fuel_type", "brand", "unrepaired_damage", "ad_created",
    "postal_code", "last_seen",
]
NUMERIC_COLUMNS = ["price", "registration_year", "power_ps", "odometer_km", "registration_month", "postal_code"]
PAIR_COLUMNS = ["price", "odometer_km", "registration_year", "power_ps"]
PRICE_RANGE = (1, 351_000)
YEAR_RANGE = (1900, 2016)
CUTOFF_YEAR, CUTOFF_MONTH = 2016, 4


def ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_ads")


def typed_ads(raw: DataFrame) -> DataFrame:
    """Numeric price and odometer_km; unused columns dropped; nothing filtered.

    A price or odometer reading that is not an integer after removing '$',
    ',' and 'km' stops the job.  The price depends on the odometer's check, so
    that a filter on prices cannot skip it.
    """
    odometer = clean_number(F.col("odometer"), [",", "km"], "odometer")
    price = clean_number(F.col("price"), [",", "$"], "price")
    checked = F.when(F.col("odometer").isNull() | odometer.isNotNull(), price)
    return raw.drop(*DROPPED).withColumns({"price": checked, "odometer_km": odometer}).select(*CLEAN_COLUMNS)


def in_price_range() -> Column:
    return F.col("price").between(*PRICE_RANGE)


def in_year_range() -> Column:
    return F.col("registration_year").between(*YEAR_RANGE)


def not_after_cutoff() -> Column:
    """Drop ads registered in the cut-off year after its month; a NULL month stays."""
    return ~F.coalesce(
        (F.col("registration_year") == CUTOFF_YEAR) & (F.col("registration_month") > CUTOFF_MONTH), F.lit(False)
    )


def clean_ads(raw: DataFrame) -> DataFrame:
    """Plausible ads.  The price comes first in one condition, so no other filter spares an ad the checks."""
    return typed_ads(raw).where(F.when(in_price_range(), in_year_range() & not_after_cutoff()))


def write_clean_ads(spark: SparkSession, data_dir: str, path: str) -> None:
    clean_ads(ads(spark, data_dir)).write.mode("errorifexists").parquet(path)


def car_ads_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ads table (repeated ads stay repeated) and return it as stored."""
    path = fresh_dir(spark, "clean-ads")
    write_clean_ads(spark, data_dir, path)
    return spark.read.parquet(path)


def clean_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning filter, in order."""
    typed = typed_ads(ads(spark, data_dir))
    return typed.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(in_price_range()).alias("after_price"),
        F.count_if(in_price_range() & in_year_range()).alias("after_year"),
        F.count_if(in_price_range() & in_year_range() & not_after_cutoff()).alias("after_cutoff"),
    )


def brand_shares(clean: DataFrame) -> DataFrame:
    """Share of kept ads per brand, every brand."""
    return frequency_table(clean, ["brand"], count_name="ads", share_name="share")


def car_brand_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned ads for every brand, before the dominance threshold."""
    return brand_shares(clean_ads(ads(spark, data_dir)))


def vehicle_brand_report(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Mean price and mileage (truncated) of brands holding more than ``min_share``."""
    means = [F.avg("price").cast("bigint").alias("mean_price"), F.avg("odometer_km").cast("bigint").alias("mean_mileage")]
    brands = frequency_table(clean_ads(ads(spark, data_dir)), ["brand"], also=means)
    return brands.where(F.col("share") > min_share).select("brand", "share", "mean_price", "mean_mileage")


def car_registration_year_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned ads per registration year."""
    return frequency_table(clean_ads(ads(spark, data_dir)), ["registration_year"], count_name="ads")


def car_crawl_day_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all raw ads per crawl day (NULL dates are their own day)."""
    raw = ads(spark, data_dir)
    return frequency_table(raw, [F.substring("date_crawled", 1, 10).alias("day")], count_name="ads")


def car_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of every numeric column of the cleaned ads."""
    return describe_numeric(clean_ads(ads(spark, data_dir)), NUMERIC_COLUMNS)


def car_numeric_describe_approx(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    """The same summary with sketched quartiles (rank error at most ``rank_error``)."""
    return describe_numeric(clean_ads(ads(spark, data_dir)), NUMERIC_COLUMNS, approx_rank_error=rank_error)


def car_categorical_describe(spark: SparkSession, data_dir: str, threshold: float = 0.99) -> DataFrame:
    """Filled, distinct, most common value and near-constant flag of each raw text column."""
    raw = ads(spark, data_dir)
    return describe_categorical(raw, string_columns(raw), threshold)


def car_price_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10, lo: float = 0.0, hi: float = 50_000.0
) -> DataFrame:
    """Equal-width histogram of cleaned prices; empty bins kept."""
    return histogram(clean_ads(ads(spark, data_dir)), "price", bins, lo, hi)


def car_pair_relationships(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Joint bin counts and correlation of each pair of numeric ad columns."""
    return pair_relationships(clean_ads(ads(spark, data_dir)), PAIR_COLUMNS, bins).select(
        "col_a", "col_b", "bin_a", "bin_b", "n", "corr"
    )


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_CLEAN_SQL = """
typed AS (
  SELECT date_crawled, name,
         TRY_CAST(replace(replace(price, ',', ''), '$', '') AS BIGINT) AS price,
         ab_test, vehicle_type, registration_year, gearbox, power_ps, model,
         CAST(replace(replace(odometer, ',', ''), 'km', '') AS BIGINT) AS odometer_km,
         registration_month, fuel_type, brand, unrepaired_damage, ad_created, postal_code, last_seen
  FROM car_ads),
clean AS (
  SELECT * FROM typed
  WHERE price BETWEEN 1 AND 351000 AND registration_year BETWEEN 1900 AND 2016
    AND NOT coalesce(registration_year = 2016 AND registration_month > 4, false))
"""

CAR_ADS_CLEAN_SQL = f"WITH {_CLEAN_SQL} SELECT * FROM clean"

VEHICLE_BRAND_REPORT_SQL = f"""
WITH {_CLEAN_SQL},
b AS (SELECT brand, count(*) * 1.0 / (SELECT count(*) FROM clean) AS share,
             CAST(trunc(avg(price)) AS BIGINT) AS mean_price, CAST(trunc(avg(odometer_km)) AS BIGINT) AS mean_mileage
      FROM clean GROUP BY brand)
SELECT * FROM b WHERE share > 0.05
"""

CAR_REGISTRATION_YEAR_SHARES_SQL = f"""
WITH {_CLEAN_SQL}
SELECT registration_year, count(*) AS ads, count(*) * 1.0 / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY registration_year
"""

CAR_CRAWL_DAY_SHARES_SQL = """
SELECT substring(date_crawled, 1, 10) AS day, count(*) AS ads,
       count(*) * 1.0 / (SELECT count(*) FROM car_ads) AS share
FROM car_ads GROUP BY substring(date_crawled, 1, 10)
"""

_DESCRIBE_ONE = """
SELECT '{c}' AS "column", count({c}) AS "count", avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM clean
"""

CAR_NUMERIC_DESCRIBE_SQL = f"WITH {_CLEAN_SQL} " + " UNION ALL ".join(
    _DESCRIBE_ONE.format(c=c) for c in NUMERIC_COLUMNS
)

_CAT_ONE = """
SELECT '{c}' AS "column", (SELECT count({c}) FROM car_ads) AS "count",
       (SELECT count(DISTINCT {c}) FROM car_ads) AS "distinct",
       (SELECT {c} FROM car_ads WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       coalesce((SELECT count(*) FROM car_ads WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1), 0)
         AS freq
"""

CAR_CATEGORICAL_DESCRIBE_SQL = (
    'SELECT "column", "count", "distinct", top, freq, "count" > 0 AND freq >= 0.99 * "count" AS near_constant FROM ('

    + " UNION ALL ".join(
        _CAT_ONE.format(c=c)
        for c in ["date_crawled", "name", "seller", "offer_type", "price", "ab_test", "vehicle_type", "gearbox",
                  "model", "odometer", "fuel_type", "brand", "unrepaired_damage", "ad_created", "last_seen"]
    )
    + ")"
)

CAR_PRICE_HISTOGRAM_SQL = f"""
WITH {_CLEAN_SQL},
b AS (SELECT CASE WHEN price = 50000 THEN 9 ELSE CAST(floor(price / 5000.0) AS INTEGER) END AS bin, count(*) AS n
      FROM clean WHERE price BETWEEN 0 AND 50000 GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT bins.bin, bins.bin * 5000.0 AS bin_lo, (bins.bin + 1) * 5000.0 AS bin_hi, coalesce(b.n, 0) AS n
FROM bins LEFT JOIN b ON b.bin = bins.bin
"""

_PAIR_ONE = """
SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b
FROM clean WHERE {a} IS NOT NULL AND {b} IS NOT NULL
"""

CAR_PAIR_RELATIONSHIPS_SQL = (
    f"WITH {_CLEAN_SQL}, long AS ("
    + " UNION ALL ".join(
        _PAIR_ONE.format(a=a, b=b) for i, a in enumerate(PAIR_COLUMNS) for b in PAIR_COLUMNS[i + 1:]
    )
    + """),
st AS (SELECT col_a, col_b, min(a) AS min_a, max(a) AS max_a, min(b) AS min_b, max(b) AS max_b,
              CASE WHEN min(a) = max(a) OR min(b) = max(b) THEN NULL ELSE corr(a, b) END AS corr
       FROM long GROUP BY col_a, col_b),
binned AS (
  SELECT l.col_a, l.col_b,
         CAST(CASE WHEN max_a = min_a THEN 0 ELSE least(floor((a - min_a) / ((max_a - min_a) / 10)), 9) END AS INTEGER)
           AS bin_a,
         CAST(CASE WHEN max_b = min_b THEN 0 ELSE least(floor((b - min_b) / ((max_b - min_b) / 10)), 9) END AS INTEGER)
           AS bin_b
  FROM long l JOIN st ON l.col_a = st.col_a AND l.col_b = st.col_b)
SELECT binned.col_a, binned.col_b, bin_a, bin_b, count(*) AS n, any_value(st.corr) AS corr
FROM binned JOIN st ON binned.col_a = st.col_a AND binned.col_b = st.col_b
GROUP BY binned.col_a, binned.col_b, bin_a, bin_b
"""
)

CAR_BRAND_SHARES_SQL = f"""
WITH {_CLEAN_SQL}
SELECT brand, count(*) AS ads, count(*) * 1.0 / (SELECT count(*) FROM clean) AS share FROM clean GROUP BY brand
"""

CLEAN_STEP_COUNTS_SQL = f"""
WITH {_CLEAN_SQL.split("clean AS")[0].rstrip().rstrip(",")}
SELECT count(*) AS input,
       count(*) FILTER (WHERE price BETWEEN 1 AND 351000) AS after_price,
       count(*) FILTER (WHERE price BETWEEN 1 AND 351000 AND registration_year BETWEEN 1900 AND 2016) AS after_year,
       count(*) FILTER (WHERE price BETWEEN 1 AND 351000 AND registration_year BETWEEN 1900 AND 2016
                        AND NOT coalesce(registration_year = 2016 AND registration_month > 4, false)) AS after_cutoff
FROM typed
"""
