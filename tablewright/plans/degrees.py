"""Women's share of degrees by field of study: yearly shares and how they changed.

The input is a wide table with one row per school and year and one column per
field, holding women's percentage of that field's degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Fields of study by group; all others are in the group 'other'.
FIELD_GROUPS = {
    "STEM": ["psychology", "biology", "math_and_statistics", "physical_sciences", "computer_science", "engineering"],
    "liberal arts": ["foreign_languages", "english", "communications_and_journalism", "art_and_performance", "social_sciences_and_history"],
}


def field_group(field: Column) -> Column:
    group = F.lit("other")
    for name, fields in FIELD_GROUPS.items():
        group = F.when(field.isin(fields), F.lit(name)).otherwise(group)
    return group


def yearly_shares(schools: DataFrame) -> DataFrame:
    """(field, year, share): the mean percentage of all schools, to 6 places; years without any are left out.

    Repeated rows of a school and year are copies and count once.
    """
    fields = [c for c in schools.columns if c not in ("school_id", "year")]
    long = schools.dropDuplicates(["school_id", "year"]).unpivot(["year"], fields, "field", "share")
    return long.where(F.col("share").isNotNull()).groupBy("field", "year").agg(F.round(F.avg("share"), 6).alias("share"))


def degree_share_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and field: women's share, men's share, and the field's group."""
    shares = yearly_shares(read_table(spark, data_dir, "degree_shares"))
    men = F.round(100 - F.col("share"), 6).alias("men")
    return shares.select("year", "field", F.col("share").alias("women"), men, field_group(F.col("field")).alias("field_group"))


def gap_trends(shares: DataFrame) -> DataFrame:
    """Per field: its first and last share, and the year since when it has been 50 or more throughout."""
    low = F.max(F.when(F.col("share") < 50, F.col("year"))).over(Window.partitionBy("field"))
    return shares.withColumn("last_low", low).groupBy("field").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("share", "year").alias("first_share"), F.max_by("share", "year").alias("last_share"),
        F.min(F.when(F.col("last_low").isNull() | (F.col("year") > F.col("last_low")), F.col("year"))).alias("half_since"),
    )


def degree_gap_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How women's share changed in each field, and since when they have earned at least half."""
    trends = gap_trends(yearly_shares(read_table(spark, data_dir, "degree_shares")))
    return trends.select(
        "field", field_group(F.col("field")).alias("field_group"), "first_year", "last_year", "first_share", "last_share", "half_since"
    )


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_SHARES_SQL = """
shares AS (
  SELECT field, year, round(avg(share), 6) AS share
  FROM (UNPIVOT (SELECT DISTINCT * FROM degree_shares) ON COLUMNS(* EXCLUDE (school_id, year)) INTO NAME field VALUE share)
  GROUP BY field, year),
grouped AS (
  SELECT *, CASE WHEN field IN ('psychology', 'biology', 'math_and_statistics', 'physical_sciences', 'computer_science',
                                'engineering') THEN 'STEM'
                 WHEN field IN ('foreign_languages', 'english', 'communications_and_journalism', 'art_and_performance',
                                'social_sciences_and_history') THEN 'liberal arts'
                 ELSE 'other' END AS field_group
  FROM shares)
"""

DEGREE_SHARE_COMPLEMENT_SQL = f"""
WITH {_SHARES_SQL} SELECT year, field, share AS women, round(100 - share, 6) AS men, field_group FROM grouped
"""

DEGREE_GAP_TRENDS_SQL = f"""
WITH {_SHARES_SQL}
SELECT field, field_group, min(year) AS first_year, max(year) AS last_year, arg_min(share, year) AS first_share,
       arg_max(share, year) AS last_share,
       (SELECT min(g.year) FROM grouped g WHERE g.field = grouped.field
          AND NOT EXISTS (SELECT 1 FROM grouped l WHERE l.field = g.field AND l.year >= g.year AND l.share < 50)) AS half_since
FROM grouped GROUP BY field, field_group
"""
