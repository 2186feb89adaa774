"""News forum posts: typed load, post types and engagement by hour.

Repeated rows share a ``post_id`` and are identical, so every analysis first
keeps one row per post.  Because copies are identical, a DISTINCT over just
the columns a query needs (the id among them) keeps one row per post; it
runs as a hash aggregate whose map-side partial aggregation collapses a post
repeated many times inside each task before the shuffle, and the scan reads
only those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_us_timestamp
from ..operators import sequence
from ..operators.ranking import top_k
from ..operators.shares import frequency_table
from ..session import fresh_dir
from ..sources.tables import read_table

POST_COLUMNS = ["post_id", "title", "url", "num_points", "num_comments", "author", "created_at"]
# The posts with the most comments first.
MOST_DISCUSSED = {"num_comments": "desc", "post_id": "asc"}


def post_type(title: Column) -> Column:
    """'ask' or 'show' by the lower-cased, untrimmed title's prefix, else 'other'."""
    low = F.lower(title)
    return (
        F.when(low.startswith("ask hn"), F.lit("ask"))
        .when(low.startswith("show hn"), F.lit("show"))
        .otherwise(F.lit("other"))
    )


def unique_posts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per post, keeping ``columns`` (all by default) plus the id."""
    wanted = ["post_id"] + [c for c in (columns or raw.columns) if c != "post_id"]
    return raw.select(*wanted).distinct()


def typed_posts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Unique posts with ``created`` (timestamp_ntz or NULL) and ``post_type``."""
    out = unique_posts(raw, columns)
    if "created_at" in out.columns:
        out = out.withColumn("created", parse_us_timestamp(F.col("created_at")))
    if "title" in out.columns:
        out = out.withColumn("post_type", post_type(F.col("title")))
    return out


def posts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return typed_posts(read_table(spark, data_dir, "forum_posts"), columns)


def dated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose creation time parses, with the time as a timestamp."""
    typed = posts(spark, data_dir).where(F.col("created").isNotNull())
    return typed.select(
        "post_id", "title", "url", "num_points", "num_comments", "author",
        F.col("created").alias("created_at"), "post_type",
    )


def forum_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts set aside because their creation time does not parse, raw values kept."""
    return posts(spark, data_dir).where(F.col("created").isNull()).select(*POST_COLUMNS)


def slice_rows(
    spark: SparkSession, data_dir: str, order: dict[str, str] = MOST_DISCUSSED, start: int = 0, end: int | None = None
) -> DataFrame:
    """Raw posts from position ``start`` up to ``end``, to look at the head, the tail or a stretch.

    ``order`` maps columns to 'asc' or 'desc'; NULL comes last either way.
    """
    by = [F.col(c).desc_nulls_last() if way == "desc" else F.col(c).asc_nulls_last() for c, way in order.items()]
    return sequence.slice_rows(read_table(spark, data_dir, "forum_posts").select(*POST_COLUMNS), by, start, end)


def write_posts_table(spark: SparkSession, data_dir: str, path: str, quarantine_path: str) -> None:
    """Write the typed posts and the quarantined raw rows as two Parquet tables."""
    dated_posts(spark, data_dir).write.mode("errorifexists").parquet(path)
    forum_quarantine(spark, data_dir).write.mode("errorifexists").parquet(quarantine_path)


def forum_posts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed posts, and those without a readable time beside them; return the typed ones as stored."""
    path = fresh_dir(spark, "posts")
    write_posts_table(spark, data_dir, f"{path}/typed", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/typed")


def post_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, comments and comments per post for each post type."""
    return posts(spark, data_dir, ["title", "num_comments"]).groupBy("post_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("num_comments").cast("bigint").alias("comments"),
        F.avg("num_comments").alias("avg_comments"),
    )


def hourly(typed: DataFrame) -> DataFrame:
    asks = typed.where((F.col("post_type") == "ask") & F.col("created").isNotNull())
    return asks.groupBy(F.hour("created").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("num_comments").cast("bigint").alias("comments"),
    ).withColumn("avg_comments", F.col("comments") / F.col("posts"))


def ask_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ask posts and their comments per hour of creation."""
    return hourly(posts(spark, data_dir, ["title", "num_comments", "created_at"]))


def forum_engagement_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k hours at which ask posts draw the most comments per post."""
    per_hour = hourly(posts(spark, data_dir, ["title", "num_comments", "created_at"]))
    best = top_k(per_hour, [F.col("avg_comments").desc(), F.col("hour").desc()], k, "position")
    return best.select(
        F.col("position").cast("int").alias("position"),
        F.format_string("%02d:00", F.col("hour")).alias("hour_label"),
        F.round("avg_comments", 2).alias("avg_comments"),
        "posts",
    )


def forum_daily_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of posts per creation day; unreadable times form their own group."""
    return frequency_table(posts(spark, data_dir, ["created_at"]), [F.to_date("created").alias("day")], count_name="posts")


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_POSTS_SQL = r"""
u AS (SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY post_id) = 1),
p AS (SELECT *,
        CASE WHEN regexp_full_match(created_at, '\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\s*')
             THEN try_strptime(trim(created_at), '%m/%d/%Y %H:%M') END AS created,
        CASE WHEN starts_with(lower(title), 'ask hn') THEN 'ask'
             WHEN starts_with(lower(title), 'show hn') THEN 'show' ELSE 'other' END AS post_type
      FROM u)
"""

FORUM_POSTS_LOAD_SQL = f"""
WITH {_POSTS_SQL}
SELECT post_id, title, url, num_points, num_comments, author, created AS created_at, post_type
FROM p WHERE created IS NOT NULL
"""

POST_TYPE_STATS_SQL = f"""
WITH {_POSTS_SQL}
SELECT post_type, count(*) AS posts, sum(num_comments) AS comments, avg(num_comments) AS avg_comments
FROM p GROUP BY post_type
"""

_HOURLY_SQL = """
h AS (SELECT CAST(hour(created) AS INTEGER) AS hour, count(*) AS posts, sum(num_comments) AS comments,
             sum(num_comments) / count(*) AS avg_comments
      FROM p WHERE post_type = 'ask' AND created IS NOT NULL GROUP BY 1)
"""

ASK_HOURLY_ENGAGEMENT_SQL = f"WITH {_POSTS_SQL}, {_HOURLY_SQL} SELECT * FROM h"

FORUM_ENGAGEMENT_REPORT_SQL = f"""
WITH {_POSTS_SQL}, {_HOURLY_SQL},
r AS (SELECT row_number() OVER (ORDER BY avg_comments DESC, hour DESC) AS position, * FROM h)
SELECT CAST(position AS INTEGER) AS position, lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS hour_label,
       round(avg_comments, 2) AS avg_comments, posts
FROM r WHERE position <= 5
"""

FORUM_DAILY_DISTRIBUTION_SQL = f"""
WITH {_POSTS_SQL}
SELECT CAST(created AS DATE) AS day, count(*) AS posts, count(*) * 1.0 / (SELECT count(*) FROM p) AS share
FROM p GROUP BY 1
"""

SLICE_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY num_comments DESC NULLS LAST, post_id ASC NULLS LAST) - 1 AS position,
       post_id, title, url, num_points, num_comments, author, created_at
FROM forum_posts
"""
