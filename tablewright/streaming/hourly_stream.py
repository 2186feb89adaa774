"""Posts and comments per clock hour, kept current as posts arrive late.

Repeats of a post may arrive any time apart, so de-duplication keeps every
seen ``post_id`` in state (disk-backed RocksDB state scales it), and no
watermark is set: a late post, however late, still updates its hour.  The
aggregation runs in update mode: each micro-batch carries the new totals of
the hours it changed, and readers take each hour's newest totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import parse_us_timestamp
from ..operators.latest import latest_per_key
from ..plans.forum import post_type
from ..session import fresh_dir
from ..sources.tables import table_glob
from .runner import file_stream, read_batches, run_until_drained, use_disk_backed_state, write_batches

POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("num_points", T.IntegerType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("posts", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("ask_posts", T.LongType()),
    ]
)


def hourly_counts(posts: DataFrame) -> DataFrame:
    """Distinct parsed posts per hour: posts, comments and ask posts."""
    parsed = posts.withColumn("created", parse_us_timestamp(F.col("created_at"))).where(F.col("created").isNotNull())
    unique = parsed.dropDuplicates(["post_id"])
    # From the timestamp's own parts: date_trunc would go through the session time zone.
    parts = [part("created") for part in (F.year, F.month, F.dayofmonth, F.hour)]
    hour = F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0))
    return unique.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("num_comments").cast("bigint").alias("comments"),
        F.count_if(post_type(F.col("title")) == "ask").alias("ask_posts"),
    )


def start_hourly_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    use_disk_backed_state(spark)
    counts = hourly_counts(file_stream(spark, source, POST_SCHEMA, max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_batches(output)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The current per-hour table: of every hour, the totals of the last batch that changed it."""
    return latest_per_key(read_batches(spark, table, HOURLY_SCHEMA), ["window_start"], "batch").drop("batch")


def forum_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the posts table through the hourly counts and return the final table."""
    base = fresh_dir(spark, "hourly-stream")
    query = start_hourly_stream(spark, table_glob(data_dir, "forum_posts"), f"{base}/hours", f"{base}/checkpoint")
    run_until_drained(query)
    return read_hourly(spark, f"{base}/hours")


FORUM_HOURLY_STREAM_SQL = r"""
WITH u AS (SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY post_id) = 1),
p AS (SELECT *, CASE WHEN regexp_full_match(created_at, '\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\s*')
                     THEN try_strptime(trim(created_at), '%m/%d/%Y %H:%M') END AS created FROM u)
SELECT date_trunc('hour', created) AS window_start, count(*) AS posts, sum(num_comments) AS comments,
       count(*) FILTER (WHERE starts_with(lower(title), 'ask hn')) AS ask_posts
FROM p WHERE created IS NOT NULL GROUP BY 1
"""
