"""Streaming jobs: restart from the checkpoint without loss or duplicates."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.plans import corpus, forum, prices
from tablewright.streaming import hourly_stream, keyword_stream, price_upsert
from tablewright.streaming.runner import run_until_drained, write_batches

from .conftest import data_root
from .oracle import diff_rows, spark_rows


def write_part(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_keyword_stream_restarts_without_loss_or_duplicates(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    pages = spark.read.parquet(os.path.join(data_dir, "wiki_pages.parquet"))
    base = tempfile.mkdtemp(prefix="run-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    bucket = F.abs(F.hash("file_name")) % 3
    write_part(pages.where(bucket == 0), source, "a")
    write_part(pages.where(bucket == 1), source, "b")
    run_until_drained(keyword_stream.start_keyword_stream(spark, f"{source}/*", out, ckpt, "ere", max_files_per_trigger=1))
    write_part(pages.where(bucket == 2), source, "c")
    run_until_drained(keyword_stream.start_keyword_stream(spark, f"{source}/*", out, ckpt, "ere"))
    want = spark_rows(corpus.corpus_keyword_context(spark, data_dir, "ere"))
    assert diff_rows(spark_rows(keyword_stream.read_report(spark, out)), want) is None


def test_hourly_stream_counts_late_repeats_once(spark):
    data_dir = os.path.join(data_root(), "odd")
    posts = spark.read.parquet(os.path.join(data_dir, "forum_posts.parquet"))
    base = tempfile.mkdtemp(prefix="run-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    early = posts.where(F.col("post_id") % 2 == 0)
    write_part(early, source, "a")
    run_until_drained(hourly_stream.start_hourly_stream(spark, f"{source}/*", out, ckpt))
    # The rest arrives later, together with repeats of posts already counted.
    write_part(posts.where(F.col("post_id") % 2 == 1).unionByName(early.limit(200)), source, "b")
    run_until_drained(hourly_stream.start_hourly_stream(spark, f"{source}/*", out, ckpt))
    typed = forum.typed_posts(posts).where(F.col("created").isNotNull())
    want = typed.groupBy(F.date_trunc("hour", "created").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("num_comments").cast("bigint").alias("comments"),
        F.count_if(F.col("post_type") == "ask").alias("ask_posts"),
    )
    assert diff_rows(spark_rows(hourly_stream.read_hourly(spark, out)), spark_rows(want)) is None


def test_price_upsert_merges_late_corrections(spark):
    data_dir = os.path.join(data_root(), "odd")
    raw = prices.read_price_bars(spark, data_dir)
    base = tempfile.mkdtemp(prefix="run-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    newest = F.max("captured_at").over(Window.partitionBy("ticker", "trade_date"))
    tagged = raw.withColumn("_latest", F.col("captured_at") == newest)
    # Latest captures arrive first, older captures of the same days arrive afterwards.
    write_part(tagged.where("_latest").drop("_latest"), source, "a")
    run_until_drained(price_upsert.start_price_upsert(spark, f"{source}/*", out, ckpt))
    write_part(tagged.where("NOT _latest").drop("_latest"), source, "b")
    run_until_drained(price_upsert.start_price_upsert(spark, f"{source}/*", out, ckpt))
    want = spark_rows(prices.latest_bars(raw))
    assert diff_rows(spark_rows(price_upsert.read_price_table(spark, out)), want) is None


def test_replaying_an_upsert_batch_changes_nothing(spark):
    raw = prices.read_price_bars(spark, os.path.join(data_root(), "odd"))
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    write = write_batches(table, price_upsert.latest_captures)
    write(raw.where(F.col("volume") % 2 == 0), 0)
    write(raw, 1)
    once = spark_rows(price_upsert.read_price_table(spark, table))
    write(raw, 1)
    assert diff_rows(spark_rows(price_upsert.read_price_table(spark, table)), once) is None
    assert diff_rows(once, spark_rows(prices.latest_bars(raw))) is None


def test_replaying_an_hourly_batch_changes_nothing(spark):
    posts = spark.read.parquet(os.path.join(data_root(), "odd", "forum_posts.parquet"))
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "hours")
    write = write_batches(table)
    counts = hourly_stream.hourly_counts(posts)
    write(counts.where(F.hour("window_start") < 12).withColumn("posts", F.lit(0).cast("bigint")), 0)
    write(counts, 1)
    once = spark_rows(hourly_stream.read_hourly(spark, table))
    write(counts, 1)
    assert diff_rows(spark_rows(hourly_stream.read_hourly(spark, table)), once) is None
    assert diff_rows(once, spark_rows(counts)) is None


def test_a_batch_that_stops_half_way_is_replayed_in_full(spark):
    raw = prices.read_price_bars(spark, os.path.join(data_root(), "odd"))
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    write = write_batches(table, price_upsert.latest_captures)
    write(raw.where(F.col("ticker") < "M"), 0)
    before = spark_rows(price_upsert.read_price_table(spark, table))
    late = raw.where(F.col("ticker") >= "M")
    with pytest.raises(Exception, match="made to fail"):
        write(late.withColumn("volume", F.when(F.col("ticker") > "S", F.raise_error("made to fail")).otherwise(F.col("volume"))), 1)
    assert diff_rows(spark_rows(price_upsert.read_price_table(spark, table)), before) is None
    write(late, 1)
    assert diff_rows(spark_rows(price_upsert.read_price_table(spark, table)), spark_rows(prices.latest_bars(raw))) is None
