"""Values that look right at a glance: line breaks at the end, huge numbers, empty counts, odd keys."""

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_iso_date
from tablewright.functions.numbers import clean_term, parse_double, parse_long
from tablewright.functions.stats import chi_square_uniform
from tablewright.plans.apps import is_malformed
from tablewright.plans.cars import typed_ads
from tablewright.streaming.hourly_stream import hourly_counts


def test_a_final_line_break_is_no_digit(spark):
    df = spark.createDataFrame([("9\n", "2020-01-02\n", "1+\n")], "n string, d string, i string")
    row = df.select(
        parse_long(F.col("n"), trim=False), parse_double(F.col("n"), trim=False), parse_iso_date(F.col("d")),
        is_malformed(F.lit("9"), F.col("i")), is_malformed(F.col("n"), F.lit("1+")),
    ).first()
    assert tuple(row) == (None, None, None, True, True)


def test_a_huge_term_is_null(spark):
    df = spark.createDataFrame([(" 36 months",), ("99999999999 months",)], "t string")
    assert [r[0] for r in df.select(clean_term(F.col("t"))).collect()] == [36, None]


def test_no_counts_deviate_by_nothing(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 3.0)], "a double, b double")
    assert [r[0] for r in df.select(chi_square_uniform([F.col("a"), F.col("b")])).collect()] == [0.0, 1.0]


def test_an_unreadable_price_stops_the_job(spark, small_dir):
    ads = spark.read.parquet(f"{small_dir}/car_ads.parquet").limit(1).withColumn("price", F.lit("$5k"))
    with pytest.raises(Exception, match="price is not an integer"):
        typed_ads(ads).collect()


def test_hours_do_not_depend_on_the_time_zone(spark):
    posts = spark.createDataFrame([(1, "t", 2, "3/13/2022 2:30")], "post_id long, title string, num_comments int, created_at string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert hourly_counts(posts).first().window_start == datetime.datetime(2022, 3, 13, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
