"""Results stay whole and exact when one key holds a third of the rows."""

import datetime

from pyspark.sql import functions as F

from tablewright.operators.latest import latest_per_key
from tablewright.operators.shares import frequency_table
from tablewright.plans import crime, forum, prices, stores

N = 30_000


def test_latest_capture_with_a_hot_key(spark):
    ids = spark.range(N)
    hot = F.col("id") < N // 3
    rows = ids.select(
        F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("T"), (F.col("id") % 500).cast("string"))).alias("ticker"),
        F.when(hot, F.lit(datetime.date(2024, 1, 2))).otherwise(
            F.date_add(F.lit(datetime.date(2020, 1, 1)), (F.col("id") / 500).cast("int"))
        ).alias("trade_date"),
        *[F.col("id").cast("double").alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
        F.col("id").alias("volume"),
        F.timestamp_seconds(F.col("id")).cast("timestamp_ntz").alias("captured_at"),
    )
    latest = latest_per_key(rows, ["ticker", "trade_date"], "captured_at")
    hot_row = latest.where(F.col("ticker") == "HOT").collect()
    assert len(hot_row) == 1 and hot_row[0]["volume"] == N // 3 - 1
    assert latest.count() == rows.select("ticker", "trade_date").distinct().count()
    assert prices.quality_screen(latest).count() == 501


def test_repeated_posts_and_shares_with_a_hot_author(spark):
    posts = spark.range(N).select(
        (F.col("id") % (N // 2)).alias("post_id"),
        F.concat(F.lit("Ask HN: "), (F.col("id") % (N // 2)).cast("string")).alias("title"),
        F.lit(None).cast("string").alias("url"), F.lit(1).alias("num_points"), F.lit(2).alias("num_comments"),
        F.when((F.col("id") % (N // 2)) < N // 6, F.lit("relay")).otherwise(F.lit("other")).alias("author"),
        F.lit("1/2/2024 3:04").alias("created_at"),
    )
    unique = forum.unique_posts(posts)
    assert unique.count() == N // 2
    shares = {r["author"]: r["share"] for r in frequency_table(unique, ["author"]).collect()}
    assert abs(shares["relay"] - 1 / 3) < 1e-9


def test_constraint_counts_with_a_hot_incident_number(spark):
    rows = spark.range(N).select(
        F.when(F.col("id") < N // 3, F.lit(7)).otherwise(F.col("id")).alias("incident_number"),
        F.lit(1).alias("offense_code"), F.concat(F.lit("d"), F.col("id").cast("string")).alias("description"),
        F.lit("2016-01-01").alias("occurred_on"), F.lit("Friday").alias("day_of_the_week"),
        F.lit("42.1").alias("lat"), F.lit("-71.1").alias("long"),
    )
    checked = crime.checked_rows(rows)
    assert checked.where("duplicate_key").count() == N // 3
    assert crime.typed_incidents(checked).count() == N - N // 3


def test_profit_with_a_customer_holding_a_third_of_orders(spark):
    orders = spark.range(3000).select(
        F.col("id").alias("o_orderkey"),
        F.when(F.col("id") < 1000, F.lit(1)).otherwise(F.col("id")).cast("long").alias("o_custkey"),
    )
    lines = spark.range(N).select(
        (F.col("id") % 3000).alias("l_orderkey"), (F.col("id") % 50).alias("l_partkey"),
        F.lit(10.0).alias("l_extendedprice"), F.lit(1.0).alias("l_quantity"),
    )
    parts = spark.range(50).select(F.col("id").alias("p_partkey"), F.lit(4.0).alias("p_retailprice"))
    customers = spark.range(3000).select(
        F.col("id").alias("c_custkey"), F.concat(F.lit("c"), F.col("id").cast("string")).alias("c_name"),
        F.lit(1).alias("c_nationkey"),
    )
    nations = spark.createDataFrame([(1, "N1")], "n_nationkey int, n_name string")
    profit = {r["c_custkey"]: float(r["profit"]) for r in stores.profit_by_customer(lines, orders, customers, parts, nations).collect()}
    assert profit[1] == (N // 3) * 6.0
    assert sum(profit.values()) == N * 6.0
