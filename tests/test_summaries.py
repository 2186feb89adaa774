"""Report summaries agree with the detailed results they summarise."""

import os

import pytest
from pyspark.sql import functions as F

from tablewright.plans import apps, cars, catalogue, corpus, crime, forum, loans, prices, reads

from .conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "odd")


def test_price_summaries(spark, data_dir):
    screen = prices.price_quality_screen(spark, data_dir)
    s = prices.price_quality_summary(spark, data_dir).first()
    assert s["suspects"] == screen.where("suspect").count() and s["tickers"] == screen.count()
    days = prices.bars(spark, data_dir).select("trade_date").distinct().count()
    assert prices.volume_day_summary(spark, data_dir).first()["trading_days"] == days
    ranked = prices.top_returns(spark, data_dir)
    overlap = prices.top_returns_overlap(spark, data_dir).first()["overlap"]
    assert overlap == ranked.where("in_both").count() // 2
    means = prices.ticker_mean_close_summary(spark, data_dir).first()
    assert means["tickers"] == prices.ticker_close_stats(prices.bars(spark, data_dir)).where(
        F.col("avg_close").isNotNull()).count()
    reasons = {r["reason"]: r["count"] for r in prices.listing_reason_counts(spark, data_dir).collect()}
    assert sum(reasons.values()) == prices.ticker_listing_screen(spark, data_dir).count()


def test_corpus_and_catalogue_summaries(spark, data_dir):
    sizes = corpus.corpus_size(spark, data_dir)
    totals = corpus.corpus_size_totals(spark, data_dir).first()
    assert totals["files"] == sizes.count()
    assert totals["lines"] == sizes.agg(F.sum("n_lines")).first()[0]
    budget = catalogue.budget_summary(spark, data_dir).first()
    within = catalogue.catalogue_within_budget(spark, data_dir)
    assert budget["items"] == within.count()
    assert budget["priciest"] == within.agg(F.max("price_cents")).first()[0]


def test_cleaning_step_counts(spark, data_dir):
    steps = cars.clean_step_counts(spark, data_dir).first()
    assert steps["after_cutoff"] == cars.car_ads_clean(spark, data_dir).count()
    assert steps["input"] >= steps["after_price"] >= steps["after_year"] >= steps["after_cutoff"]
    shares = cars.car_brand_shares(spark, data_dir)
    assert abs(shares.agg(F.sum("share")).first()[0] - 1) < 1e-9
    summary = apps.snapshot_summary(spark, data_dir).first()
    assert summary["distinct_apps"] == apps.app_latest_snapshot(spark, data_dir).count()


def test_quarantines_and_codes(spark, data_dir):
    total = forum.unique_posts(spark.read.parquet(os.path.join(data_dir, "forum_posts.parquet"))).count()
    assert forum.forum_quarantine(spark, data_dir).count() + forum.forum_posts_load(spark, data_dir).count() == total
    q = crime.crime_quarantine(spark, data_dir)
    assert q.where(F.size("rules") == 0).count() == 0
    coded = loans.coded_loans(spark, data_dir)
    codes = loans.loan_category_codes(spark, data_dir)
    max_code = codes.agg(F.max("code")).first()[0]
    assert coded.where(F.col("grade").isNotNull()).where(F.col("grade").cast("int") > max_code).count() == 0
    applied = dict(loans.apply_loan_type_plan(spark, data_dir).dtypes)
    plan = {r["column"]: r["planned_type"] for r in loans.loan_type_plan(spark, data_dir).collect()}
    assert all(applied[c] == t for c, t in plan.items())


def test_confidence_summary(spark, data_dir):
    per_point = reads.score_confidence_by_point(spark, data_dir)
    s = reads.score_confidence_summary(spark, data_dir).first()
    means = [r["mean"] for r in per_point.collect()]
    assert abs(s["mean_range"] - (max(means) - min(means))) < 1e-12
