"""App market queries on a few rows made up for the test."""

import tempfile

import pytest

from tablewright.plans import apps

COLUMNS = "app string, category string, reviews string, installs string, price string, genres string"
MADE_UP = [
    ("Chat", "SOCIAL", "10", "1,000,000,000+", "0", "Social"),
    ("Chat", "SOCIAL", "30", "1,000,000,000+", "0", "Social"),
    ("Talk", "SOCIAL", "5", "100,000,000+", "0", "Social"),
    ("Draw", "ART", "2", "50,000,000+", "0", "Art;Creativity"),
    ("Sketch", "ART", "4", "500,000,000+", "4.99", "Art"),
    ("Blank", "ART", "7", "1,000+", "0", None),
    ("Shifted", "ART", "3.0M", "1,000+", "0", "Art"),
]


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(MADE_UP, COLUMNS).write.parquet(f"{folder}/play_apps.parquet")
    return folder


def test_mean_ratings_per_genre(spark, data_dir):
    rows = {tuple(r) for r in apps.app_genre_ratings(spark, data_dir).collect()}
    assert rows == {("Social", 2, 17.5), ("Art;Creativity", 1, 2.0), (None, 1, 7.0)}


def test_apps_in_the_top_install_tiers(spark, data_dir):
    rows = {tuple(r) for r in apps.top_install_tier_apps(spark, data_dir).collect()}
    assert rows == {("Chat", "SOCIAL", "1,000,000,000+"), ("Talk", "SOCIAL", "100,000,000+")}
    some = apps.top_install_tier_apps(spark, data_dir, min_installs=1000, category="ART")
    assert {r["app"] for r in some.collect()} == {"Draw", "Blank"}


def test_a_line_with_very_many_matches(spark):
    from tablewright.operators.search import occurrences

    line = spark.range(1).selectExpr("'f' AS file", "0 AS line_no", "repeat('aba ', 30000) AS line")
    offsets = sorted(r["offset"] for r in occurrences(line, "ABA").select("offset").collect())
    assert offsets == list(range(0, 120_000, 4))
