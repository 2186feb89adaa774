"""Small hand-built inputs for the cases where the semantics are easy to get wrong."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tablewright.functions.stats import chi_square_sf_3df
from tablewright.functions.text import non_ascii_count
from tablewright.operators import lookup
from tablewright.operators.distribution import histogram
from tablewright.operators.profiling import describe_numeric
from tablewright.operators.search import grep_pages, occurrences, page_lines
from tablewright.plans import apps, prices, reads, sessions, stores


def pages_of(spark, *texts):
    return spark.createDataFrame([(f"p{i}.html", t) for i, t in enumerate(texts)], "file_name string, html string")


def test_grep_modes_and_overlapping_offsets(spark):
    pages = pages_of(spark, "Data data\na metadata\nnone\nDATA\n")
    exact = grep_pages(pages, "data").collect()
    caseless = grep_pages(pages, "data", caseless=True).collect()
    assert exact[0]["line_numbers"] == [0, 1]
    assert caseless[0]["line_numbers"] == [0, 1, 3]
    found = sorted((r["line_no"], r["offset"]) for r in occurrences(page_lines(pages), "data").collect())
    assert found == [(0, 0), (0, 5), (1, 6), (3, 0)]


def test_overlapping_needle(spark):
    found = occurrences(page_lines(pages_of(spark, "aaaa")), "aa").collect()
    assert sorted(r["offset"] for r in found) == [0, 1, 2]


def test_line_splitting_rules(spark):
    pages = pages_of(spark, "a\r\nb\rc\n\nd\n", "", "no break", "x\n")
    lines = {(r["file"], r["line_no"]): r["line"] for r in page_lines(pages).collect()}
    assert [lines[("p0.html", i)] for i in range(5)] == ["a", "b", "c", "", "d"]
    assert ("p0.html", 5) not in lines
    assert not any(f == "p1.html" for f, _ in lines)
    assert lines[("p2.html", 0)] == "no break"
    assert ("p3.html", 1) not in lines


def test_offsets_survive_letters_whose_lower_case_grows(spark):
    # Dotted capital I lower-cases to two characters under full Unicode rules.
    pages = pages_of(spark, "İİ DATA")
    found = occurrences(page_lines(pages), "data").collect()
    assert [r["offset"] for r in found] == [3]


def test_regex_characters_in_needle_are_literal(spark):
    pages = pages_of(spark, "a.b a*b a.b")
    found = occurrences(page_lines(pages), "a.b").collect()
    assert sorted(r["offset"] for r in found) == [0, 8]


def catalogue_items(spark):
    return spark.createDataFrame(
        [(1, "a", 100), (2, "b", 250), (3, "c", 250), (4, "d", 400)], "item_id long, p_name string, price_cents long"
    )


def test_exact_spend(spark):
    got = {r["target_cents"]: r for r in lookup.exact_spend(catalogue_items(spark), spark, 100, 500, 1).collect()}
    assert (got[250]["kind"], got[250]["item_a"], got[250]["item_b"]) == ("single", 2, None)
    assert (got[200]["kind"], got[200]["item_a"], got[200]["item_b"]) == ("pair", 1, 1)
    assert (got[500]["kind"], got[500]["price_a"], got[500]["price_b"]) == ("pair", 100, 400)
    assert (got[123]["kind"], got[123]["item_a"]) == ("none", None)


def test_next_price_above_and_position(spark):
    items = catalogue_items(spark)
    got = {r["target_cents"]: r for r in lookup.next_price_above(items, spark, 99, 400, 1).collect()}
    assert (got[99]["price_cents"], got[99]["position"], got[99]["item_id"]) == (100, 0, 1)
    assert (got[250]["price_cents"], got[250]["position"]) == (400, 3)
    assert got[400]["price_cents"] is None and got[400]["position"] is None
    pos = {r["target_cents"]: r for r in lookup.price_positions(items, spark, 99, 400, 1).collect()}
    assert (pos[250]["item_id"], pos[250]["position"]) == (2, 1)
    assert pos[101]["item_id"] is None


def test_new_customer_share_example(spark):
    pay = spark.createDataFrame(
        [(1, 1, 201601, 10.0), (2, 1, 201602, 10.0), (3, 1, 201602, 20.0), (4, 2, 201602, 10.0), (5, 2, 201603, 5.0)],
        "o_orderkey long, o_custkey long, year_month int, amount double",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = {r["year_month"]: r for r in stores.new_customer_share_by_month(pay).collect()}
    assert float(got[201601]["new_pct"]) == 100 and float(got[201601]["new_total_pct"]) == 100.0
    assert float(got[201602]["new_pct"]) == 33 and float(got[201602]["new_total_pct"]) == 25.0
    assert 201603 not in got


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 2.0, 9.9, 10.0, 10.1]], "v double")
    assert [r["n"] for r in histogram(df, "v", 5, 0.0, 10.0).orderBy("bin").collect()] == [1, 1, 0, 0, 2]


def bar(ticker, day, close, volume=1):
    return (ticker, day, close, close, close, close, close, volume, datetime.datetime(2030, 1, 1))


def bars_df(spark, rows):
    return spark.createDataFrame(rows, prices.PRICE_SCHEMA)


def test_holding_return_example(spark):
    rows = bars_df(spark, [bar("AAA", datetime.date(2020, 1, 1), 100.0), bar("AAA", datetime.date(2022, 1, 1), 121.0)])
    r = prices.holding_returns_of(rows).collect()[0]
    assert math.isclose(r["total_return"], 0.21)
    assert math.isclose(r["years"] * 365.25, 731)
    assert abs(r["annualised"] - 0.09993) < 1e-5


def test_volume_leader_ties_go_to_greater_ticker(spark):
    d = datetime.date(2024, 1, 2)
    rows = bars_df(spark, [bar("AAA", d, 1.0, 10), bar("BBB", d, 1.0, 10)])
    assert [r["ticker"] for r in prices.volume_leaders(rows).collect()] == ["BBB"]


def test_returns_skip_gaps_and_zero_base(spark):
    rows = bars_df(spark, [bar("A", datetime.date(2024, 1, 1), 0.0), bar("A", datetime.date(2024, 1, 5), 2.0),
                           bar("A", datetime.date(2024, 1, 9), 3.0)])
    got = [r["daily_return"] for r in prices.returns_of(rows).orderBy("trade_date").collect()]
    assert got[0] is None and got[1] is None and math.isclose(got[2], 0.5)


def test_latest_capture_wins(spark):
    d = datetime.date(2024, 1, 2)
    early = ("A", d, 1.0, 1.0, 1.0, 1.0, 1.0, 5, datetime.datetime(2024, 1, 3))
    late = ("A", d, 2.0, 2.0, 2.0, 2.0, 2.0, 6, datetime.datetime(2024, 2, 3))
    got = prices.latest_bars(bars_df(spark, [late, early, early])).collect()
    assert len(got) == 1 and got[0]["close"] == 2.0


def test_non_ascii_limit(spark):
    df = spark.createDataFrame([("app \U0001F600\U0001F600\U0001F600",), ("app \U0001F600\U0001F600\U0001F600\U0001F600",)], "app string")
    assert [r[0] for r in df.select(non_ascii_count(F.col("app"))).collect()] == [3, 4]


def test_funnel_example(spark):
    clean = spark.createDataFrame(
        [("s", "Desktop", "2018-01", 2000, 0, 200, 2.5), ("s", "Mobile", "2018-01", 2000, 0, 0, 2.5)],
        "site string, device string, month string, sessions long, select_page long, checkout_page long, conversion_rate double",
    )
    got = {r["device"]: r for r in sessions.funnel(clean).collect()}
    assert got["Desktop"]["paid"] == 50 and got["Desktop"]["completion"] == 25
    assert got["Mobile"]["completion"] == 0
    assert got["Mobile"]["baseline_completion"] == 12.5


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 10]], "v int")
    r = describe_numeric(df, ["v"]).collect()[0]
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)


@pytest.mark.parametrize("counts,chi,p", [((30, 20, 25, 25), 2.0, 0.5724), ((40, 10, 30, 20), 20.0, 0.00017)])
def test_chi_square(spark, counts, chi, p):
    df = spark.createDataFrame([counts], "a long, t long, c long, g long")
    r = reads.composition_test(df).withColumn("p", chi_square_sf_3df(F.col("chi_square"))).collect()[0]
    assert math.isclose(r["chi_square"], chi)
    assert abs(r["p"] - p) / p < 2e-3


def test_snapshot_ties_prefer_smaller_category(spark):
    cols = "app string, category string, rating string, reviews string, size string, installs string, type string, price string, content_rating string, genres string, last_updated string, current_ver string, android_ver string"
    rows = [
        ("X", "GAME", None, "9", None, "1,000+", "Free", "0", None, "Game", None, None, None),
        ("X", "ART", None, "9", None, "5,000+", "Free", "0", None, "Art", None, None, None),
        ("X", "ART", None, "5", None, "100+", "Free", "0", None, "Art", None, None, None),
        ("Y", "1.9", None, "19", None, "Free", "0", "Everyone", None, None, None, None, None),
    ]
    got = apps.latest_snapshots(spark.createDataFrame(rows, cols)).collect()
    assert [(r["app"], r["category"], r["reviews"], r["installs"]) for r in got] == [("X", "ART", 9, "5,000+")]


@pytest.mark.parametrize("needle,expected", [("a", list(range(3000))), ("aa", list(range(2999)))])
def test_lines_with_very_many_occurrences(spark, needle, expected):
    pages = pages_of(spark, "b" + "a" * 3000 + "\nx aa\n")
    found = occurrences(page_lines(pages), needle).collect()
    crowded = sorted(r["offset"] for r in found if r["line_no"] == 0)
    assert crowded == [o + 1 for o in expected]
    assert sorted(r["offset"] for r in found if r["line_no"] == 1) == ([2, 3] if needle == "a" else [2])
