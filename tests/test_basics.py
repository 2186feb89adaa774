"""General operators, CSV scans and formatting on hand-built rows."""

import os
import tempfile

from pyspark.sql import functions as F

from tablewright.functions.formatting import as_currency, as_multiple, as_percent, caseless_capture, first_field, full_name
from tablewright.operators import basics
from tablewright.sources.csv import csv_scan, drop_ragged_rows, key_list_scan


def write_text(name: str, text: str, encoding: str = "utf-8") -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


def test_ragged_rows_are_dropped_under_any_projection(spark):
    path = write_text("r.csv", "a,b,c\n1,2,3\n1,2\n1,2,\n1,2,3,4\n")
    df = drop_ragged_rows(spark, path)
    assert [tuple(r) for r in df.collect()] == [("1", "2", "3"), ("1", "2", None)]
    assert df.select("a").count() == 2
    assert [r[0] for r in df.select("a").collect()] == ["1", "1"]


def test_quoted_fields_and_latin1(spark):
    path = write_text("q.csv", 'name,price\n"Müller, ""Max""",5\nplain,7\n', encoding="latin-1")
    rows = csv_scan(spark, path, encoding="Latin-1").collect()
    assert rows[0]["name"] == 'Müller, "Max"' and rows[1]["price"] == "7"
    typed = csv_scan(spark, path, schema="name string, price int", encoding="latin-1", columns=["price"], limit=1)
    assert [r["price"] for r in typed.collect()] == [5]


def test_all_null_markers_and_an_encoded_header(spark):
    path = write_text("n.csv", "name,größe\nn/a,1\n-,x\nok,\n?,n/a\n", encoding="latin-1")
    rows = csv_scan(spark, path, schema="name string, `größe` int", encoding="latin-1", null_values=["n/a", "-", "?"]).collect()
    assert [tuple(r) for r in rows] == [(None, 1), (None, None), ("ok", None), (None, None)]
    assert drop_ragged_rows(spark, path, encoding="latin-1").columns == ["name", "größe"]


def test_key_list(spark):
    keys = write_text("k.txt", "msft\n# comment\n\n  ibm  \n # note\n\u2003stra\u00dfe\t\r\n")
    assert [r["key"] for r in key_list_scan(spark, keys).collect()] == ["MSFT", "IBM", "# NOTE", "STRASSE"]


def test_dedupe_keep_max_takes_earliest_tie(spark):
    df = spark.createDataFrame([("k", 5, 0), ("k", 9, 1), ("k", 9, 2)], "key string, score int, ord int")
    assert [r["ord"] for r in basics.dedupe_keep_max(df, ["key"], "score", "ord").collect()] == [1]


def test_filters(spark):
    df = spark.createDataFrame(
        [(2016, 3, "Free"), (2016, 5, "Free"), (2016, None, "Paid"), (2015, 12, "Free")], "y int, m int, t string"
    )
    assert basics.filter_not_after(df, "y", "m", 2016, 4).count() == 3
    assert basics.filter_values(df, {"t": "Free", "y": [2015, 2016]}).count() == 3
    assert basics.filter_range(df, "m", 3, 5).count() == 2
    assert basics.drop_nulls(df).count() == 3


def test_censuses(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, g int")
    census = basics.duplicate_census(df, "g").collect()[0]
    assert (census["distinct_keys"], census["surplus_rows"]) == (3, 7)
    dominant = basics.dominant_group_means(df, "g", ["id"], 0.3).collect()
    assert sorted(r["g"] for r in dominant) == [0]


def test_ranking_overlap_and_extremes(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 1.0), ("c", 3.0, 2.0)], "k string, x double, y double")
    assert basics.ranking_overlap(df, "k", "x", "y", 2).collect()[0]["overlap"] == 1
    ends = {(r["rank"], r["k"]) for r in basics.extremes(df, "x", "k", 1).collect()}
    assert ends == {("lowest", "a"), ("highest", "c")}


def test_formatting(spark):
    row = spark.range(1).select(
        as_currency(F.lit(12345.678)).alias("c"), as_percent(F.lit(0.1234)).alias("p"),
        as_multiple(F.lit(2.345)).alias("m"), first_field(F.lit("Apple Inc., Common")).alias("f"),
        caseless_capture(F.lit("Class A shares"), r"class (\w)").alias("cls"),
        caseless_capture(F.lit("Ordinary"), r"class (\w)").alias("none"),
        full_name(F.lit(" Ann "), F.lit("Lee")).alias("n"), full_name(F.lit("Ann"), F.lit(None)).alias("n2"),
    ).collect()[0]
    assert (row["c"], row["p"], row["m"], row["f"]) == ("$12,345.68", "12.3%", "2.3x", "Apple Inc.")
    assert (row["cls"], row["none"], row["n"], row["n2"]) == ("A", None, "Ann Lee", None)


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Select Page` int, `Conversion Rate` int, `yearOfRegistration` int")
    assert basics.normalize_headers(df, {"year_of_registration": "registration_year"}).columns == [
        "select_page", "conversion_rate", "registration_year"
    ]


def test_corpus_folder_reads_each_file_whole(spark):
    from tablewright.operators.search import grep_pages
    from tablewright.sources.corpus_files import corpus_files

    folder = tempfile.mkdtemp(prefix="run-")
    for name, text in [("A%20page.html", "data\nnone\r\nData data\n"), ("b.html", "x\n"), ("empty.html", "")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    pages = corpus_files(spark, folder, "*.html")
    assert sorted(r["file_name"] for r in pages.collect()) == ["A%20page.html", "b.html"]
    hits = {r["file"]: r["line_numbers"] for r in grep_pages(pages, "data").collect()}
    assert hits == {"A%20page.html": [0, 2]}


def test_term_and_flag_cleaning(spark):
    from tablewright.functions.numbers import clean_flag, clean_term

    df = spark.createDataFrame([(" 36 months", " Y "), ("60 months", "n"), ("x", "yes"), (None, None)], "t string, f string")
    got = [(r[0], r[1]) for r in df.select(clean_term(F.col("t")), clean_flag(F.col("f"))).collect()]
    assert got == [(36, True), (60, False), (None, None), (None, None)]


def test_numeric_quarantine(spark):
    ids = spark.createDataFrame([("12",), (" 7 ",), ("x1",), (None,)], "id string")
    kept, bad = basics.quarantine_non_numeric(ids, "id")
    assert (kept.count(), bad.count()) == (2, 2)
