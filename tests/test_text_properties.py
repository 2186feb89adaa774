"""Text handling against plain-Python versions on generated strings."""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_month_year, parse_us_timestamp
from tablewright.functions.text import fold_case, fold_case_text
from tablewright.operators.search import occurrences, page_lines

ALPHABET = "aAbBdDtTİıßẞΣσς \t\r\n.*+?()[]{}|^$\\😀é"
texts = st.text(alphabet=ALPHABET, max_size=40)
needles = st.text(alphabet="aAdDtTİß.*+ (😀", min_size=1, max_size=3)
FAST = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def python_lines(text):
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def python_occurrences(text, needle):
    folded_needle = fold_case_text(needle)
    found = []
    for no, line in enumerate(python_lines(text)):
        folded = fold_case_text(line)
        found += [(no, i) for i in range(len(folded)) if folded.startswith(folded_needle, i)]
    return sorted(found)


@FAST
@given(st.lists(texts, min_size=1, max_size=4), needles)
def test_occurrences_match_a_plain_scan(spark, pages, needle):
    df = spark.createDataFrame([(f"p{i}", t) for i, t in enumerate(pages)], "file_name string, html string")
    got = sorted((r["file"], r["line_no"], r["offset"]) for r in occurrences(page_lines(df), needle).collect())
    want = sorted((f"p{i}", no, off) for i, t in enumerate(pages) for no, off in python_occurrences(t, needle))
    assert got == want


@FAST
@given(st.lists(texts, min_size=1, max_size=4))
def test_line_split_and_case_folding(spark, pages):
    df = spark.createDataFrame([(f"p{i}", t) for i, t in enumerate(pages)], "file_name string, html string")
    lines = page_lines(df).withColumn("folded", fold_case(F.col("line"))).collect()
    want = [(f"p{i}", no, line) for i, t in enumerate(pages) for no, line in enumerate(python_lines(t))]
    assert sorted((r["file"], r["line_no"], r["line"]) for r in lines) == sorted(want)
    for r in lines:
        assert r["folded"] == fold_case_text(r["line"])
        assert len(r["folded"]) == len(r["line"])


@FAST
@given(
    st.integers(1, 12), st.integers(1, 31), st.integers(1990, 2030), st.integers(0, 23), st.integers(0, 59),
    st.booleans(), st.sampled_from(["", " ", "  "]),
)
def test_us_timestamps(spark, month, day, year, hour, minute, pad, blank):
    m = f"{month:02d}" if pad else str(month)
    text = f"{blank}{m}/{day}/{year} {hour}:{minute:02d}{blank}"
    got = spark.createDataFrame([(text,)], "s string").select(parse_us_timestamp(F.col("s"))).collect()[0][0]
    try:
        want = datetime.datetime(year, month, day, hour, minute)
    except ValueError:
        want = None
    assert got == want


def test_timestamp_spellings_that_do_not_parse(spark):
    bad = ["2016-08-04 09:52", "8/4/2016 9:5", "8/4/16 9:52", "8/4/2016", "", "13/1/2016 1:00", "8/4/2016 24:00"]
    got = spark.createDataFrame([(b,) for b in bad], "s string").select(parse_us_timestamp(F.col("s"))).collect()
    assert all(r[0] is None for r in got)


def test_month_year(spark):
    rows = [("Dec-2011", datetime.date(2011, 12, 1)), ("dec-2011", datetime.date(2011, 12, 1)),
            ("SEP-1999", datetime.date(1999, 9, 1)), ("Sept-1999", None), ("Dec 2011", None), (None, None)]
    df = spark.createDataFrame(rows, "s string, want date")
    for r in df.select(parse_month_year(F.col("s")).alias("got"), "want").collect():
        assert r["got"] == r["want"]
