"""Positions, slices, running totals, quantiles, cycles and the word index against plain Python."""

import math
import os
import random
import re
import tempfile
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.sequence import positions, running_totals, slice_rows
from tablewright.plans import cars, corpus, forum, reads

from .conftest import data_root


@pytest.fixture(scope="module")
def numbers(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 1, 1, 5, -3, rng.randrange(100)]), i) for i in range(500)]
    return rows, spark.createDataFrame(rows, "x int, i int").repartition(7)


def test_positions_follow_a_plain_sort(numbers):
    rows, table = numbers
    got = sorted(positions(table, [F.col("x").desc_nulls_last(), "i"]).collect())
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [tuple(r) for r in got] == [(p, *r) for p, r in enumerate(want)]


def test_slices(numbers):
    rows, table = numbers
    for start, end in [(0, None), (3, 7), (-2, None), (-5, -2), (498, 900), (600, None), (-900, 2), (4, 4), (0, -499)]:
        got = sorted(slice_rows(table, ["i"], start, end).collect())
        assert [r.i for r in got] == list(range(500))[start:end], (start, end)


def test_posts_in_slices(spark):
    data_dir = os.path.join(data_root(), "odd")
    whole = {tuple(r) for r in forum.slice_rows(spark, data_dir).collect()}
    parts = [forum.slice_rows(spark, data_dir, start=a, end=b).collect() for a, b in ((0, 10), (10, None))]
    assert len(parts[0]) == 10 and len(whole) == sum(map(len, parts))
    assert forum.slice_rows(spark, data_dir, {"title": "asc"}, -1).first()["title"] == max(r[2] for r in whole)


def test_running_totals_within_groups(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), i, rng.randrange(9)) for i in range(300)]
    table = spark.createDataFrame(rows, "g string, i int, w int").repartition(5)
    for r in running_totals(table, ["i"], {"before": F.col("w")}, within=["g"]).collect():
        same = [x for x in rows if x[0] == r.g]
        assert r.before == sum(w for _, i, w in same if i < r.i) and r.before_total == sum(w for *_, w in same)


def test_quantiles_of_all_columns_at_once(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, rng.random(), 0.5]), rng.randrange(4), None) for _ in range(333)]
    got = {r.column: tuple(r)[1:] for r in exact_quantiles(spark.createDataFrame(rows, "a double, b int, c int"), ["a", "b", "c"], [0, 0.25, 0.9, 1]).collect()}
    for i, column in enumerate("ab"):
        assert got.pop(column) == pytest.approx(tuple(np.quantile([r[i] for r in rows if r[i] is not None], [0, 0.25, 0.9, 1])))
    assert got == {}


def test_bases_at_each_cycle(spark):
    data_dir = os.path.join(data_root(), "odd")
    strands = [r.sense for r in spark.read.parquet(f"{data_dir}/seq_reads.parquet").select("sense").collect()]
    for r in reads.read_cycle_composition(spark, data_dir).collect():
        here = Counter(s[r.cycle - 1] for s in strands if s and len(s) >= r.cycle and s[r.cycle - 1] in "ATCG")
        n = sum(here.values())
        chi = sum((here[b] - n / 4) ** 2 / (n / 4) for b in "ATCG")
        p = math.erfc(math.sqrt(chi / 2)) + math.sqrt(2 * chi / math.pi) * math.exp(-chi / 2)
        assert tuple(r) == (r.cycle, n, *[pytest.approx(here[b] / n) for b in "ATCG"], pytest.approx(chi), pytest.approx(p), p < 0.05)


def plain_words(html):
    words, word = [], ""
    for ch in re.sub(r"<[^>]*>", " ", html) + " ":
        if unicodedata.category(ch)[0] in "LMN":
            word += {"İ": "i"}.get(ch, ch.lower())
        elif word:
            words.append(word)
            word = ""
    return words


def test_word_index(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    pages = {r.file_name: r.html for r in spark.read.parquet(f"{data_dir}/wiki_pages.parquet").collect()}
    counts = {f: Counter(plain_words(h)) for f, h in pages.items()}
    spread = Counter(w for c in counts.values() for w in c)
    got = {(r.word, r.file): (r.occurrences, r.pages, r.weight) for r in corpus.corpus_search_index(spark, data_dir).collect()}
    assert got.keys() == {(w, f) for f, c in counts.items() for w in c}
    assert all(v == (counts[f][w], spread[w], pytest.approx(counts[f][w] * math.log(len(pages) / spread[w]))) for (w, f), v in got.items())


def test_words_stand_outside_tags(spark):
    texts = ["a<b\nc>d", "x < y", "<p>İA</p>1é2", "a<b", "<>", ""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(corpus.page_words(F.col("t"))).collect()
    assert [r[0] for r in got] == [["a", "d"], ["x", "y"], ["ia", "1é2"], ["a", "b"], [], []]


def test_an_unreadable_odometer_stops_the_job_whatever_the_other_columns_hold(spark):
    ad = spark.read.parquet(os.path.join(data_root(), "odd", "car_ads.parquet")).limit(1)
    for column, value in {"price": "$0", "registration_year": 1000, "registration_month": 12}.items():
        path = os.path.join(tempfile.mkdtemp(prefix="run-"), "ads")
        ad.withColumns({"registration_year": F.lit(2016), "odometer": F.lit("abc")}).withColumn(column, F.lit(value)).write.parquet(path)
        with pytest.raises(Exception, match="odometer is not an integer"):
            cars.clean_ads(spark.read.parquet(path)).select("brand").collect()
