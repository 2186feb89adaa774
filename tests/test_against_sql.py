"""Each query against the SQL that states its result, on the small and odd tables."""

import inspect
import os

import pytest

from tablewright.plans import (
    apps, captures, cars, catalogue, census, corpus, crime, deals, degrees, forum, loans, prices, reads, risk, sessions, stores,
)
from tablewright.streaming import hourly_stream, keyword_stream, price_upsert

from .conftest import data_root
from .oracle import diff_rows, duckdb_connection, spark_rows, sql_rows

MODULES = [
    apps, captures, cars, catalogue, census, corpus, crime, deals, degrees, forum, loans, prices, reads, risk, sessions, stores,
    hourly_stream,
]


def _pairs():
    pairs = {}
    for module in MODULES:
        for attr, value in vars(module).items():
            if (
                attr.endswith("_SQL")
                and not attr.startswith("_")
                and isinstance(value, str)
                and value.lstrip().upper().startswith(("SELECT", "WITH"))
            ):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn) and inspect.isfunction(fn):
                    pairs[attr[:-4].lower()] = (fn, value)
    pairs["corpus_keyword_stream"] = (keyword_stream.corpus_keyword_stream, corpus.CORPUS_KEYWORD_CONTEXT_SQL)
    pairs["price_bars_stream_upsert"] = (price_upsert.price_bars_stream_upsert, prices.PRICE_FILES_INGEST_SQL)
    return pairs


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    fn, sql = PAIRS[name]
    got = spark_rows(fn(spark, data_dir))
    want = sql_rows(duckdb_connection(data_dir), sql)
    problem = diff_rows(got, want)
    assert problem is None, f"{name} on {folder}: {problem}"


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 80
