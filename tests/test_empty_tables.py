"""Every query runs on tables that have their schemas but no rows."""

import glob
import inspect
import os
import tempfile

import pytest

from tablewright.plans import apps, cars, catalogue, census, corpus, crime, deals, forum, loans, prices, reads, sessions, stores
from tablewright.streaming import hourly_stream, keyword_stream, price_upsert

from .conftest import data_root

MODULES = [apps, cars, catalogue, census, corpus, crime, deals, forum, loans, prices, reads, sessions, stores]


def _queries():
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith(("_", "write_", "load_")):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    found[f"{module.__name__.rsplit('.', 1)[-1]}.{name}"] = fn
    found["streaming.corpus_keyword_stream"] = keyword_stream.corpus_keyword_stream
    found["streaming.forum_hourly_stream"] = hourly_stream.forum_hourly_stream
    found["streaming.price_bars_stream_upsert"] = price_upsert.price_bars_stream_upsert
    return found


QUERIES = _queries()


@pytest.fixture(scope="module")
def empty_dir(spark):
    out = tempfile.mkdtemp(prefix="run-")
    for path in glob.glob(os.path.join(data_root(), "sf0.001", "*.parquet")):
        spark.read.parquet(path).limit(0).coalesce(1).write.parquet(os.path.join(out, os.path.basename(path)))
    return out


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert isinstance(rows, list)
