"""Plan shape: no pair products, no row-at-a-time Python, pruned scans."""

import contextlib
import inspect
import io
import os

import pytest

from tablewright.plans import (
    apps, captures, cars, catalogue, catalogue_files, census, corpus, crime, deals, degrees, forum, loans, prices, reads, risk, sessions,
    stores,
)

from .conftest import data_root

MODULES = [
    apps, captures, cars, catalogue, catalogue_files, census, corpus, crime, deals, degrees, forum, loans, prices, reads, risk, sessions,
    stores,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _queries():
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and not name.startswith(("write_", "load_")):
                found[f"{module.__name__.rsplit('.', 1)[-1]}.{name}"] = fn
    return found


QUERIES = _queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_pair_products_or_row_python(spark, name):
    df = QUERIES[name](spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]:
        assert bad not in text, f"{name} plan has {bad}"


def test_scans_read_only_needed_columns(spark):
    text = plan_text(stores.customer_profit(spark, os.path.join(data_root(), "sf0.001")))
    assert "l_shipdate" not in text and "l_returnflag" not in text
    assert "ReadSchema" in text


def test_filters_reach_the_scan(spark):
    text = plan_text(catalogue.catalogue_within_budget(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(p_retailprice), LessThanOrEqual(p_retailprice," in text
