import os
import tempfile

from tablewright.__main__ import available, main

from .conftest import data_root


def test_list_names_every_analysis(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "prices.holding_returns" in out and "price_upsert.price_bars_stream_upsert" in out
    assert len(available()) > 100


def test_run_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "result")
    assert main(["run", "stores.product_revenue_top", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_unknown_name():
    assert main(["run", "no.such", "/nowhere"]) == 2
