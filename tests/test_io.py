"""Files and tables written by the jobs, read back and compared with their source."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewright.plans import corpus, crime, deals, prices
from tablewright.sources import catalog
from tablewright.sources.reports import read_report_csv

from .conftest import data_root
from .oracle import diff_rows, spark_rows


def scratch_dir():
    return tempfile.mkdtemp(prefix="run-")


def test_capture_files_round_trip(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    bar_rows = prices.bars(spark, data_dir)
    out = os.path.join(scratch_dir(), "capture")
    prices.write_capture_files(bar_rows, out)
    files = sorted(glob.glob(os.path.join(out, "*.csv")))
    tickers = {r[0] for r in bar_rows.select("ticker").distinct().collect()}
    assert {os.path.basename(f)[:-4] for f in files} == tickers
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "date,open,high,low,close,adj_close,volume"
    dates = [line.split(",")[0] for line in lines[1:]]
    assert dates == sorted(dates)
    back = prices.read_capture_files(spark, out)
    want = prices.export_records(bar_rows).select(
        "ticker", F.to_date("date").alias("trade_date"), "open", "high", "low", "close", "adj_close", "volume"
    )
    assert diff_rows(spark_rows(back), spark_rows(want)) is None


def test_capture_reader_takes_folders_and_upper_case_extensions(spark):
    out = scratch_dir()
    rows = spark.createDataFrame([("2024-01-02", 1.0, 2.0, 0.5, 1.5, 1.5, 10)],
                                 "date string, open double, high double, low double, close double, adj_close double, volume long")
    rows.coalesce(1).write.option("header", True).csv(os.path.join(out, "ticker=ABC"))
    part = glob.glob(os.path.join(out, "ticker=ABC", "*.csv"))[0]
    os.rename(part, os.path.join(out, "ticker=ABC", "data.CSV"))
    rows.coalesce(1).write.option("header", True).csv(os.path.join(out, "tmp"))
    os.rename(glob.glob(os.path.join(out, "tmp", "*.csv"))[0], os.path.join(out, "XY+Z.csv"))
    got = sorted(r["ticker"] for r in prices.read_capture_files(spark, out).collect())
    assert got == ["ABC", "XY+Z"]


def test_price_table_rewrite_is_idempotent(spark):
    data_dir = os.path.join(data_root(), "odd")
    raw = prices.read_price_bars(spark, data_dir)
    out = os.path.join(scratch_dir(), "prices")
    prices.write_price_table(prices.latest_bars(raw), out)
    first = spark_rows(spark.read.parquet(out))
    prices.write_price_table(prices.latest_bars(raw.unionByName(raw.limit(50))), out)
    assert diff_rows(first, spark_rows(spark.read.parquet(out))) is None
    assert len(first) == raw.select("ticker", "trade_date").distinct().count()


def test_keyword_report_csv(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    report = corpus.corpus_keyword_context(spark, data_dir, "ere")
    out = os.path.join(scratch_dir(), "report")
    corpus.write_keyword_report(report, out)
    first_part = sorted(glob.glob(os.path.join(out, "part-*.csv")))[0]
    with open(first_part, encoding="utf-8") as fh:
        assert fh.readline().strip() == "File,Line,Index,Context"
    back = read_report_csv(spark, out, "File string, Line int, Index int, Context string")
    assert diff_rows(spark_rows(back), spark_rows(report)) is None


def test_typed_incident_load_and_strict_mode(spark):
    data_dir = os.path.join(data_root(), "odd")
    name, count = crime.load_incidents_table(spark, data_dir)
    assert count == crime.crime_typed_load(spark, data_dir).count()
    assert dict(catalog.list_columns(spark, name))["lat"] == "decimal(18,10)"
    tables_before = {t.name for t in spark.catalog.listTables(catalog.DEFAULT_NAMESPACE)}
    with pytest.raises(catalog.ConstraintViolation):
        crime.load_incidents_table(spark, data_dir, strict=True)
    assert {t.name for t in spark.catalog.listTables(catalog.DEFAULT_NAMESPACE)} == tables_before


def test_deal_loads_append_on_every_run(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    name = deals.load_deals(spark, data_dir)
    n = spark.table(name).count()
    catalog.append_batches(deals.prepared_deals(spark.read.parquet(os.path.join(data_dir, "funding_deals.parquet"))), name)
    assert spark.table(name).count() == 2 * n
    columns = dict(catalog.list_columns(spark, name))
    assert columns["funded_at"] == "date" and "funded_year" not in columns


def test_written_tables_keep_their_types(spark):
    from tablewright.plans import cars, forum, loans, sessions

    data_dir = os.path.join(data_root(), "odd")
    base = scratch_dir()
    cars.write_clean_ads(spark, data_dir, os.path.join(base, "cars"))
    assert spark.read.parquet(os.path.join(base, "cars")).count() == cars.car_ads_clean(spark, data_dir).count()
    forum.write_posts_table(spark, data_dir, os.path.join(base, "posts"), os.path.join(base, "posts_bad"))
    posts = spark.read.parquet(os.path.join(base, "posts"))
    assert dict(posts.dtypes)["created_at"] == "timestamp_ntz"
    bad = spark.read.parquet(os.path.join(base, "posts_bad"))
    assert bad.count() > 0 and dict(bad.dtypes)["created_at"] == "string"
    loans.write_typed_loans(spark, data_dir, os.path.join(base, "loans"), os.path.join(base, "loans_bad"))
    types = dict(spark.read.parquet(os.path.join(base, "loans")).dtypes)
    assert (types["id"], types["term"], types["int_rate"], types["pymnt_plan"], types["issue_d"]) == (
        "bigint", "int", "double", "boolean", "date"
    )
    # Every chunk yields the same typed schema: one scan, one schema, all batches.
    assert loans.loans_typed_load(spark, data_dir).select("batch_no").distinct().count() > 1
    only_desktop = sessions.session_funnel_report(spark, data_dir, devices=["Desktop"])
    assert {r[0] for r in only_desktop.select("device").distinct().collect()} == {"Desktop"}
