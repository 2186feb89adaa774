"""Capture runs, traded prices, risk, gaps and funding on hand-made rows."""

import csv
import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewright.plans import captures, deals, degrees, loans, prices, risk, stores

from .conftest import data_root

DAY = datetime.date(2024, 1, 1)


def day(n):
    return DAY + datetime.timedelta(n)


def bars(spark, series):
    """Bars from {ticker: [price per day]}; a missing day is '-'."""
    rows = [(t, day(i), p, p) for t, ps in series.items() for i, p in enumerate(ps) if p != "-"]
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double, adj_close double")


def test_closes_are_multiplied_by_later_splits_only(spark):
    rows = bars(spark, {"A": [200.0, 20.0, None, 5.0], "B": [7.0]})
    splits = [("A", day(1), 0.1), ("A", day(1), 0.1), ("A", day(2), 4.0), ("A", day(9), 2.0), ("A", day(9), 3.0), ("A", day(3), 0.0), ("b", day(5), 9.0)]
    got = risk.traded_prices(rows, spark.createDataFrame(splits, "ticker string, split_date date, ratio double")).collect()
    found = {(r.ticker, r.trade_date): (r.later_splits, r.traded_close) for r in got}
    assert found == {
        ("A", day(0)): (4, pytest.approx(200 * 0.1 * 4 * 6)), ("A", day(1)): (3, 20.0 * 24), ("A", day(2)): (2, None),
        ("A", day(3)): (2, 30.0), ("B", day(0)): (0, 7.0),
    }


def test_risk_of_a_series(spark):
    rows = bars(spark, {"A": [100.0, 110.0, 55.0, 66.0], "UP": [1.0, 2.0], "ONE": [5.0], "NONE": [None, None], "ZERO": [0.0, 0.0]})
    got = {r.ticker: tuple(r)[1:] for r in risk.risk_of(rows).collect()}
    assert got["A"] == (3, pytest.approx((0.1 - 0.5 + 0.2) / 3), pytest.approx(0.37859388972), pytest.approx(-0.5), pytest.approx(-0.5))
    assert got["UP"] == (1, 1.0, None, 1.0, 0.0)
    assert set(got) == {"A", "UP"}


def test_beta_follows_the_median_of_the_market(spark):
    rows = bars(spark, {"A": [100.0, 110.0, 99.0], "B": [100.0, 110.0, 99.0], "C": [100.0, 120.0, 96.0], "FLAT": [3.0, 3.0, 3.0], "NEW": ["-", 1.0, 2.0]})
    got = {r.ticker: (r.days, r.beta, r.correlation) for r in risk.market_beta(rows).collect()}
    assert got["A"] == (2, pytest.approx(1.0), pytest.approx(1.0)) and got["C"] == (2, pytest.approx(2.0), pytest.approx(1.0))
    assert got["FLAT"] == (2, pytest.approx(0.0), None) and got["NEW"] == (1, None, None)


def test_gaps_between_covered_days(spark):
    rows = bars(spark, {"ALL": [1.0] * 6, "A": ["-", 1.0, "-", "-", 1.0, "-"], "B": [1.0, "-", 1.0, "-", 1.0, 1.0]})
    got = sorted(tuple(r) for r in captures.coverage_gaps(rows.union(rows)).collect())
    assert got == [("A", day(2), day(3), 2), ("B", day(1), day(1), 1), ("B", day(3), day(3), 1)]


def test_failures_of_capture_runs(spark):
    # Made-up attempts: (attempt, run, ticker, number, rows, error).
    log = [
        (1, 1, "A", 1, None, "late"), (2, 1, "A", 2, 0, None), (3, 1, "B", 1, None, "late"), (4, 1, "B", 2, 9, None),
        (5, 2, "B", 1, 0, None), (6, 2, "B", 1, None, 'a "b", c'), (6, 2, "B", 1, None, 'a "b", c'), (7, 3, "C", 1, 5, None),
    ]
    schema = "attempt_id long, run_id long, ticker string, attempt_no int, rows_returned long, error string"
    outcomes = captures.run_outcomes(spark.createDataFrame(log, schema))
    assert sorted(tuple(r) for r in captures.failed_captures(outcomes).collect()) == [(1, "A", 2, "no data returned"), (2, "B", 2, 'a "b", c')]
    assert sorted(tuple(r) for r in captures.failed_shares(outcomes).collect()) == [(1, 2, 1, 0.5), (2, 1, 1, 1.0), (3, 1, 0, 0.0)]
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "reports")
    captures.write_failure_reports(outcomes, path)
    with open(glob.glob(f"{path}/failures/run_id=2/*.csv")[0], encoding="utf-8", newline="") as report:
        assert list(csv.reader(report)) == [["symbol", "reason"], ["B", 'a "b", c']]


def test_rounds_count_their_amount_once(spark):
    rows = [("x", "i1", "a", 2010, None, 5.0), ("x", "i2", "a", 2010, None, 5.0), ("x", "i2", "a", 2010, "2010-01-01", None), ("y", "i1", "a", 2010, "2010-01-01", 7.0)]
    table = spark.createDataFrame(rows, "company_permalink string, investor_permalink string, funding_round_type string, funded_year int, funded_at string, raised_amount_usd double")
    assert sorted(r.amount or 0 for r in deals.funding_rounds(table.union(table)).collect()) == [0, 5.0, 7.0]


def test_overlap_of_investors(spark):
    backed = [("X", c) for c in "123"] + [("Y", c) for c in "2345"] + [("Z", "9")]
    got = deals.shared_companies(spark.createDataFrame(backed, "investor string, company string")).collect()
    assert [tuple(r) for r in got] == [("X", "Y", 2, 0.4)]


def test_half_since_needs_every_later_year(spark):
    shares = {"up": [40, 50, 49.9, 50, 60], "high": [50, 51], "down": [60, 40]}
    rows = [(f, 2000 + i, float(s)) for f, ss in shares.items() for i, s in enumerate(ss)]
    got = {r.field: (r.first_share, r.last_share, r.half_since) for r in degrees.gap_trends(spark.createDataFrame(rows, "field string, year int, share double")).collect()}
    assert got == {"up": (40.0, 60.0, 2003), "high": (50.0, 51.0, 2000), "down": (60.0, 40.0, None)}


def test_cohorts_across_the_turn_of_the_year(spark):
    rows = [(1, 199512, 5), (1, 199601, 7), (1, 199601, None), (2, 199512, None), (3, 199601, 1)]
    payments = spark.createDataFrame(rows, "o_custkey long, year_month int, amount int").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = sorted(tuple(r) for r in stores.cohort_retention(payments).collect())
    assert got == [(199512, 0, 2, 2, 1.0, 5), (199512, 1, 1, 2, 0.5, 7), (199601, 0, 1, 1, 1.0, 1)]


def test_running_loans_leave_the_charge_off_rate_alone(spark):
    rows = [(DAY, "A", 1.0, 5.0, s) for s in ["Fully Paid", "Fully Paid", "Charged Off", "Current", None]] + [(None, None, None, None, "Current")]
    typed = spark.createDataFrame(rows, "issue_d date, grade string, loan_amnt double, int_rate double, loan_status string")
    got = {r.issue_year: tuple(r)[2:] for r in loans.vintages(typed).collect()}
    assert got == {2024: (5, 5.0, 5.0, 2, 1, pytest.approx(1 / 3)), None: (1, None, None, 0, 0, None)}


def test_report_of_the_best_holdings(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = risk.top_returns_report(spark, data_dir, 5).collect()
    best = prices.top_returns(spark, data_dir, 5).where("ranking = 'total'").collect()
    assert {(r.position, r.ticker) for r in rows} == {(r.position, r.ticker) for r in best}
    assert all(r.last_close.startswith("$") and r.worth.endswith("x") and (r.a_year is None or r.a_year.endswith("%")) for r in rows)
