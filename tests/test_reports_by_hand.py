"""Reports over small tables written for the test, with results worked out by hand."""

import datetime
import os
import tempfile

import pytest

from tablewright.plans import cars, crime, forum, loans, prices, reads, sessions, stores


def data_dir(spark, **tables):
    """A folder with one small table per name, given as (schema, rows)."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def shop(spark):
    parts = [(1, "nut", "metal", 10, 1.0), (2, "bolt", "metal", 0, 1.0), (3, "cap", "wood", 4, 1.0), (4, "lid", "wood", 5, 1.0)]
    lines = [(1, 1, 5.0, 50.0), (1, 1, None, 1.0), (2, 3, 6.0, 10.0), (3, 2, 9.0, 90.0)]
    orders = [(1, 7, datetime.date(2020, 1, 5), 10.0), (2, 7, datetime.date(2020, 1, 9), 5.005), (3, 7, datetime.date(2020, 2, 1), 1.0), (4, None, datetime.date(2020, 1, 1), 1.0)]
    return data_dir(
        spark,
        part=("p_partkey long, p_name string, p_type string, p_size int, p_retailprice double", parts),
        lineitem=("l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double", lines),
        orders=("o_orderkey long, o_custkey long, o_orderdate date, o_totalprice double", orders),
    )


def test_stock_that_runs_out(spark, shop):
    low = [(r.p_partkey, r.low_stock and float(r.low_stock)) for r in stores.low_stock_products(spark, shop, 3).collect()]
    assert sorted(low) == [(1, 0.5), (2, None), (3, 1.5)]
    assert rows_of(stores.restock_priority(spark, shop)) == [(1, "nut", "metal"), (2, "bolt", "metal"), (3, "cap", "wood")]


def test_payments_of_the_first_month(spark, shop):
    assert [(r.o_orderkey, float(r.amount)) for r in stores.first_month_payments(spark, shop).orderBy("o_orderkey").collect()] == [(1, 10.0), (2, 5.01)]


@pytest.fixture(scope="module")
def market(spark):
    day, seen = datetime.date(2024, 1, 1), datetime.datetime(2025, 1, 1)
    closes = {"A": [1.0, 2000.0, 4.0], "B": [5.0, None, 7.0]}
    volumes = {"A": [10, 20, None], "B": [30, 50, 5]}
    rows = [(t, day + datetime.timedelta(i), c, c, c, c, c, volumes[t][i], seen) for t, cs in closes.items() for i, c in enumerate(cs)]
    rows.append(("A", day, 9.0, 9.0, 9.0, 9.0, 9.0, 999, seen - datetime.timedelta(1)))  # an older capture
    splits = [("A", day, 0.5), ("A", day, 0.5), ("A", day, 4.0), ("B", day, 2.0)]
    return data_dir(spark, price_bars=(prices.PRICE_SCHEMA, rows), stock_splits=("ticker string, split_date date, ratio double", splits))


def test_days_of_high_volume(spark, market):
    got = prices.volume_spikes(spark, market, 2).orderBy("trade_date").collect()
    assert [(r.trade_date.day, r.total_volume, r.vs_median, r.tickers_reporting) for r in got] == [(1, 40, 1.0, 2), (2, 70, 1.8, 2)]


def test_screened_means_and_splits(spark, market):
    means = prices.screened_ticker_means(spark, market, 1000, 3).collect()
    assert [(r.ticker, r.avg_close, r.trading_days, r.span) for r in means] == [("B", 6.0, 3, 1.4)]
    assert rows_of(prices.split_factor_check(spark, market)) == [("A", 2, 1, 0.5, 2000.0)]


def test_grid_of_closes(spark, market):
    got = {r.trade_date.day: r.closes for r in prices.close_price_grid(spark, market).collect()}
    assert got == {1: {"A": 1.0, "B": 5.0}, 2: {"A": 2000.0, "B": None}, 3: {"A": 4.0, "B": 7.0}}


@pytest.fixture(scope="module")
def garage(spark):
    fields = {
        "date_crawled": "2016-03-01 00:00:00", "name": "x", "seller": "private", "offer_type": "offer", "price": "$1,000", "ab_test": "test",
        "vehicle_type": None, "registration_year": 2000, "gearbox": None, "power_ps": 50, "model": None, "odometer": "10,000km",
        "registration_month": 1, "fuel_type": None, "brand": "lark", "unrepaired_damage": None, "ad_created": "2016-03-01 00:00:00",
        "num_photos": 0, "postal_code": 1, "last_seen": "2016-03-01 00:00:00",
    }
    changes = [
        {}, {"price": "$1,999", "odometer": "20,001km", "power_ps": 150}, {"brand": "finch", "price": "$0"}, {"brand": "finch", "registration_year": 1800},
        {"brand": "finch", "registration_year": 2016, "registration_month": 5}, {"brand": "wren", "price": "$3,000", "registration_month": None, "power_ps": 250},
    ]
    schema = ", ".join(f"{k} {'int' if isinstance(v, int) else 'string'}" for k, v in fields.items())
    return data_dir(spark, car_ads=(schema, [tuple((fields | c).values()) for c in changes]))


def test_brands_of_plausible_ads(spark, garage):
    assert rows_of(cars.vehicle_brand_report(spark, garage)) == [("lark", pytest.approx(2 / 3), 1499, 15000), ("wren", pytest.approx(1 / 3), 3000, 10000)]


def test_text_columns_described(spark, garage):
    got = {r.column: tuple(r)[1:] for r in cars.car_categorical_describe(spark, garage).collect()}
    assert got["brand"] == (6, 3, "finch", 3, False) and got["seller"] == (6, 1, "private", 6, True)
    assert got["model"] == (0, 0, None, 0, False) and "power_ps" not in got


def test_pairs_of_columns(spark, garage):
    got = [tuple(r)[2:] for r in cars.car_pair_relationships(spark, garage).where("col_a = 'price' and col_b = 'power_ps'").collect()]
    # Prices 1000, 1999, 3000 against powers 50, 150, 250: nearly a straight line.
    assert sorted(g[:3] for g in got) == [(0, 0, 1), (4, 5, 1), (9, 9, 1)] and all(g[3] == pytest.approx(1, abs=1e-5) for g in got)
    years = cars.car_pair_relationships(spark, garage).where("col_b = 'registration_year'").collect()
    assert {(r.col_a, r.bin_b, r["corr"]) for r in years} == {("price", 0, None), ("odometer_km", 0, None)}


def test_hours_that_draw_comments(spark):
    posts = [(1, "Ask HN: a", 4, "1/2/2024 3:04"), (2, "ask hn b", 1, "1/3/2024 03:59"), (3, "Ask HN: c", 9, "1/2/2024 23:00"), (4, "Show HN", 99, "1/2/2024 5:00"), (5, "Ask HN: d", 9, "2024")]
    schema = "post_id long, title string, url string, num_points int, num_comments int, author string, created_at string"
    folder = data_dir(spark, forum_posts=(schema, [(i, t, None, 1, n, "x", at) for i, t, n, at in [*posts, posts[0]]]))
    assert rows_of(forum.forum_engagement_report(spark, folder)) == [(1, "23:00", 9.0, 1), (2, "03:00", 2.5, 2)]


def test_types_of_loan_chunks(spark):
    def loan(batch, **values):
        return tuple(values.get(c) for c in loans.TEXT_COLUMNS) + (batch,)

    rows = [loan(0, id="1", emp_title="7", grade="A"), loan(0, id="x"), loan(1, id="2", emp_title="boss"), loan(2, id=" 3 ")]
    folder = data_dir(spark, loan_records=(", ".join(f"{c} string" for c in loans.TEXT_COLUMNS) + ", batch_no int", rows))
    assert rows_of(loans.loan_type_census(spark, folder)) == [(0, 2, 1, 2, 22), (1, 1, 1, 1, 23), (2, 1, 1, 0, 24)]
    assert rows_of(loans.loan_type_drift(spark, folder)) == [
        ("emp_title", "empty", 1, 2), ("emp_title", "numeric", 1, 0), ("emp_title", "string", 1, 1), ("id", "numeric", 2, 1), ("id", "string", 1, 0)
    ]
    sizes = {r.column: tuple(r)[1:] for r in loans.loan_column_footprint(spark, folder).collect()}
    assert sizes["id"] == (5, 24, pytest.approx(5 / 24)) and sizes["emp_title"] == (5, 5, 1.0) and sizes["title"] == (0, 0, None)


def test_broken_rules_of_incidents(spark):
    good = (1, 5, "theft", "2016-01-01", "Friday", "1.5", None)
    rows = [good, good, (2, 5, "a", "2016-02-30", "friday", "x", "1"), (2, 5, "b" * 101, "2016-01-01", "Friday", "1", "1")]
    schema = "incident_number long, offense_code int, description string, occurred_on string, day_of_the_week string, lat string, long string"
    assert rows_of(crime.crime_constraint_violations(spark, data_dir(spark, crime_incidents=(schema, rows)))) == [
        (2, "bad_coordinate", 1), (2, "bad_date", 1), (2, "bad_weekday", 1), (2, "duplicate_key", 2), (2, "too_long", 1)
    ]


def test_sessions_by_device(spark):
    rows = [("a", "Desktop", "201801", "1,000"), ("a", "Desktop", "2018-01", "5"), ("a", "Mobile", "2018-01", "n/a"), ("a", "TV", "2018-02", "9"), ("b", "Tablet", None, "1")]
    schema = "site string, device string, month string, sessions string, select_page string, checkout_page string, conversion_rate string"
    folder = data_dir(spark, session_traffic=(schema, [(*r, "1", "1", "1%") for r in rows]))
    assert rows_of(sessions.session_device_grid(spark, folder)) == [("a", "2018-01", 1005, 0, None)]


def test_sequencing_trials(spark):
    fair, biased = "ATCG" * 10, "GC" * 20
    strands = [(1, 0.0, fair, "TAGC" * 10), (1, 0.0, fair, "TAGC" * 9), (2, 0.05, biased, "CG" * 20), (3, 0.05, fair, None), (4, 0.05, biased, "C"), (4, 0.05, biased, "CG" * 20)]
    folder = data_dir(spark, seq_reads=("read_id long, trial_id long, gc_level double, sense string, antisense string", [(i, *s) for i, s in enumerate(strands)]))
    assert rows_of(reads.read_complement_check(spark, folder)) == [(1, 2, 1), (2, 1, 0), (3, 1, 1), (4, 2, 1)]
    assert rows_of(reads.trial_rejection_rates(spark, folder)) == [(1, 0.05, 2, 1, 0.5), (2, 0.0, 1, 0, 0.0), (2, 0.05, 1, 1, 1.0)]
    assert rows_of(reads.min_depth_for_power(spark, folder)) == [(0.0, None, None), (0.05, 2, 1.0)]
