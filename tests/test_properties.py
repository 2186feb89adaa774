"""Laws the queries must keep: brute-force agreement, invariances, round trips."""

import datetime
import itertools
import os
import random

from pyspark.sql import functions as F

from tablewright.operators import lookup
from tablewright.operators.profiling import approx_cardinality_profile, cardinality_profile, describe_numeric
from tablewright.plans import apps, cars, corpus, loans, prices

from .conftest import data_root


def test_exact_spend_matches_brute_force(spark):
    rng = random.Random(7)
    items = [(i, f"n{i}", rng.choice([100, 130, 150, 170, 200, 260, 300, 310, 450])) for i in range(1, 25)]
    df = spark.createDataFrame(items, "item_id long, p_name string, price_cents long")
    got = {r["target_cents"]: r for r in lookup.exact_spend(df, spark, 0, 1000, 10).collect()}
    for t in range(0, 1001, 10):
        singles = sorted(i for i, _, p in items if p == t)
        pairs = sorted(
            (pa, ia, pb, ib)
            for (ia, _, pa), (ib, _, pb) in itertools.product(items, items)
            if pa <= pb and pa + pb == t
        )
        r = got[t]
        if singles:
            assert (r["kind"], r["item_a"]) == ("single", singles[0])
        elif pairs:
            pa, pb = pairs[0][0], pairs[0][2]
            ia = min(i for i, _, p in items if p == pa)
            ib = min(i for i, _, p in items if p == pb)
            assert (r["kind"], r["price_a"], r["item_a"], r["price_b"], r["item_b"]) == ("pair", pa, ia, pb, ib)
        else:
            assert r["kind"] == "none"


def test_next_price_above_matches_brute_force(spark):
    rng = random.Random(3)
    items = [(i, "x", rng.randrange(50, 400, 7)) for i in range(1, 40)]
    df = spark.createDataFrame(items, "item_id long, p_name string, price_cents long")
    got = {r["target_cents"]: r for r in lookup.next_price_above(df, spark, 0, 450, 5).collect()}
    for t in range(0, 451, 5):
        above = [p for _, _, p in items if p > t]
        r = got[t]
        if not above:
            assert r["price_cents"] is None
            continue
        best = min(above)
        assert r["price_cents"] == best
        assert r["item_id"] == min(i for i, _, p in items if p == best)
        assert r["position"] == sum(1 for _, _, p in items if p < best)


def test_running_total_is_exact_across_many_buckets(spark):
    from tablewright.operators.sequence import dense_positions

    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    got = sorted((r["k"], r["position"]) for r in dense_positions(df, "k", width=50).collect())
    assert [p for _, p in got] == list(range(5000))


def test_results_do_not_depend_on_partitioning(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    raw = prices.read_price_bars(spark, data_dir)
    a = sorted(map(tuple, prices.holding_returns_of(prices.latest_bars(raw)).collect()))
    b = sorted(map(tuple, prices.holding_returns_of(prices.latest_bars(raw.repartition(13))).collect()))
    assert a == b


def test_returns_do_not_change_when_prices_are_rescaled(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    bar_rows = prices.bars(spark, data_dir)
    scaled = bar_rows.select(
        "ticker", "trade_date", *[(F.col(c) * 3.5).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
        "volume", "captured_at",
    )
    base = {r["ticker"]: r["total_return"] for r in prices.holding_returns_of(bar_rows).collect()}
    other = {r["ticker"]: r["total_return"] for r in prices.holding_returns_of(scaled).collect()}
    assert base.keys() == other.keys()
    assert all(abs(base[k] - other[k]) <= 1e-9 * max(1, abs(base[k])) for k in base)


def test_exact_lines_are_a_subset_of_caseless_lines(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    exact = {r["file"]: set(r["line_numbers"]) for r in corpus.grep_lines(spark, data_dir, "ere").collect()}
    caseless = {r["file"]: set(r["line_numbers"]) for r in corpus.grep_lines_caseless(spark, data_dir, "ere").collect()}
    assert exact
    assert all(lines <= caseless[f] for f, lines in exact.items())


def test_malformed_and_kept_rows_give_back_the_input(spark):
    data_dir = os.path.join(data_root(), "odd")
    raw = apps.listing(spark, data_dir)
    bad = apps.app_malformed_rows(spark, data_dir)
    good = raw.where(~apps.is_malformed())
    assert bad.count() + good.count() == raw.count()
    assert bad.count() > 0


def test_spacer_rows_and_typed_rows_give_back_the_input(spark):
    data_dir = os.path.join(data_root(), "odd")
    total = loans.loan_records(spark, data_dir).count()
    spacers = loans.loan_spacer_quarantine(spark, data_dir).count()
    typed = loans.loans_typed_load(spark, data_dir).count()
    assert spacers > 0 and spacers + typed == total


def test_approximate_quartiles_stay_within_rank_error(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    clean = cars.car_ads_clean(spark, data_dir)
    approx = {r["column"]: r for r in describe_numeric(clean, cars.NUMERIC_COLUMNS, 0.01).collect()}
    for c in cars.NUMERIC_COLUMNS:
        values = sorted(r[0] for r in clean.select(c).where(F.col(c).isNotNull()).collect())
        n = len(values)
        for q, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            exact_pos = (n - 1) * p
            v = approx[c][q]
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, f"{c} {q}: {v} is not a value of the column"
            assert min(abs(i - exact_pos) for i in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_counts(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    rows = loans.loan_records(spark, data_dir).where(~loans.is_spacer())
    cols = [c for c in loans.TEXT_COLUMNS]
    exact = {r["column"]: r["distinct"] for r in cardinality_profile(rows, cols).collect()}
    approx = {r["column"]: r for r in approx_cardinality_profile(rows, cols).collect()}
    for c in cols:
        if exact[c] <= 50:
            assert approx[c]["distinct"] == exact[c]
        else:
            assert abs(approx[c]["distinct"] - exact[c]) <= 0.05 * exact[c]


def test_resume_lists_nothing_once_pending_tickers_are_loaded(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    wanted = prices.ticker_listing_screen(spark, data_dir).where(F.col("reason").isNull()).select(
        F.col("symbol").alias("ticker")
    )
    loaded = prices.read_price_bars(spark, data_dir).select("ticker")
    pending = prices.pending_tickers(wanted, loaded)
    assert prices.pending_tickers(wanted, loaded.unionByName(pending)).count() == 0
    assert prices.pending_tickers(wanted, loaded, force=True).count() == wanted.distinct().count()


def test_nearest_trading_day_covers_the_calendar(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    got = prices.nearest_trading_day(spark, data_dir)
    days = {r[0] for r in prices.bars(spark, data_dir).select("trade_date").distinct().collect()}
    rows = got.collect()
    first, last = min(days), max(days)
    assert len(rows) == (last - first).days + 1
    for r in rows[:400]:
        best = min(days, key=lambda d: (abs((d - r["probe_date"]).days), d))
        assert r["trading_day"] == best
        assert r["gap_days"] == (best - r["probe_date"]).days
    assert isinstance(first, datetime.date)


def test_market_step_counts_follow_the_steps(spark):
    data_dir = os.path.join(data_root(), "odd")
    steps = {r["step"]: r["rows"] for r in apps.market_step_counts(spark, data_dir).collect()}
    raw = apps.listing(spark, data_dir)
    assert steps["input"] == raw.count()
    assert steps["well_formed"] == raw.count() - apps.app_malformed_rows(spark, data_dir).count()
    assert steps["latest_snapshot"] == apps.app_latest_snapshot(spark, data_dir).count()
    assert steps["free"] == apps.market_apps(raw).count()
    assert steps["input"] >= steps["well_formed"] >= steps["latest_snapshot"] >= steps["mostly_ascii"] >= steps["free"]


def test_distributed_quartiles_match_the_map_based_ones(spark):
    df = spark.range(0, 20011).select(
        ((F.col("id") * 7919) % 100003 / 7.0).alias("x"), (F.col("id") % 5).cast("int").alias("k")
    ).union(spark.createDataFrame([(None, 1)], "x double, k int"))
    from tablewright.operators.quantiles import exact_quantiles

    want = df.select(F.percentile("x", [0.25, 0.5, 0.75])).first()[0]
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).drop("column").first()
    assert all(abs(g - w) < 1e-9 for g, w in zip(got, want))
    described = {r['column']: r for r in describe_numeric(df, ["x", "k"]).collect()}
    assert (described["k"].q25, described["k"].q50, described["k"].q75) == (1.0, 2.0, 3.0)


def test_block_composition_matches_a_plain_count(spark):
    import random
    import tempfile

    from tablewright.plans.reads import read_block_composition

    rng = random.Random(11)
    made_up = {i: "".join(rng.choice("ATCGN") for _ in range(20)) for i in rng.sample(range(1, 100_000), 997)}
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(list(made_up.items()), "read_id long, sense string").write.parquet(f"{folder}/seq_reads.parquet")
    got = {r["block_start"]: r for r in read_block_composition(spark, folder, blocks=10, stretch=500).collect()}
    strands = [made_up[i] for i in sorted(made_up)]
    assert sorted(got) == list(range(0, 997, 100))
    for start, row in got.items():
        block = "".join(strands[start : start + 100])
        bases = len(block) - block.count("N")
        assert row["reads"] == len(strands[start : start + 100])
        assert all(abs(row[b.lower()] - block.count(b) / bases) < 1e-12 for b in "ATCG")
