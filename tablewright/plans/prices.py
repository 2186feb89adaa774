"""Daily price series: ingest, quality screen, returns, volume and calendars.

Capture files may repeat rows and re-send the last days of a ticker with
later corrections, so every analysis starts from the *bars*: per (ticker,
trade_date) the row with the greatest ``captured_at``.  Bars are unique per
ticker and calendar day, so one ticker's series is bounded by the calendar
(about 250 rows a year); per-ticker windows therefore never see more rows
than there are trading days, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import whitespace_trim
from ..operators.latest import latest_per_key
from ..operators.ranking import both_ends, top_k, top_n_per_group
from ..session import checkpoint_root, fresh_dir
from ..sources.keyed_csv import read_keyed_csv, write_keyed_csv
from ..sources.tables import read_table, table_path

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("captured_at", T.TimestampNTZType()),
    ]
)

# Security names that mark instruments other than common equity: whole words
# ETN, ETF, Right(s), Unit(s); words starting Warrant or Debenture; and the
# phrases below.  Matched ignoring case.
NON_EQUITY_PATTERN = (
    r"(?i)\bETN\b|\bETF\b|\bRights?\b|\bUnits?\b|\bWarrant|\bDebenture"
    r"|Exchange-Traded|Exchange Traded|Depositary Share|Depositary Receipt"
    r"|Preferred|Closed End Fund|Notes? due"
)

INFINITY = float("inf")


# --------------------------------------------------------------------------
# Bars


def read_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw capture rows, read with the declared schema (no inference)."""
    return spark.read.schema(PRICE_SCHEMA).parquet(table_path(data_dir, "price_bars"))


def latest_bars(raw: DataFrame) -> DataFrame:
    """Per (ticker, trade_date) the capture with the greatest ``captured_at``."""
    return latest_per_key(raw, ["ticker", "trade_date"], "captured_at")


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_bars(read_price_bars(spark, data_dir))


def bars_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same bars dealt out by ticker first, which later steps per ticker reuse: one shuffle in all."""
    return latest_bars(read_price_bars(spark, data_dir).repartition("ticker"))


def write_price_table(bar_rows: DataFrame, path: str) -> None:
    """Write bars as a Parquet table partitioned by ticker.

    The content is a function of the input alone, so writing again over the
    same input (or input that repeats loaded rows) gives the same table.
    """
    bar_rows.repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(path)


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """A table that ``write_price_table`` wrote, columns in the declared order."""
    return spark.read.schema(PRICE_SCHEMA).parquet(path).select(*PRICE_SCHEMA.fieldNames())


# --------------------------------------------------------------------------
# Per-ticker statistics


def _span(max_close: Column, min_close: Column) -> Column:
    return (
        F.when(max_close.isNull(), F.lit(None).cast("double"))
        .when((min_close == 0) & (max_close > 0), F.lit(INFINITY))
        .when((min_close == 0) & (max_close == 0), F.lit(None).cast("double"))
        .otherwise(F.try_divide(max_close, min_close))
    )


def _adj_breaks(close: Column, adj: Column) -> Column:
    """True when close and adjusted close disagree beyond a relative tolerance."""
    return (
        F.when(close.isNull() & adj.isNull(), F.lit(False))
        .when(close.isNull() | adj.isNull(), F.lit(True))
        .otherwise(~(F.abs(close - adj) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(adj)))
    )


def ticker_close_stats(bar_rows: DataFrame) -> DataFrame:
    """One pass over the bars: every per-ticker close statistic the screens use."""
    stats = bar_rows.groupBy("ticker").agg(
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.max("close").alias("max_close"),
        F.min("close").alias("min_close"),
        F.count(F.lit(1)).alias("trading_days"),
        F.avg("close").alias("avg_close"),
        F.min("trade_date").alias("first_date"),
        F.bool_or(_adj_breaks(F.col("close"), F.col("adj_close"))).alias("adj_differs"),
    )
    return stats.withColumn("span", _span(F.col("max_close"), F.col("min_close")))


def quality_screen(bar_rows: DataFrame, max_span: float = 1000) -> DataFrame:
    stats = ticker_close_stats(bar_rows)
    return stats.select(
        "ticker", "first_close", "last_close", "max_close", "min_close", "trading_days", "span",
        F.coalesce(F.col("span") > F.lit(max_span), F.lit(False)).alias("suspect"),
        "adj_differs",
    )


def quality_summary(screen: DataFrame) -> DataFrame:
    """Suspect count and share of tickers."""
    return screen.agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if("suspect").alias("suspects"),
        F.avg(F.col("suspect").cast("double")).alias("suspect_share"),
    )


def holding_returns_of(bar_rows: DataFrame) -> DataFrame:
    """Buy-and-hold return from first to last non-NULL adjusted close."""
    per = (
        bar_rows.where(F.col("adj_close").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.min_by("adj_close", "trade_date").alias("first_close"),
            F.max_by("adj_close", "trade_date").alias("last_close"),
        )
        .withColumn("days", F.datediff("last_date", "first_date"))
        .where((F.col("n") >= 2) & (F.col("first_close") > 0) & (F.col("days") > 0))
    )
    total = F.col("last_close") / F.col("first_close") - 1
    growth = F.col("total_return") + 1
    return (
        per.withColumn("total_return", total)
        .withColumn(
            "annualised",
            F.when(growth < 0, F.lit(None).cast("double")).otherwise(
                F.pow(growth, F.lit(365.25) / F.col("days")) - 1
            ),
        )
        .select(
            "ticker", "first_close", "last_close", "total_return", "annualised",
            (F.col("days") / F.lit(365.25)).alias("years"), "first_date",
        )
    )


# --------------------------------------------------------------------------
# Queries


def price_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed price table, one row per ticker and date, latest capture wins; return it as stored."""
    path = fresh_dir(spark, "price-table")
    write_price_table(bars(spark, data_dir), path)
    return read_price_table(spark, path)


def returns_of(bar_rows: DataFrame, *also: Column | str) -> DataFrame:
    """Day-over-day return of adj_close within each ticker's own bars, and the columns ``also``."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev = F.lag("adj_close").over(w)
    return bar_rows.select(
        "ticker", "trade_date",
        (F.try_divide(F.col("adj_close"), F.when(prev != 0, prev)) - 1).alias("daily_return"), *also,
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """adj_close over the previous bar's adj_close, minus 1, per ticker."""
    return returns_of(bars_by_ticker(spark, data_dir))


def volume_leaders(bar_rows: DataFrame, n: int = 1) -> DataFrame:
    """The n bars with the highest volume per day; ties go to the greater ticker."""
    traded = bar_rows.where(F.col("volume").isNotNull())
    ranked = top_n_per_group(traded, ["trade_date"], [F.col("volume").desc(), F.col("ticker").desc()], n)
    return ranked.select("trade_date", F.col("position").cast("int").alias("position"), "ticker", "volume")


def daily_volume_leaders(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The n most traded tickers per day; ties go to the greater ticker."""
    return volume_leaders(bars(spark, data_dir), n)


def daily_market_volume(bar_rows: DataFrame) -> DataFrame:
    return bar_rows.groupBy("trade_date").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("tickers_reporting"),
    )


def volume_spikes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k days of highest total volume, as multiples of the median day."""
    daily = daily_market_volume(bars(spark, data_dir))
    median = daily.select(F.median("total_volume")).scalar()
    top = top_k(daily, [F.col("total_volume").desc(), F.col("trade_date")], k)
    return top.select(
        "trade_date", "total_volume",
        F.round(F.try_divide(F.col("total_volume").cast("double"), F.when(median != 0, median)), 1).alias("vs_median"),
        "tickers_reporting",
    )


def volume_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trading days and the median daily total volume."""
    daily = daily_market_volume(bars(spark, data_dir))
    return daily.agg(F.count(F.lit(1)).alias("trading_days"), F.median("total_volume").alias("median_volume"))


def volume_by_date_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day, the (volume, ticker) pairs, volume ascending, NULLs first.

    A day's list holds one entry per ticker that traded, so its size is
    bounded by the number of listed tickers.
    """
    per_day = bars(spark, data_dir).groupBy("trade_date").agg(
        F.sort_array(F.collect_list(F.struct("volume", "ticker"))).alias("trades")
    )
    return per_day.select("trade_date", "trades", F.size("trades").cast("bigint").alias("n_trades"))


def nearest_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day from the first to the last trading day, mapped to the
    nearest trading day (the earlier on ties).

    Each trading day, of which there are about 250 a year, finds the next one
    and generates the calendar days up to it, so no days are compared pairwise.
    """
    days = read_price_bars(spark, data_dir).select("trade_date").distinct()
    nxt = days.withColumn("next_day", F.lead("trade_date").over(Window.orderBy("trade_date")))
    span_end = F.coalesce(F.date_sub(F.col("next_day"), 1), F.col("trade_date"))
    probes = nxt.select("trade_date", "next_day", F.explode(F.sequence("trade_date", span_end)).alias("probe_date"))
    to_prev = F.datediff("probe_date", "trade_date")
    to_next = F.datediff("next_day", "probe_date")
    nearest = F.when(F.col("next_day").isNull() | (to_prev <= to_next), F.col("trade_date")).otherwise(F.col("next_day"))
    return probes.select("probe_date", nearest.alias("trading_day")).select(
        "probe_date", "trading_day",
        (F.col("probe_date") == F.col("trading_day")).alias("is_trading_day"),
        F.datediff("trading_day", "probe_date").cast("int").alias("gap_days"),
    )


def price_quality_screen(spark: SparkSession, data_dir: str, max_span: float = 1000) -> DataFrame:
    """Per ticker: first, last and extreme closes, span, suspect flag, adj_close check."""
    return quality_screen(bars(spark, data_dir), max_span)


def price_quality_summary(spark: SparkSession, data_dir: str, max_span: float = 1000) -> DataFrame:
    """How many tickers the quality screen flags, and their share."""
    return quality_summary(price_quality_screen(spark, data_dir, max_span))


def ticker_mean_close_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with a mean close and the median of those means, before screening."""
    stats = ticker_close_stats(bars(spark, data_dir)).where(F.col("avg_close").isNotNull())
    return stats.agg(F.count(F.lit(1)).alias("tickers"), F.median("avg_close").alias("median_avg_close"))


def screened_ticker_means(
    spark: SparkSession, data_dir: str, max_span: float = 1000, min_days: int = 1000
) -> DataFrame:
    """Mean close of tickers whose span and history pass the screen."""
    stats = ticker_close_stats(bars(spark, data_dir))
    passing = stats.where((F.col("span") <= F.lit(max_span)) & (F.col("trading_days") >= F.lit(min_days)))
    return passing.select("ticker", "avg_close", "trading_days", "first_date", "span")


def screened_summary(spark: SparkSession, data_dir: str, max_span: float = 1000, min_days: int = 1000) -> DataFrame:
    """Tickers excluded by the screen and the median mean close of those kept."""
    stats = ticker_close_stats(bars(spark, data_dir))
    passes = (F.col("span") <= F.lit(max_span)) & (F.col("trading_days") >= F.lit(min_days))
    return stats.agg(
        F.count_if(~F.coalesce(passes, F.lit(False))).alias("excluded"),
        F.median(F.when(passes, F.col("avg_close"))).alias("median_avg_close"),
    )


def ticker_close_extremes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k lowest and k highest mean closes, before any screening."""
    stats = ticker_close_stats(bars(spark, data_dir)).where(F.col("avg_close").isNotNull())
    ends = both_ends(
        stats,
        [F.col("avg_close").asc(), F.col("ticker")],
        [F.col("avg_close").desc(), F.col("ticker")],
        k, "rank", "lowest", "highest",
    )
    return ends.select("rank", "ticker", "avg_close", "trading_days", "first_date")


def holding_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and annualised buy-and-hold return per ticker."""
    return holding_returns_of(bars(spark, data_dir))


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers evaluated and excluded, median total return, share that lost money."""
    bar_rows = bars(spark, data_dir)
    returns = holding_returns_of(bar_rows)
    all_tickers = read_price_bars(spark, data_dir).select(F.count_distinct("ticker")).scalar()
    return returns.agg(
        F.count(F.lit(1)).alias("evaluated"),
        (all_tickers - F.count(F.lit(1))).alias("excluded"),
        F.median("total_return").alias("median_total_return"),
        F.avg((F.col("total_return") < 0).cast("double")).alias("lost_share"),
    )


def top_returns(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best tickers by total and by annualised return, and their overlap."""
    # Both rankings read the per-ticker returns, checkpointed once.
    checkpoint_root(spark)
    returns = holding_returns_of(bars(spark, data_dir)).checkpoint(eager=True)
    by_total = top_k(returns, [F.col("total_return").desc(), F.col("ticker")], k, "position").withColumn(
        "ranking", F.lit("total")
    )
    by_year = top_k(
        returns, [F.col("annualised").desc_nulls_last(), F.col("ticker")], k, "position"
    ).withColumn("ranking", F.lit("annualised"))
    both = by_total.unionByName(by_year)
    # At most 2k rows reach this window.
    in_both = F.count(F.lit(1)).over(Window.partitionBy("ticker")) > 1
    return both.select(
        "ranking", "position", "ticker", "total_return", "annualised", "years", "first_date",
        in_both.alias("in_both"),
    )


def top_returns_overlap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How many tickers are in both top-k lists (by total and by annualised return)."""
    ranked = top_returns(spark, data_dir, k)
    return ranked.where(F.col("ranking") == "total").agg(F.count_if("in_both").alias("overlap"))


def split_factor_check(spark: SparkSession, data_dir: str, k: int = 3, max_span: float = 1000) -> DataFrame:
    """Recorded splits of the k widest-span suspect tickers."""
    screen = quality_screen(bars(spark, data_dir), max_span)
    chosen = top_k(screen.where("suspect"), [F.col("span").desc(), F.col("ticker")], k).select(
        "ticker", F.col("span").alias("observed_span")
    )
    splits = read_table(spark, data_dir, "stock_splits").select("ticker", "split_date", "ratio").distinct()
    # ``chosen`` holds at most k rows.
    per_ticker = (
        splits.join(F.broadcast(chosen.select("ticker")), "ticker", "left_semi")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("split_count"),
            F.count_if(F.col("ratio") < 1).alias("reverse_count"),
            F.product(F.lit(1.0) / F.col("ratio")).alias("implied_factor"),
        )
    )
    return chosen.join(per_ticker, "ticker", "left").select(
        "ticker",
        F.coalesce("split_count", F.lit(0)).cast("bigint").alias("split_count"),
        F.coalesce("reverse_count", F.lit(0)).cast("bigint").alias("reverse_count"),
        F.coalesce("implied_factor", F.lit(1.0)).alias("implied_factor"),
        "observed_span",
    )


def close_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trading date with all closes of the day, by ticker in alphabetical order.

    ``closes`` is a map, so ``closes['ABCDE']`` is that ticker's column, and a
    new ticker changes neither the schema nor the plan.
    """
    day = F.sort_array(F.collect_list(F.struct("ticker", "close")))
    return bars(spark, data_dir).groupBy("trade_date").agg(F.map_from_entries(day).alias("closes"))


def export_records(bar_rows: DataFrame) -> DataFrame:
    """Bars in the capture file format: ISO date, prices to 4 places, volume as is."""
    return bar_rows.select(
        "ticker",
        F.date_format("trade_date", "yyyy-MM-dd").alias("date"),
        *[F.round(c, 4).alias(c) for c in ["open", "high", "low", "close"]],
        F.round(F.coalesce("adj_close", "close"), 4).alias("adj_close"),
        "volume",
    )


def price_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one capture file per ticker and return the records that the files hold."""
    path = fresh_dir(spark, "price-files")
    write_capture_files(bars(spark, data_dir), path)
    as_written = T.StructType([T.StructField("date", T.StringType()), *CAPTURE_SCHEMA.fields[1:]])
    return read_keyed_csv(spark, path, as_written, "ticker")


def screen_listing(listing: DataFrame, common_only: bool = True) -> DataFrame:
    """Label every directory row with the first reason to skip it, or NULL to keep it."""
    symbol = F.upper(whitespace_trim(F.col("symbol")))

    def flag(c: str) -> Column:
        return F.upper(whitespace_trim(F.col(c))) == F.lit("Y")

    reason = (
        F.when(F.coalesce(flag("test_issue"), F.lit(False)), F.lit("test"))
        .when(F.lit(common_only) & F.coalesce(flag("etf"), F.lit(False)), F.lit("etf"))
        .when(
            F.lit(common_only) & F.coalesce(F.col("security_name").rlike(NON_EQUITY_PATTERN), F.lit(False)),
            F.lit("non_equity"),
        )
        .when(F.col("symbol_clean").rlike(r"\P{L}"), F.lit("suffixed"))
    )
    cleaned = listing.withColumn("symbol_clean", symbol).where(
        F.col("symbol_clean").isNotNull()
        & (F.col("symbol_clean") != "")
        & ~F.col("symbol_clean").startswith("FILE CREATION")
    )
    return cleaned.select(F.col("symbol_clean").alias("symbol"), "security_name", reason.alias("reason"))


def ticker_listing_screen(spark: SparkSession, data_dir: str, common_only: bool = True) -> DataFrame:
    """The symbol directory with each security's exclusion reason (NULL = kept)."""
    return screen_listing(read_table(spark, data_dir, "ticker_listing"), common_only)


def listing_reason_counts(spark: SparkSession, data_dir: str, common_only: bool = True) -> DataFrame:
    """Rows per reason, kept rows under 'kept'."""
    screened = ticker_listing_screen(spark, data_dir, common_only)
    return screened.groupBy(F.coalesce("reason", F.lit("kept")).alias("reason")).count()


def pending_tickers(wanted: DataFrame, loaded: DataFrame, force: bool = False) -> DataFrame:
    """Wanted tickers not yet loaded; every wanted ticker when forced."""
    wanted = wanted.select("ticker").distinct()
    if force:
        return wanted
    return wanted.join(loaded.select("ticker").distinct(), "ticker", "left_anti")


def price_capture_resume(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Tickers a restarted capture still has to fetch."""
    wanted = ticker_listing_screen(spark, data_dir, True).where(F.col("reason").isNull()).select(
        F.col("symbol").alias("ticker")
    )
    loaded = read_price_bars(spark, data_dir).select("ticker")
    return pending_tickers(wanted, loaded, force)


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

BARS_SQL = """
bars AS (SELECT * FROM price_bars
         QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY captured_at DESC) = 1)
"""

PRICE_FILES_INGEST_SQL = f"WITH {BARS_SQL} SELECT * FROM bars"

DAILY_RETURNS_SQL = f"""
WITH {BARS_SQL},
p AS (SELECT ticker, trade_date, adj_close,
             lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM bars)
SELECT ticker, trade_date,
       CASE WHEN prev IS NULL OR prev = 0 OR adj_close IS NULL THEN NULL ELSE adj_close / prev - 1 END
         AS daily_return
FROM p
"""

DAILY_VOLUME_LEADERS_SQL = f"""
WITH {BARS_SQL},
r AS (SELECT trade_date, ticker, volume,
             row_number() OVER (PARTITION BY trade_date ORDER BY volume DESC, ticker DESC) AS position
      FROM bars WHERE volume IS NOT NULL)
SELECT trade_date, CAST(position AS INTEGER) AS position, ticker, volume FROM r WHERE position <= 1
"""

VOLUME_SPIKES_SQL = f"""
WITH {BARS_SQL},
d AS (SELECT trade_date, CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
             count(*) AS tickers_reporting FROM bars GROUP BY trade_date),
m AS (SELECT median(total_volume) AS med FROM d)
SELECT trade_date, total_volume,
       CASE WHEN m.med = 0 THEN NULL ELSE round(total_volume / m.med, 1) END AS vs_median,
       tickers_reporting
FROM d, m
ORDER BY total_volume DESC, trade_date
LIMIT 10
"""

VOLUME_BY_DATE_LISTS_SQL = f"""
WITH {BARS_SQL}
SELECT trade_date,
       list({{'volume': volume, 'ticker': ticker}} ORDER BY volume ASC NULLS FIRST, ticker ASC) AS trades,
       count(*) AS n_trades
FROM bars GROUP BY trade_date
"""

NEAREST_TRADING_DAY_SQL = """
WITH d AS (SELECT DISTINCT trade_date FROM price_bars),
probes AS (SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE)
             AS probe_date FROM d),
pv AS (SELECT p.probe_date, d.trade_date AS prev_day FROM probes p ASOF LEFT JOIN d ON p.probe_date >= d.trade_date),
nx AS (SELECT p.probe_date, d.trade_date AS next_day FROM probes p ASOF LEFT JOIN d ON p.probe_date <= d.trade_date),
j AS (SELECT pv.probe_date,
             CASE WHEN next_day IS NULL THEN prev_day WHEN prev_day IS NULL THEN next_day
                  WHEN pv.probe_date - prev_day <= next_day - pv.probe_date THEN prev_day ELSE next_day END
               AS trading_day
      FROM pv JOIN nx ON pv.probe_date = nx.probe_date)
SELECT probe_date, trading_day, probe_date = trading_day AS is_trading_day,
       CAST(trading_day - probe_date AS INTEGER) AS gap_days
FROM j
"""

_STATS_SQL = """
stats AS (
  SELECT ticker,
         arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close,
         max(close) AS max_close, min(close) AS min_close, count(*) AS trading_days,
         avg(close) AS avg_close, min(trade_date) AS first_date,
         bool_or(CASE WHEN close IS NULL AND adj_close IS NULL THEN false
                      WHEN close IS NULL OR adj_close IS NULL THEN true
                      ELSE NOT (abs(close - adj_close) <= 1e-8 + 1e-5 * abs(adj_close)) END) AS adj_differs
  FROM bars GROUP BY ticker),
stats2 AS (
  SELECT *, CASE WHEN max_close IS NULL THEN NULL
                 WHEN min_close = 0 AND max_close > 0 THEN CAST('inf' AS DOUBLE)
                 WHEN min_close = 0 AND max_close = 0 THEN NULL
                 ELSE max_close / min_close END AS span
  FROM stats)
"""

PRICE_QUALITY_SCREEN_SQL = f"""
WITH {BARS_SQL}, {_STATS_SQL}
SELECT ticker, first_close, last_close, max_close, min_close, trading_days, span,
       coalesce(span > 1000, false) AS suspect, adj_differs
FROM stats2
"""

SCREENED_TICKER_MEANS_SQL = f"""
WITH {BARS_SQL}, {_STATS_SQL}
SELECT ticker, avg_close, trading_days, first_date, span FROM stats2
WHERE span <= 1000 AND trading_days >= 1000
"""

TICKER_CLOSE_EXTREMES_SQL = f"""
WITH {BARS_SQL}, {_STATS_SQL},
s AS (SELECT * FROM stats2 WHERE avg_close IS NOT NULL),
lo AS (SELECT 'lowest' AS rank, ticker, avg_close, trading_days, first_date FROM s
       ORDER BY avg_close ASC, ticker LIMIT 3),
hi AS (SELECT 'highest' AS rank, ticker, avg_close, trading_days, first_date FROM s
       ORDER BY avg_close DESC, ticker LIMIT 3)
SELECT * FROM lo UNION ALL SELECT * FROM hi
"""

_RETURNS_SQL = """
hr0 AS (SELECT ticker, count(*) AS n, min(trade_date) AS first_date, max(trade_date) AS last_date,
               arg_min(adj_close, trade_date) AS first_close, arg_max(adj_close, trade_date) AS last_close
        FROM bars WHERE adj_close IS NOT NULL GROUP BY ticker),
hr AS (SELECT ticker, first_close, last_close, last_close / first_close - 1 AS total_return,
              CASE WHEN last_close / first_close < 0 THEN NULL
                   ELSE pow(last_close / first_close, 365.25 / (last_date - first_date)) - 1 END AS annualised,
              (last_date - first_date) / 365.25 AS years, first_date
       FROM hr0 WHERE n >= 2 AND first_close > 0 AND last_date - first_date > 0)
"""

HOLDING_RETURNS_SQL = f"WITH {BARS_SQL}, {_RETURNS_SQL} SELECT * FROM hr"

RETURN_SUMMARY_SQL = f"""
WITH {BARS_SQL}, {_RETURNS_SQL}
SELECT count(*) AS evaluated,
       (SELECT count(DISTINCT ticker) FROM price_bars) - count(*) AS excluded,
       median(total_return) AS median_total_return,
       avg(CASE WHEN total_return < 0 THEN 1.0 ELSE 0.0 END) AS lost_share
FROM hr
"""

TOP_RETURNS_SQL = f"""
WITH {BARS_SQL}, {_RETURNS_SQL},
t AS (SELECT 'total' AS ranking, row_number() OVER (ORDER BY total_return DESC, ticker) AS position, * FROM hr),
a AS (SELECT 'annualised' AS ranking,
             row_number() OVER (ORDER BY annualised DESC NULLS LAST, ticker) AS position, * FROM hr),
u AS (SELECT * FROM t WHERE position <= 10 UNION ALL SELECT * FROM a WHERE position <= 10)
SELECT ranking, CAST(position AS INTEGER) AS position, ticker, total_return, annualised, years, first_date,
       count(*) OVER (PARTITION BY ticker) > 1 AS in_both
FROM u
"""

SPLIT_FACTOR_CHECK_SQL = f"""
WITH {BARS_SQL}, {_STATS_SQL},
chosen AS (SELECT ticker, span FROM stats2 WHERE coalesce(span > 1000, false)
           ORDER BY span DESC, ticker LIMIT 3),
s AS (SELECT DISTINCT ticker, split_date, ratio FROM stock_splits),
agg AS (SELECT ticker, count(*) AS split_count, count(*) FILTER (WHERE ratio < 1) AS reverse_count,
               product(1.0 / ratio) AS implied_factor FROM s GROUP BY ticker)
SELECT c.ticker, coalesce(a.split_count, 0) AS split_count, coalesce(a.reverse_count, 0) AS reverse_count,
       coalesce(a.implied_factor, 1.0) AS implied_factor, c.span AS observed_span
FROM chosen c LEFT JOIN agg a ON a.ticker = c.ticker
"""

PRICE_CSV_EXPORT_SQL = f"""
WITH {BARS_SQL}
SELECT ticker, strftime(trade_date, '%Y-%m-%d') AS date, round(open, 4) AS open, round(high, 4) AS high,
       round(low, 4) AS low, round(close, 4) AS close, round(coalesce(adj_close, close), 4) AS adj_close, volume
FROM bars
"""

_LISTING_SQL = r"""
screened AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS sym, security_name,
         upper(regexp_replace(test_issue, '^\s+|\s+$', '', 'g')) AS t,
         upper(regexp_replace(etf, '^\s+|\s+$', '', 'g')) AS e
  FROM ticker_listing),
labelled AS (
  SELECT sym AS symbol, security_name,
         CASE WHEN t = 'Y' THEN 'test'
              WHEN e = 'Y' THEN 'etf'
              WHEN regexp_matches(security_name,
                   '\bETN\b|\bETF\b|\bRights?\b|\bUnits?\b|\bWarrant|\bDebenture|Exchange-Traded|Exchange Traded|Depositary Share|Depositary Receipt|Preferred|Closed End Fund|Notes? due',
                   'i') THEN 'non_equity'
              WHEN regexp_matches(sym, '[^\p{L}]') THEN 'suffixed'
         END AS reason
  FROM screened
  WHERE sym IS NOT NULL AND sym <> '' AND NOT starts_with(sym, 'FILE CREATION'))
"""

TICKER_LISTING_SCREEN_SQL = f"WITH {_LISTING_SQL} SELECT symbol, security_name, reason FROM labelled"

PRICE_CAPTURE_RESUME_SQL = f"""
WITH {_LISTING_SQL}
SELECT DISTINCT symbol AS ticker FROM labelled
WHERE reason IS NULL AND symbol NOT IN (SELECT ticker FROM price_bars WHERE ticker IS NOT NULL)
"""


# --------------------------------------------------------------------------
# Capture files: one CSV per ticker

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)


def write_capture_files(bar_rows: DataFrame, path: str) -> None:
    """One CSV per ticker in the capture format, rows by date, ticker as the file stem."""
    write_keyed_csv(export_records(bar_rows), "ticker", path, order=["date"])


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Capture files back as (ticker, trade_date, prices, volume), declared schema."""
    rows = read_keyed_csv(spark, path, CAPTURE_SCHEMA, "ticker")
    return rows.withColumnRenamed("date", "trade_date")

LISTING_REASON_COUNTS_SQL = f"""
WITH {_LISTING_SQL}
SELECT coalesce(reason, 'kept') AS reason, count(*) AS count FROM labelled GROUP BY 1
"""
