"""What prices say once splits are taken into account: traded prices, risk, and moves with the market.

Recorded closes are divided by the ratio of every later split, so old ones can
be far from any price that was paid.  Returns are free of this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formatting import as_currency, as_multiple, as_percent, caseless_capture, first_field, full_name
from ..functions.text import whitespace_trim
from ..operators.ranking import top_k
from ..session import checkpoint_root
from ..sources.tables import read_table
from .prices import BARS_SQL, bars_by_ticker, holding_returns_of, returns_of


def traded_prices(bar_rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Each close times the ratios of all splits after its day.

    A security splits a few times in its life, so its splits join its bars as
    one short list and no bar is ever compared with another ticker's splits.
    """
    known = splits.where(F.col("ratio") > 0).select("ticker", "split_date", "ratio").distinct()
    lists = known.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("split_date", "ratio"))).alias("splits"))
    later = F.filter("splits", lambda s: s["split_date"] > F.col("trade_date"))
    placed = bar_rows.join(lists, "ticker", "left").select("ticker", "trade_date", "close", F.coalesce(later, F.array()).alias("later"))
    factor = F.aggregate("later", F.lit(1.0), lambda product, s: product * s["ratio"])
    return placed.select(
        "ticker", "trade_date", "close", F.size("later").cast("bigint").alias("later_splits"), (F.col("close") * factor).alias("traded_close")
    )


def as_traded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price at which each share really traded on each day."""
    return traded_prices(bars_by_ticker(spark, data_dir), read_table(spark, data_dir, "stock_splits"))


def risk_of(bar_rows: DataFrame) -> DataFrame:
    """Per ticker: mean, volatility and worst of its daily returns, and its deepest fall from a peak.

    Peak and previous day come from one window over the ticker's bars.
    """
    series = Window.partitionBy("ticker").orderBy("trade_date")
    peak = F.max("adj_close").over(series)
    days = returns_of(bar_rows, "adj_close", peak.alias("peak"))
    fall = F.when(F.col("peak") > 0, F.col("adj_close") / F.col("peak") - 1)
    risk = days.groupBy("ticker").agg(
        F.count("daily_return").alias("returns"), F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("volatility"), F.min("daily_return").alias("worst_return"), F.min(fall).alias("max_drawdown"),
    )
    return risk.where(F.col("returns") > 0)


def ticker_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every ticker that has a return at all."""
    return risk_of(bars_by_ticker(spark, data_dir))


def market_beta(bar_rows: DataFrame) -> DataFrame:
    """How each ticker's returns follow the market's, the median return of all tickers on a day.

    NULL where either side never varies.
    """
    returns = returns_of(bar_rows).where(F.col("daily_return").isNotNull())
    # A day's returns meet in one task: one per listed security.
    market = F.median("daily_return").over(Window.partitionBy("trade_date"))
    own, whole = F.col("daily_return"), F.col("market_return")
    together, spread = F.covar_samp(own, whole), F.stddev_samp(whole)
    return returns.withColumn("market_return", market).groupBy("ticker").agg(
        F.count("*").alias("days"),
        F.when(F.min(whole) < F.max(whole), F.try_divide(together, spread * spread)).alias("beta"),
        F.when((F.min(whole) < F.max(whole)) & (F.min(own) < F.max(own)), F.try_divide(together, spread * F.stddev_samp(own))).alias("correlation"),
    )


def ticker_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta and correlation of every ticker with the whole market."""
    return market_beta(bars_by_ticker(spark, data_dir))


def top_returns_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best holdings as a table to print: names from the exchange listing, figures as text."""
    best = top_k(holding_returns_of(bars_by_ticker(spark, data_dir)), [F.col("total_return").desc(), F.col("ticker")], k, "position")
    checkpoint_root(spark)
    best = best.checkpoint()
    listing = read_table(spark, data_dir, "ticker_listing").select(F.upper(whitespace_trim(F.col("symbol"))).alias("ticker"), "security_name")
    # ``best`` holds at most k rows.
    names = listing.join(F.broadcast(best.select("ticker")), "ticker", "left_semi").groupBy("ticker").agg(F.min("security_name").alias("name"))
    company, share_class = first_field(F.col("name")), caseless_capture(F.col("name"), r"\b(class [a-z])\b")
    return best.join(F.broadcast(names), "ticker", "left").select(
        "position", "ticker", F.coalesce(full_name(company, share_class), company).alias("security"),
        as_currency(F.col("last_close")).alias("last_close"), as_multiple(F.col("total_return") + 1).alias("worth"),
        as_percent(F.col("annualised")).alias("a_year"),
    )


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_RETURNS_SQL = f"""
{BARS_SQL},
days AS (SELECT ticker, trade_date, adj_close, max(adj_close) OVER series AS peak,
                adj_close / nullif(lag(adj_close) OVER series, 0) - 1 AS daily_return
         FROM bars WINDOW series AS (PARTITION BY ticker ORDER BY trade_date))
"""

AS_TRADED_PRICES_SQL = f"""
WITH {BARS_SQL}, s AS (SELECT DISTINCT ticker, split_date, ratio FROM stock_splits WHERE ratio > 0)
SELECT b.ticker, b.trade_date, b.close, count(s.ratio) AS later_splits, b.close * coalesce(product(s.ratio), 1) AS traded_close
FROM bars b LEFT JOIN s ON s.ticker = b.ticker AND s.split_date > b.trade_date
GROUP BY b.ticker, b.trade_date, b.close
"""

TICKER_RISK_REPORT_SQL = f"""
WITH {_RETURNS_SQL}
SELECT ticker, count(daily_return) AS returns, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility,
       min(daily_return) AS worst_return, min(CASE WHEN peak > 0 THEN adj_close / peak - 1 END) AS max_drawdown
FROM days GROUP BY ticker HAVING count(daily_return) > 0
"""

TICKER_MARKET_BETA_SQL = f"""
WITH {_RETURNS_SQL},
market AS (SELECT trade_date, median(daily_return) AS m FROM days GROUP BY trade_date)
SELECT ticker, count(*) AS days, CASE WHEN min(m) < max(m) THEN covar_samp(daily_return, m) / var_samp(m) END AS beta,
       CASE WHEN min(m) < max(m) AND min(daily_return) < max(daily_return) THEN corr(daily_return, m) END AS correlation
FROM days JOIN market USING (trade_date) WHERE daily_return IS NOT NULL GROUP BY ticker
"""
