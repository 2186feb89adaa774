"""Price capture runs: which tickers to fetch, which failed and why, which days are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.csv import listed_key
from ..sources.keyed_csv import write_keyed_csv
from ..sources.tables import read_table
from .prices import read_price_bars

NO_DATA = "no data returned"


def key_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tickers of a plain text list, each with its line's number; repeats stay."""
    lines = read_table(spark, data_dir, "ticker_list")
    return lines.select("line_id", listed_key(F.col("line")).alias("ticker")).where(F.col("ticker").isNotNull())


def run_outcomes(log: DataFrame) -> DataFrame:
    """Per run and ticker: attempts, whether one succeeded, and the last attempt's error.

    An attempt succeeds if it returns rows.  Copies of an attempt share its id
    and count once.  One aggregate finds all of it.
    """
    last = F.struct("attempt_no", "attempt_id")
    return log.groupBy("run_id", "ticker").agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.coalesce(F.bool_or(F.col("rows_returned") > 0), F.lit(False)).alias("succeeded"),
        F.max_by(F.coalesce("error", F.lit(NO_DATA)), last).alias("reason"),
    )


def failed_captures(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(~F.col("succeeded")).select("run_id", "ticker", "attempts", "reason")


def failed_shares(outcomes: DataFrame) -> DataFrame:
    """Per run: tickers attempted, tickers failed, and their share."""
    runs = outcomes.groupBy("run_id").agg(F.count("*").alias("attempted"), F.count_if(~F.col("succeeded")).alias("failed"))
    return runs.withColumn("failed_share", F.col("failed") / F.col("attempted"))


def write_failure_reports(outcomes: DataFrame, path: str) -> None:
    """Write ``failures/run_id=N`` with the columns symbol and reason, and ``shares`` with one row per run."""
    failures = failed_captures(outcomes).select("run_id", F.col("ticker").alias("symbol"), "reason")
    write_keyed_csv(failures, "run_id", f"{path}/failures", order=["symbol"], name_files_by_key=False)
    failed_shares(outcomes).repartition(1).write.option("header", True).csv(f"{path}/shares")


def price_capture_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's report files, and return the tickers that no attempt of a run could fetch."""
    path = fresh_dir(spark, "capture-runs")
    run_outcomes(read_table(spark, data_dir, "capture_log")).write.parquet(f"{path}/outcomes")
    outcomes = spark.read.parquet(f"{path}/outcomes")
    write_failure_reports(outcomes, path)
    return failed_captures(outcomes)


def capture_run_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the tickers that a run tried it could not fetch."""
    return failed_shares(run_outcomes(read_table(spark, data_dir, "capture_log")))


def coverage_gaps(bar_rows: DataFrame) -> DataFrame:
    """Runs of trading days that a ticker lacks between its first and its last.

    Trading days are those on which any ticker has a row.  Each covered day
    meets its place among them and the days next to it, so a gap shows between
    two covered days of a ticker and no missing day is ever listed.
    """
    covered = bar_rows.select("ticker", "trade_date").where("ticker is not null and trade_date is not null")
    # One row per trading day, about 250 a year, so one task can number them.
    calendar = Window.orderBy("trade_date")
    days = covered.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(calendar).cast("bigint").alias("number"),
        F.lag("trade_date").over(calendar).alias("day_before"), F.lead("trade_date").over(calendar).alias("day_after"),
    )
    own = Window.partitionBy("ticker").orderBy("trade_date")
    steps = covered.repartition("ticker").distinct().join(days, "trade_date").select(
        "ticker", F.lag("day_after").over(own).alias("gap_start"), F.col("day_before").alias("gap_end"),
        (F.col("number") - F.lag("number").over(own) - 1).alias("missing_days"),
    )
    return steps.where(F.col("missing_days") > 0)


def price_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holes in every ticker's history, which a resumed capture would not notice."""
    return coverage_gaps(read_price_bars(spark, data_dir))


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

KEY_LIST_SCAN_SQL = r"""
WITH t AS (SELECT line_id, line, upper(regexp_replace(line, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS ticker
           FROM ticker_list)
SELECT line_id, ticker FROM t WHERE NOT starts_with(line, '#') AND ticker <> ''
"""

_OUTCOMES_SQL = """
outcomes AS (
  SELECT run_id, ticker, count(DISTINCT attempt_id) AS attempts, coalesce(bool_or(rows_returned > 0), false) AS succeeded,
         arg_max(coalesce(error, 'no data returned'), (attempt_no, attempt_id)) AS reason
  FROM capture_log GROUP BY run_id, ticker)
"""

PRICE_CAPTURE_FAILURES_SQL = f"WITH {_OUTCOMES_SQL} SELECT run_id, ticker, attempts, reason FROM outcomes WHERE NOT succeeded"

CAPTURE_RUN_SHARES_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT run_id, count(*) AS attempted, count(*) FILTER (WHERE NOT succeeded) AS failed,
       count(*) FILTER (WHERE NOT succeeded) / count(*) AS failed_share
FROM outcomes GROUP BY run_id
"""

PRICE_COVERAGE_GAPS_SQL = """
WITH days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS number
              FROM (SELECT DISTINCT trade_date FROM price_bars)),
spans AS (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date FROM price_bars GROUP BY ticker),
missing AS (SELECT s.ticker, d.trade_date, d.number FROM spans s JOIN days d ON d.trade_date BETWEEN s.first_date AND s.last_date
            WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.ticker = s.ticker AND b.trade_date = d.trade_date)),
runs AS (SELECT *, number - row_number() OVER (PARTITION BY ticker ORDER BY number) AS run FROM missing)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days FROM runs GROUP BY ticker, run
"""
