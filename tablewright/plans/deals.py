"""Start-up funding deals: prune, type and append to a table, then inspect it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_iso_date
from ..operators.basics import drop_nulls, prune_columns
from ..sources.catalog import DEFAULT_NAMESPACE, append_batches, ensure_namespace, fresh_table_name, list_columns
from ..sources.tables import read_table

log = logging.getLogger(__name__)

DROPPED = ["company_permalink", "investor_permalink", "investor_category_code", "funded_month", "funded_year",
           "funded_quarter"]


def prepared_deals(raw: DataFrame) -> DataFrame:
    """Unused columns dropped, ``funded_at`` as a date (NULL if not a valid date)."""
    return prune_columns(raw, drop=DROPPED).withColumn("funded_at", parse_iso_date(F.col("funded_at")))


def load_deals(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> str:
    """Append the prepared deals to a fresh table; returns its qualified name."""
    ensure_namespace(spark, namespace)
    qualified = f"{namespace}.{fresh_table_name('funding_deals')}"
    append_batches(prepared_deals(read_table(spark, data_dir, "funding_deals")), qualified)
    return qualified


def deals_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's content after one load into a fresh table, whose columns and types are logged."""
    qualified = load_deals(spark, data_dir)
    log.info("%s: %s", qualified, ", ".join(f"{name} {kind}" for name, kind in list_columns(spark, qualified)))
    return spark.table(qualified)


def funding_rounds(deals: DataFrame) -> DataFrame:
    """One row per round with its amount, which each of its investors' rows repeats.

    A round is a company, type, year and date; a missing date is one, too.
    """
    keys = ["funded_year", "funding_round_type", "company_permalink", "funded_at"]
    return deals.groupBy(*keys).agg(F.max("raised_amount_usd").alias("amount"))


def funding_round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds, companies, investors and money raised, by year and type of round."""
    deals, kind = read_table(spark, data_dir, "funding_deals"), ["funded_year", "funding_round_type"]
    rounds = funding_rounds(deals).groupBy(*kind).agg(
        F.count("*").alias("rounds"), F.count("amount").alias("rounds_with_amount"), F.sum("amount").alias("total_raised")
    )
    parties = deals.groupBy(*kind).agg(
        F.count_distinct("company_permalink").alias("companies"), F.count_distinct("investor_permalink").alias("investors")
    )
    same = [rounds[c].eqNullSafe(parties[c]) for c in kind]
    return rounds.join(parties, same).select(
        *[rounds[c] for c in kind], "rounds", "companies", "investors", "rounds_with_amount", "total_raised"
    )


def shared_companies(backed: DataFrame) -> DataFrame:
    """Pairs of investors who back a company in common, and how far what they back overlaps.

    ``backed`` has one row per investor and company.  Pairs arise only inside
    a company, from its own investors.
    """
    sizes = backed.groupBy("investor").agg(F.count("*").alias("n"))
    a, b = backed.toDF("investor_a", "company"), backed.toDF("investor_b", "company")
    pairs = a.join(b, "company").where("investor_a < investor_b").groupBy("investor_a", "investor_b").agg(F.count("*").alias("shared_companies"))
    both = pairs.join(sizes.toDF("investor_a", "n_a"), "investor_a").join(sizes.toDF("investor_b", "n_b"), "investor_b")
    overlap = F.col("shared_companies") / (F.col("n_a") + F.col("n_b") - F.col("shared_companies"))
    return both.select("investor_a", "investor_b", "shared_companies", overlap.alias("overlap"))


def investor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which investors back the same start-ups."""
    rows = read_table(spark, data_dir, "funding_deals")
    named = rows.select(F.col("investor_permalink").alias("investor"), F.col("company_permalink").alias("company"))
    return shared_companies(drop_nulls(named).distinct())


DEALS_BATCH_LOAD_SQL = """
SELECT company_name, company_category_code, company_country_code, company_state_code, company_region,
       company_city, investor_name, investor_country_code, investor_state_code, investor_region, investor_city,
       funding_round_type,
       CASE WHEN regexp_full_match(funded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(funded_at, '%Y-%m-%d') AS DATE) END AS funded_at,
       raised_amount_usd
FROM funding_deals
"""

FUNDING_ROUND_REPORT_SQL = """
WITH r AS (SELECT funded_year, funding_round_type, company_permalink, funded_at, max(raised_amount_usd) AS amount
           FROM funding_deals GROUP BY ALL),
a AS (SELECT funded_year, funding_round_type, count(*) AS rounds, count(DISTINCT company_permalink) AS companies,
             count(amount) AS rounds_with_amount, sum(amount) AS total_raised FROM r GROUP BY ALL),
i AS (SELECT funded_year, funding_round_type, count(DISTINCT investor_permalink) AS investors FROM funding_deals GROUP BY ALL)
SELECT a.funded_year, a.funding_round_type, rounds, companies, investors, rounds_with_amount, total_raised
FROM a JOIN i ON a.funded_year IS NOT DISTINCT FROM i.funded_year AND a.funding_round_type IS NOT DISTINCT FROM i.funding_round_type
"""

INVESTOR_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT investor_permalink AS i, company_permalink AS c FROM funding_deals
           WHERE investor_permalink IS NOT NULL AND company_permalink IS NOT NULL),
n AS (SELECT i, count(*) AS n FROM b GROUP BY i),
p AS (SELECT x.i AS a, y.i AS b, count(*) AS shared FROM b x JOIN b y ON x.c = y.c AND x.i < y.i GROUP BY x.i, y.i)
SELECT a, b, shared, shared / (na.n + nb.n - shared) FROM p JOIN n na ON na.i = a JOIN n nb ON nb.i = b
"""
