"""Catalogue queries over parts: id lookups, budgets, exact spend, price order.

Items are parts with a price; prices are handled in whole cents so that
sums and equality tests are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import to_cents
from ..operators import lookup
from ..sources.tables import read_table

TARGET_LO, TARGET_HI, TARGET_STEP = 90_000, 200_000, 10
DEFAULT_BUDGET = 95_000


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, p_name, price_cents) for every part; the price may be NULL."""
    return read_table(spark, data_dir, "part").select(
        F.col("p_partkey").alias("item_id"), "p_name", to_cents(F.col("p_retailprice")).alias("price_cents")
    )


def priced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(spark, data_dir).where(F.col("price_cents").isNotNull())


def catalogue_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every distinct part id ordered in ``lineitem`` in one batch."""
    probes = (
        read_table(spark, data_dir, "lineitem").where(F.col("l_partkey").isNotNull())
        .select(F.col("l_partkey").alias("probe_id")).distinct()
    )
    return lookup.lookup_by_id(catalogue(spark, data_dir), probes)


def catalogue_within_budget(spark: SparkSession, data_dir: str, budget_cents: int = DEFAULT_BUDGET) -> DataFrame:
    """Every item priced at or under the budget.

    A loose bound on the raw price column is added so the scan can skip row
    groups by their min/max statistics; the exact test on whole cents follows.
    """
    parts = read_table(spark, data_dir, "part").where(F.col("p_retailprice") <= (budget_cents + 1) / 100.0)
    items = parts.select(
        F.col("p_partkey").alias("item_id"), "p_name", to_cents(F.col("p_retailprice")).alias("price_cents")
    )
    return items.where(F.col("price_cents") <= budget_cents)


def budget_summary(spark: SparkSession, data_dir: str, budget_cents: int = DEFAULT_BUDGET) -> DataFrame:
    """How many items fit the budget and the priciest affordable price."""
    return catalogue_within_budget(spark, data_dir, budget_cents).agg(
        F.count(F.lit(1)).alias("items"), F.max("price_cents").alias("priciest")
    )


def exact_spend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spending target: one item, else two items, costing exactly the target."""
    return lookup.exact_spend(priced_items(spark, data_dir), spark, TARGET_LO, TARGET_HI, TARGET_STEP)


def next_price_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: the cheapest item strictly above it and its position in price order."""
    return lookup.next_price_above(priced_items(spark, data_dir), spark, TARGET_LO, TARGET_HI, TARGET_STEP)


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: an item at exactly the target and its position in price order."""
    return lookup.price_positions(priced_items(spark, data_dir), spark, TARGET_LO, TARGET_HI, TARGET_STEP)


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_ITEMS_SQL = """
items AS (SELECT p_partkey AS item_id, p_name, CAST(round(p_retailprice * 100) AS BIGINT) AS price_cents
          FROM part WHERE p_retailprice IS NOT NULL),
targets AS (SELECT range AS target_cents FROM range(90000, 200001, 10)),
dp AS (SELECT price_cents, min(item_id) AS min_id, count(*) AS n FROM items GROUP BY price_cents)
"""

CATALOGUE_LOOKUP_BY_ID_SQL = """
WITH probes AS (SELECT DISTINCT l_partkey AS probe_id FROM lineitem WHERE l_partkey IS NOT NULL)
SELECT probes.probe_id, p.p_partkey IS NOT NULL AS found, p.p_name,
       CAST(round(p.p_retailprice * 100) AS BIGINT) AS price_cents
FROM probes LEFT JOIN part p ON p.p_partkey = probes.probe_id
"""

CATALOGUE_WITHIN_BUDGET_SQL = f"WITH {_ITEMS_SQL} SELECT item_id, p_name, price_cents FROM items WHERE price_cents <= 95000"

EXACT_SPEND_PAIRS_SQL = f"""
WITH {_ITEMS_SQL},
single AS (SELECT t.target_cents, dp.min_id FROM targets t JOIN dp ON dp.price_cents = t.target_cents),
pair AS (SELECT t.target_cents, arg_min([a.price_cents, a.min_id, b.price_cents, b.min_id], a.price_cents) AS p
         FROM targets t JOIN dp a ON a.price_cents * 2 <= t.target_cents
         JOIN dp b ON b.price_cents = t.target_cents - a.price_cents
         GROUP BY t.target_cents)
SELECT t.target_cents,
       CASE WHEN s.min_id IS NOT NULL THEN 'single' WHEN p.p IS NOT NULL THEN 'pair' ELSE 'none' END AS kind,
       CASE WHEN s.min_id IS NOT NULL THEN s.min_id ELSE p.p[2] END AS item_a,
       CASE WHEN s.min_id IS NULL THEN p.p[4] END AS item_b,
       CASE WHEN s.min_id IS NOT NULL THEN t.target_cents ELSE p.p[1] END AS price_a,
       CASE WHEN s.min_id IS NULL THEN p.p[3] END AS price_b
FROM targets t LEFT JOIN single s ON s.target_cents = t.target_cents LEFT JOIN pair p ON p.target_cents = t.target_cents
"""

NEXT_PRICE_ABOVE_SQL = f"""
WITH {_ITEMS_SQL},
ranked AS (SELECT price_cents, min_id, coalesce(sum(n) OVER (ORDER BY price_cents
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM dp),
nx AS (SELECT t.target_cents, r.min_id AS item_id, r.price_cents, CAST(r.below AS BIGINT) AS position
       FROM targets t ASOF LEFT JOIN ranked r ON r.price_cents > t.target_cents)
SELECT * FROM nx
"""

PRICE_POSITION_SQL = f"""
WITH {_ITEMS_SQL},
ranked AS (SELECT price_cents, min_id, coalesce(sum(n) OVER (ORDER BY price_cents
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM dp)
SELECT t.target_cents, r.min_id AS item_id, CAST(r.below AS BIGINT) AS position
FROM targets t LEFT JOIN ranked r ON r.price_cents = t.target_cents
"""
