"""Store analytics: profit per customer, stock pressure, revenue, first payments.

The order tables stand in for a retail database: ``lineitem`` rows are order
lines (``l_extendedprice`` is the line's revenue, ``l_quantity`` its
quantity), ``part`` rows are products (``p_retailprice`` the buy price,
``p_size`` the stock on hand) and each ``orders`` row is a payment of
``o_totalprice`` by ``o_custkey`` on ``o_orderdate``.

Money is summed as decimal(18,2) so that totals are exact and independent of
summation order.  Per-customer and per-product totals are aggregated before
any descriptive attributes are joined on, so the wide dimension columns never
travel through the big shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import year_month
from ..functions.numbers import money
from ..operators.ranking import both_ends, top_k
from ..sources.tables import read_table

PROFIT_VIEW = "customer_profit"


# --------------------------------------------------------------------------
# DataFrame-level operators


def profit_by_customer(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, nations: DataFrame
) -> DataFrame:
    """Gross profit per customer: sum of revenue - quantity * buy price.

    Inner joins throughout: a line without an order, product, customer or
    nation drops out.  A NULL term is skipped; a customer whose terms are all
    NULL gets a NULL profit.  Lines meet their product first and are summed
    per order, so the join with the orders and the per-customer aggregate
    move one row per order instead of one per line; customer and nation
    attributes are joined after the per-customer total.
    """
    line_terms = lines.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull()).select(
        "l_orderkey", "l_partkey", money(F.col("l_extendedprice")).alias("revenue"),
        money(F.col("l_quantity")).alias("quantity"),
    )
    cost = products.select("p_partkey", money(F.col("p_retailprice")).alias("buy_price"))
    per_order = (
        line_terms.join(cost, line_terms.l_partkey == cost.p_partkey)
        .groupBy("l_orderkey")
        .agg(F.sum(F.col("revenue") - F.col("quantity") * F.col("buy_price")).alias("order_profit"))
    )
    order_owner = orders.where(F.col("o_custkey").isNotNull()).select("o_orderkey", "o_custkey")
    per_customer = (
        per_order.join(order_owner, per_order.l_orderkey == order_owner.o_orderkey)
        .groupBy("o_custkey")
        .agg(F.sum("order_profit").alias("raw_profit"))
    )
    named = customers.select("c_custkey", "c_name", "c_nationkey").join(
        nations.select("n_nationkey", F.col("n_name").alias("country")),
        F.col("c_nationkey") == F.col("n_nationkey"),
    )
    return per_customer.join(named, per_customer.o_custkey == named.c_custkey).select(
        "c_custkey", "c_name", "country",
        F.round(F.col("raw_profit"), 2).cast("decimal(38,2)").alias("profit"),
    )


def ordered_quantity(lines: DataFrame) -> DataFrame:
    """Sum of non-NULL quantity per product, rounded half up to 2 places."""
    return (
        lines.where(F.col("l_partkey").isNotNull())
        .groupBy("l_partkey")
        .agg(F.round(F.sum("l_quantity"), 2).alias("ordered"))
    )


def low_stock(products: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most quantity ordered per unit of stock.

    ``low_stock = ordered / stock`` rounded to 2 places; NULL when the
    product was never ordered or its stock is 0 or NULL.  NULLs rank last,
    ties go to the smaller product key.
    """
    ordered = ordered_quantity(lines)
    ratio = products.select("p_partkey", "p_size").join(
        ordered, F.col("p_partkey") == F.col("l_partkey"), "left"
    ).select(
        "p_partkey",
        F.round(F.try_divide(F.col("ordered"), F.col("p_size").cast("double")), 2).alias("low_stock"),
    )
    return top_k(ratio, [F.col("low_stock").desc_nulls_last(), F.col("p_partkey")], k)


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """Sum of line revenue per product as decimal(38,2); NULL product keys ignored."""
    return (
        lines.where(F.col("l_partkey").isNotNull())
        .groupBy("l_partkey")
        .agg(F.sum(money(F.col("l_extendedprice"))).cast("decimal(38,2)").alias("revenue"))
    )


def restock_list(products: DataFrame, lines: DataFrame, k_stock: int = 10, k_revenue: int = 10) -> DataFrame:
    """Products among the ``k_stock`` lowest in stock that are also top earners.

    Of the low-stock products that have at least one order line, the
    ``k_revenue`` with the highest revenue are kept.  Both candidate lists are
    at most k rows, so the joins after the aggregation are tiny.
    """
    low = low_stock(products, lines, k_stock).select("p_partkey")
    # ``low`` holds at most k_stock keys: broadcasting it prunes the lines
    # before the revenue aggregate, which then covers only those products.
    wanted = lines.join(F.broadcast(low), lines.l_partkey == low.p_partkey, "left_semi")
    revenue = revenue_by_product(wanted)
    earners = low.join(revenue, low.p_partkey == revenue.l_partkey)
    best = top_k(earners, [F.col("revenue").desc_nulls_last(), F.col("p_partkey")], k_revenue)
    return best.select("p_partkey").join(products.select("p_partkey", "p_name", "p_type"), "p_partkey")


def payments_from_orders(orders: DataFrame) -> DataFrame:
    """Orders as payments: (o_orderkey, o_custkey, year_month, amount)."""
    return orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()).select(
        "o_orderkey", "o_custkey", year_month(F.col("o_orderdate")).alias("year_month"),
        money(F.col("o_totalprice")).alias("amount"),
    )


def first_period(payments: DataFrame) -> DataFrame:
    """Each customer's first paying month.

    A grouped minimum rather than a window over each customer's payments:
    partial aggregation keeps a very active customer from landing whole in
    one task.
    """
    return payments.groupBy("o_custkey").agg(F.min("year_month").alias("first_month"))


def first_period_rows(payments: DataFrame) -> DataFrame:
    """Payments made in the customer's first paying month.

    Joined on (customer, month), so the rows of one busy customer spread
    over as many partitions as it has months.
    """
    first = first_period(payments)
    return payments.join(
        first,
        (payments.o_custkey == first.o_custkey) & (payments.year_month == first.first_month),
        "left_semi",
    )


def new_customer_share_by_month(payments: DataFrame) -> DataFrame:
    """Per month, the part of payment activity from first-time payers.

    Payments are first reduced to one row per (customer, month); a window
    over those few rows per customer finds the first month, and a second
    aggregation gives the monthly figures without any DISTINCT aggregate.
    """
    per_customer_month = payments.groupBy("o_custkey", "year_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    first = F.min("year_month").over(Window.partitionBy("o_custkey"))
    flagged = per_customer_month.withColumn("is_new", F.col("year_month") == first)
    monthly = flagged.groupBy("year_month").agg(
        F.sum("n").alias("payments"),
        F.sum("amount").alias("total"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if("is_new").alias("new_customers"),
        F.sum(F.when(F.col("is_new"), F.col("amount"))).alias("new_total"),
    )
    return monthly.where(F.col("new_customers") > 0).select(
        "year_month",
        F.expr("CAST((new_customers * 100) div payments AS DECIMAL(10,1))").alias("new_pct"),
        F.round(F.col("new_customers").cast("decimal(20,0)") * 100 / F.col("customers"), 1)
        .cast("decimal(10,1)").alias("distinct_pct"),
        F.round(F.try_divide(F.col("new_total") * 100, F.col("total")), 1).cast("decimal(10,1)").alias("new_total_pct"),
    )


def cohort_retention(payments: DataFrame) -> DataFrame:
    """Customers by the month of their first payment, and how many of them pay in later months.

    Payments shrink to one row per customer and month before a window over
    those few rows finds the customer's first month.
    """
    months = payments.groupBy("o_custkey", "year_month").agg(F.sum("amount").alias("amount"))
    months = months.withColumn("cohort", F.min("year_month").over(Window.partitionBy("o_custkey")))

    def number(month: str) -> Column:
        return F.expr(f"{month} div 100 * 12 + {month} % 100")

    cohorts = months.groupBy("cohort", (number("year_month") - number("cohort")).cast("int").alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("amount").cast("decimal(38,2)").alias("amount")
    )
    won = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", won).select(
        "cohort", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), "amount"
    )


# --------------------------------------------------------------------------
# Queries over the named tables


def _store_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["lineitem", "orders", "customer", "part", "nation"]
    return {name: read_table(spark, data_dir, name) for name in names}


def customer_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross profit per customer with name and country; also the named view."""
    t = _store_tables(spark, data_dir)
    profit = profit_by_customer(t["lineitem"], t["orders"], t["customer"], t["part"], t["nation"])
    profit.createOrReplaceTempView(PROFIT_VIEW)
    return profit


def customer_profit_top(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most and k least profitable customers, read through the named view."""
    customer_profit(spark, data_dir)
    profit = spark.table(PROFIT_VIEW).where(F.col("profit").isNotNull())
    ranked = both_ends(
        profit,
        [F.col("profit").desc(), F.col("c_custkey")],
        [F.col("profit").asc(), F.col("c_custkey")],
        k, "rank", "best", "worst", position="position",
    )
    return ranked.select("rank", "position", "c_custkey", "c_name", "country", "profit")


def mean_customer_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the rounded per-customer profits, and how many there are."""
    customer_profit(spark, data_dir)
    return spark.table(PROFIT_VIEW).agg(
        F.round(F.avg("profit"), 2).cast("decimal(38,2)").alias("avg_profit"),
        F.count("profit").alias("customers"),
    )


def low_stock_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products whose ordered quantity is largest relative to stock."""
    return low_stock(read_table(spark, data_dir, "part"), read_table(spark, data_dir, "lineitem"), k)


def product_revenue_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest revenue, ties to the smaller key."""
    revenue = revenue_by_product(read_table(spark, data_dir, "lineitem"))
    return top_k(revenue, [F.col("revenue").desc_nulls_last(), F.col("l_partkey")], k)


def restock_priority(spark: SparkSession, data_dir: str, k_stock: int = 10, k_revenue: int = 10) -> DataFrame:
    """Products both close to running out and among the best earners."""
    return restock_list(read_table(spark, data_dir, "part"), read_table(spark, data_dir, "lineitem"), k_stock, k_revenue)


def first_month_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments made in each customer's first paying month."""
    return first_period_rows(payments_from_orders(read_table(spark, data_dir, "orders")))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """What winning a customer is worth: who still pays in the months after the first, and how much."""
    return cohort_retention(payments_from_orders(read_table(spark, data_dir, "orders")))


def new_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of payments and amounts coming from first-time payers."""
    return new_customer_share_by_month(payments_from_orders(read_table(spark, data_dir, "orders")))


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect, tables as views)

CUSTOMER_PROFIT_SQL = """
SELECT c.c_custkey, c.c_name, n.n_name AS country,
       CAST(round(sum(CAST(l.l_extendedprice AS DECIMAL(18,2))
                      - CAST(l.l_quantity AS DECIMAL(18,2)) * CAST(p.p_retailprice AS DECIMAL(18,2))), 2)
            AS DECIMAL(38,2)) AS profit
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN part p ON l.l_partkey = p.p_partkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY c.c_custkey, c.c_name, n.n_name
"""

CUSTOMER_PROFIT_TOP_SQL = f"""
WITH cp AS ({CUSTOMER_PROFIT_SQL}),
ranked AS (
  SELECT 'best' AS rank, row_number() OVER (ORDER BY profit DESC, c_custkey) AS position, *
  FROM cp WHERE profit IS NOT NULL
  UNION ALL
  SELECT 'worst' AS rank, row_number() OVER (ORDER BY profit ASC, c_custkey) AS position, *
  FROM cp WHERE profit IS NOT NULL)
SELECT rank, CAST(position AS INTEGER) AS position, c_custkey, c_name, country, profit
FROM ranked WHERE position <= 5
"""

MEAN_CUSTOMER_PROFIT_SQL = f"""
WITH cp AS ({CUSTOMER_PROFIT_SQL})
SELECT CAST(round(avg(profit), 2) AS DECIMAL(38,2)) AS avg_profit, count(profit) AS customers FROM cp
"""

LOW_STOCK_PRODUCTS_SQL = """
WITH o AS (SELECT l_partkey, round(sum(l_quantity), 2) AS ordered
           FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_partkey)
SELECT p.p_partkey,
       CASE WHEN o.ordered IS NULL OR p.p_size IS NULL OR p.p_size = 0 THEN NULL
            ELSE round(o.ordered / p.p_size, 2) END AS low_stock
FROM part p LEFT JOIN o ON o.l_partkey = p.p_partkey
ORDER BY low_stock DESC NULLS LAST, p.p_partkey
LIMIT 10
"""

PRODUCT_REVENUE_TOP_SQL = """
SELECT l_partkey, CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM lineitem WHERE l_partkey IS NOT NULL
GROUP BY l_partkey
ORDER BY revenue DESC NULLS LAST, l_partkey
LIMIT 10
"""

RESTOCK_PRIORITY_SQL = f"""
WITH low AS ({LOW_STOCK_PRODUCTS_SQL}),
rev AS (SELECT l_partkey, sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS revenue
        FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_partkey),
best AS (SELECT low.p_partkey FROM low JOIN rev ON rev.l_partkey = low.p_partkey
         ORDER BY rev.revenue DESC NULLS LAST, low.p_partkey LIMIT 10)
SELECT p.p_partkey, p.p_name, p.p_type FROM best JOIN part p ON p.p_partkey = best.p_partkey
"""

_PAYMENTS_SQL = """
pay AS (SELECT o_orderkey, o_custkey,
               CAST(year(o_orderdate) * 100 + month(o_orderdate) AS INTEGER) AS year_month,
               CAST(o_totalprice AS DECIMAL(18,2)) AS amount
        FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT o_custkey, min(year_month) AS first_ym FROM pay GROUP BY o_custkey)
"""

FIRST_MONTH_PAYMENTS_SQL = f"""
WITH {_PAYMENTS_SQL}
SELECT pay.o_orderkey, pay.o_custkey, pay.year_month, pay.amount
FROM pay JOIN f ON pay.o_custkey = f.o_custkey AND pay.year_month = f.first_ym
"""

NEW_CUSTOMER_SHARE_SQL = f"""
WITH {_PAYMENTS_SQL},
m AS (SELECT pay.year_month, count(*) AS payments, sum(amount) AS total,
             count(DISTINCT pay.o_custkey) AS customers,
             count(DISTINCT CASE WHEN pay.year_month = f.first_ym THEN pay.o_custkey END) AS new_customers,
             sum(CASE WHEN pay.year_month = f.first_ym THEN amount END) AS new_total
      FROM pay JOIN f ON pay.o_custkey = f.o_custkey GROUP BY pay.year_month)
SELECT year_month,
       CAST((new_customers * 100) // payments AS DECIMAL(10,1)) AS new_pct,
       CAST(round(100.0 * new_customers / customers, 1) AS DECIMAL(10,1)) AS distinct_pct,
       CASE WHEN total = 0 THEN NULL
            ELSE CAST(round(100 * CAST(new_total AS DOUBLE) / CAST(total AS DOUBLE), 1) AS DECIMAL(10,1)) END
         AS new_total_pct
FROM m WHERE new_customers > 0
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH p AS (SELECT o_custkey AS c, year(o_orderdate) * 12 + month(o_orderdate) AS m,
                  year(o_orderdate) * 100 + month(o_orderdate) AS ym, CAST(o_totalprice AS DECIMAL(18, 2)) AS amount
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT c, min(m) AS first_m, min(ym) AS cohort FROM p GROUP BY c),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT cohort, CAST(m - first_m AS INTEGER) AS months_since, count(DISTINCT c) AS customers, cohort_size,
       count(DISTINCT c) / cohort_size AS retention, sum(amount) AS amount
FROM p JOIN f USING (c) JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size
"""
