"""Catalogue lookups: by id, exact spend, next price above, price position.

All of them work on the catalogue's *distinct prices* (price, smallest id,
item count), which the price domain bounds, and on a generated, fixed-size
set of targets.  Nothing joins items to items:

* exact spend expands each distinct price only into the targets it could
  be the cheaper half of, and equi-joins on ``target - price``;
* next-price-above expands each distinct price into the targets that fall
  in the gap below it, so every target is produced exactly once;
* positions come from running totals over the sorted prices, never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sequence import running_totals


def target_grid(spark: SparkSession, lo: int, hi: int, step: int) -> DataFrame:
    """Targets lo, lo + step, ... up to hi inclusive."""
    return spark.range(lo, hi + 1, step).select(F.col("id").alias("target_cents"))


def distinct_prices(items: DataFrame) -> DataFrame:
    """(price_cents, min_id, items) for every price present."""
    return items.groupBy("price_cents").agg(F.min("item_id").alias("min_id"), F.count(F.lit(1)).alias("items"))


def _grid_ceil(x: Column, lo: int, step: int) -> Column:
    return F.lit(lo) + F.ceil((x - F.lit(lo)) / F.lit(step)) * F.lit(step)


def _grid_floor(x: Column, lo: int, step: int) -> Column:
    return F.lit(lo) + F.floor((x - F.lit(lo)) / F.lit(step)) * F.lit(step)


def lookup_by_id(items: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe id: whether an item has it, and the item's columns or NULL."""
    found = items.select(F.col("item_id").alias("probe_id"), "p_name", "price_cents", F.lit(True).alias("_hit"))
    return probes.join(found, "probe_id", "left").select(
        "probe_id", F.coalesce("_hit", F.lit(False)).alias("found"), "p_name", "price_cents"
    )


def exact_spend(items: DataFrame, spark: SparkSession, lo: int, hi: int, step: int) -> DataFrame:
    """Per target: one item at exactly the target, else two summing to it, else none.

    A single item wins (smallest id).  A pair (possibly one item twice) is
    the one with the lowest cheaper price, with the smallest id at each
    price.  Work is (distinct prices) x (targets each can reach), bounded by
    the price domain and the target grid, not by the number of items.
    """
    prices = distinct_prices(items)
    top_price = prices.select(F.max("price_cents")).scalar()
    targets = target_grid(spark, lo, hi, step)
    singles = prices.select(F.col("price_cents").alias("target_cents"), F.col("min_id").alias("single_id"))
    start = _grid_ceil(F.greatest(F.lit(lo), F.col("price_cents") * 2), lo, step)
    stop = F.least(F.lit(hi), F.col("price_cents") + top_price)
    halves = prices.where(start <= stop).select(
        F.col("price_cents").alias("price_a"), F.col("min_id").alias("item_a"),
        F.explode(F.sequence(start.cast("bigint"), _grid_floor(stop, lo, step).cast("bigint"), F.lit(step).cast("bigint")))
        .alias("target_cents"),
    )
    other = prices.select(F.col("price_cents").alias("price_b"), F.col("min_id").alias("item_b"))
    # Within one target each cheaper price occurs once, so the other fields
    # follow the lowest price: fixed-width min_by aggregates, hash-based.
    pairs = (
        halves.join(other, F.col("price_b") == F.col("target_cents") - F.col("price_a"))
        .groupBy("target_cents")
        .agg(
            F.struct(
                F.min("price_a").alias("price_a"), F.min_by("item_a", "price_a").alias("item_a"),
                F.min_by("price_b", "price_a").alias("price_b"), F.min_by("item_b", "price_a").alias("item_b"),
            ).alias("p")
        )
    )
    joined = targets.join(singles, "target_cents", "left").join(pairs, "target_cents", "left")
    is_single = F.col("single_id").isNotNull()
    is_pair = F.col("p").isNotNull()
    return joined.select(
        "target_cents",
        F.when(is_single, "single").when(is_pair, "pair").otherwise("none").alias("kind"),
        F.when(is_single, F.col("single_id")).when(is_pair, F.col("p.item_a")).alias("item_a"),
        F.when(~is_single & is_pair, F.col("p.item_b")).alias("item_b"),
        F.when(is_single, F.col("target_cents")).when(is_pair, F.col("p.price_a")).alias("price_a"),
        F.when(~is_single & is_pair, F.col("p.price_b")).alias("price_b"),
    )


def ranked_prices(items: DataFrame) -> DataFrame:
    """Distinct prices with ``below`` (items priced lower) and ``rank`` (0-based)."""
    return running_totals(distinct_prices(items), ["price_cents"], {"below": F.col("items"), "rank": F.lit(1)})


def price_positions(items: DataFrame, spark: SparkSession, lo: int, hi: int, step: int) -> DataFrame:
    """Per target: the smallest id priced exactly at it and its 0-based position."""
    ranked = ranked_prices(items)
    hits = ranked.select(
        F.col("price_cents").alias("target_cents"), F.col("min_id").alias("item_id"), F.col("below").alias("position")
    )
    return target_grid(spark, lo, hi, step).join(hits, "target_cents", "left")


def next_price_above(items: DataFrame, spark: SparkSession, lo: int, hi: int, step: int) -> DataFrame:
    """Per target: the cheapest price strictly above it, its smallest id and position.

    Each distinct price claims the targets between the previous distinct
    price (inclusive) and itself (exclusive), found with an equi-join on
    rank, so the targets are generated once each and in parallel.
    """
    ranked = ranked_prices(items)
    prev = ranked.select((F.col("rank") + 1).alias("rank"), F.col("price_cents").alias("prev_price"))
    spans = ranked.join(prev, "rank", "left")
    start = _grid_ceil(F.greatest(F.lit(lo), F.coalesce(F.col("prev_price"), F.lit(lo))), lo, step)
    stop = _grid_floor(F.least(F.lit(hi), F.col("price_cents") - 1), lo, step)
    claimed = spans.where(start <= stop).select(
        F.explode(F.sequence(start.cast("bigint"), stop.cast("bigint"), F.lit(step).cast("bigint"))).alias("target_cents"),
        F.col("min_id").alias("item_id"), "price_cents", F.col("below").alias("position"),
    )
    return target_grid(spark, lo, hi, step).join(claimed, "target_cents", "left")
