"""App store listing: malformed rows, latest snapshots, market profile.

The listing was scraped several times, so an app appears once per snapshot;
the latest snapshot is the one with the most reviews.  Steps run in a fixed
order because each changes what the next one sees: drop malformed rows, keep
one snapshot per app, keep mostly-ASCII names, keep free apps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import DIGITS_TEXT, strip_tokens
from ..functions.text import non_ascii_count
from ..operators.ranking import top_n_per_group
from ..operators.shares import frequency_table
from ..sources.tables import read_table

INSTALLS_TEXT = r"^[0-9,]+\+\z"
INSTALLS_CAP = 100_000_000
MAX_NON_ASCII = 3


def is_malformed(reviews: Column | None = None, installs: Column | None = None) -> Column:
    """A row whose review count is not all digits or whose install tier is not 'digits+'."""
    reviews = F.col("reviews") if reviews is None else reviews
    installs = F.col("installs") if installs is None else installs
    return ~(
        F.coalesce(reviews.rlike(DIGITS_TEXT), F.lit(False)) & F.coalesce(installs.rlike(INSTALLS_TEXT), F.lit(False))
    )


def installs_number(col: Column | None = None) -> Column:
    """'10,000+' to 10000."""
    return strip_tokens(F.col("installs") if col is None else col, [",", "+"]).try_cast("bigint")


def latest_snapshots(listing: DataFrame) -> DataFrame:
    """One row per exact app name among well-formed rows: the most-reviewed one.

    Ties go to the smallest category, then the smallest installs text.  A
    grouped minimum over a struct (negated reviews first) needs no sort, and
    partial aggregation keeps a heavily re-scraped app from skewing a task.
    """
    well_formed = listing.where(~is_malformed())
    best = well_formed.groupBy("app").agg(
        F.min(
            F.struct(
                (-F.col("reviews").try_cast("bigint")).alias("neg_reviews"),
                "category", "installs", "price", "genres",
            )
        ).alias("s")
    )
    return best.select(
        "app", "s.category", (-F.col("s.neg_reviews")).alias("reviews"), "s.installs", "s.price", "s.genres"
    )


def free_mostly_ascii(snapshots: DataFrame) -> DataFrame:
    """Steps 3 and 4: at most three non-ASCII characters in the name, price exactly '0'."""
    return snapshots.where(non_ascii_count(F.col("app")) <= MAX_NON_ASCII).where(F.col("price") == "0")


def market_apps(listing: DataFrame) -> DataFrame:
    return free_mostly_ascii(latest_snapshots(listing))


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_apps")


def app_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set apart before any analysis: shifted or unparseable counts."""
    return listing(spark, data_dir).where(is_malformed())


def app_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's most-reviewed (latest) snapshot."""
    return latest_snapshots(listing(spark, data_dir))


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct app names and the surplus rows the snapshot step removes."""
    well_formed = listing(spark, data_dir).where(~is_malformed())
    return well_formed.agg(
        F.count_distinct("app").alias("distinct_apps"),
        (F.count(F.lit(1)) - F.count_distinct("app")).alias("surplus_rows"),
    )


def market_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each step of the market report (two scans: raw rows, snapshots)."""
    raw = listing(spark, data_dir)
    ascii_ok = non_ascii_count(F.col("app")) <= MAX_NON_ASCII
    first = raw.agg(F.count(F.lit(1)).alias("input"), F.count_if(~is_malformed()).alias("well_formed"))
    second = latest_snapshots(raw).agg(
        F.count(F.lit(1)).alias("latest_snapshot"),
        F.count_if(ascii_ok).alias("mostly_ascii"),
        F.count_if(ascii_ok & (F.col("price") == "0")).alias("free"),
    )
    steps = ["input", "well_formed", "latest_snapshot", "mostly_ascii", "free"]
    parts = [first.select(F.lit(0).alias("step_no"), F.lit("input").alias("step"), F.col("input").alias("rows")),
             first.select(F.lit(1).alias("step_no"), F.lit("well_formed").alias("step"), F.col("well_formed").alias("rows"))]
    parts += [second.select(F.lit(i).alias("step_no"), F.lit(n).alias("step"), F.col(n).alias("rows"))
              for i, n in enumerate(steps) if i >= 2]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def app_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free English-language apps per category: count, share and mean installs."""
    apps = market_apps(listing(spark, data_dir)).withColumn("installs_n", installs_number())
    mean = F.round(F.avg("installs_n"), 2).alias("avg_installs")
    return frequency_table(apps, ["category"], count_name="apps", scale=100.0, also=[mean]).select("category", "apps", "share", "avg_installs")


def app_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre frequency among free English-language apps, in percent."""
    apps = market_apps(listing(spark, data_dir))
    return frequency_table(apps, ["genres"], count_name="apps", share_name="share", scale=100.0)


def app_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of ratings per genre among free English-language apps: which genres draw users."""
    return market_apps(listing(spark, data_dir)).groupBy("genres").agg(
        F.count(F.lit(1)).alias("apps"), F.round(F.avg("reviews"), 2).alias("avg_ratings")
    )


def top_install_tier_apps(
    spark: SparkSession, data_dir: str, min_installs: int = INSTALLS_CAP, category: str | None = None
) -> DataFrame:
    """The few giants that distort their category's mean installs, of one category or all."""
    apps = market_apps(listing(spark, data_dir)).where(installs_number() >= min_installs)
    return (apps if category is None else apps.where(F.col("category") == category)).select("app", "category", "installs")


def app_category_installs_capped(spark: SparkSession, data_dir: str, cap: int = INSTALLS_CAP) -> DataFrame:
    """Mean installs per category over apps below a popularity cap."""
    apps = market_apps(listing(spark, data_dir)).withColumn("installs_n", installs_number())
    below = F.col("installs_n") < cap
    return apps.groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count_if(below).alias("capped_apps"),
        F.avg(F.when(below, F.col("installs_n"))).alias("capped_avg_installs"),
    )


def category_top_apps(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most-reviewed apps of each category (latest snapshots)."""
    snaps = latest_snapshots(listing(spark, data_dir))
    ranked = top_n_per_group(snaps, ["category"], [F.col("reviews").desc(), F.col("app")], n)
    return ranked.select("category", F.col("position").cast("int").alias("position"), "app", "reviews", "installs")


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_APPS_SQL = r"""
wf AS (SELECT * FROM play_apps
       WHERE coalesce(regexp_full_match(reviews, '[0-9]+'), false)
         AND coalesce(regexp_full_match(installs, '[0-9,]+\+'), false)),
latest AS (SELECT app, category, CAST(reviews AS BIGINT) AS reviews, installs, price, genres FROM wf
           QUALIFY row_number() OVER (PARTITION BY app ORDER BY CAST(reviews AS BIGINT) DESC, category,
                   installs, price NULLS FIRST, genres NULLS FIRST) = 1),
kept AS (SELECT *, CAST(replace(replace(installs, ',', ''), '+', '') AS BIGINT) AS installs_n FROM latest
         WHERE length(regexp_replace(app, '[\x00-\x7F]', '', 'g')) <= 3 AND price = '0')
"""

APP_MALFORMED_ROWS_SQL = r"""
SELECT * FROM play_apps
WHERE NOT (coalesce(regexp_full_match(reviews, '[0-9]+'), false)
           AND coalesce(regexp_full_match(installs, '[0-9,]+\+'), false))
"""

APP_LATEST_SNAPSHOT_SQL = f"WITH {_APPS_SQL} SELECT app, category, reviews, installs, price, genres FROM latest"

APP_MARKET_REPORT_SQL = f"""
WITH {_APPS_SQL}
SELECT category, count(*) AS apps, 100.0 * count(*) / (SELECT count(*) FROM kept) AS share,
       round(avg(installs_n), 2) AS avg_installs
FROM kept GROUP BY category
"""

APP_GENRE_SHARES_SQL = f"""
WITH {_APPS_SQL}
SELECT genres, count(*) AS apps, 100.0 * count(*) / (SELECT count(*) FROM kept) AS share
FROM kept GROUP BY genres
"""

APP_GENRE_RATINGS_SQL = f"""
WITH {_APPS_SQL}
SELECT genres, count(*) AS apps, round(avg(reviews), 2) AS avg_ratings FROM kept GROUP BY genres
"""

TOP_INSTALL_TIER_APPS_SQL = f"WITH {_APPS_SQL} SELECT app, category, installs FROM kept WHERE installs_n >= 100000000"

APP_CATEGORY_INSTALLS_CAPPED_SQL = f"""
WITH {_APPS_SQL}
SELECT category, count(*) AS apps, count(*) FILTER (WHERE installs_n < 100000000) AS capped_apps,
       avg(installs_n) FILTER (WHERE installs_n < 100000000) AS capped_avg_installs
FROM kept GROUP BY category
"""

CATEGORY_TOP_APPS_SQL = f"""
WITH {_APPS_SQL},
r AS (SELECT category, row_number() OVER (PARTITION BY category ORDER BY reviews DESC, app) AS position,
             app, reviews, installs FROM latest)
SELECT category, CAST(position AS INTEGER) AS position, app, reviews, installs FROM r WHERE position <= 10
"""
