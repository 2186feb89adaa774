"""Sequencing reads: strand checks, base composition and composition tests.

Reads come grouped in trials; each read has a sense and an antisense strand
over A, T, C and G (rare other letters are ignored in counts).  Base counts
are computed per read with native string functions and summed; the
chi-square test is evaluated on the aggregated counts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import CHI2_3DF_CRITICAL_05, chi_square_sf_3df, chi_square_uniform
from ..operators.sequence import dense_positions
from ..sources.tables import read_table

BASES = ["A", "T", "C", "G"]


def base_count(strand: Column, base: str) -> Column:
    return (F.length(strand) - F.length(F.replace(strand, F.lit(base), F.lit("")))).cast("int")


def complement(strand: Column) -> Column:
    """Base-by-base complement (A-T, C-G), not reversed; other letters unchanged."""
    return F.translate(strand, "ATCG", "TAGC")


def with_base_counts(reads: DataFrame, strand: str = "sense") -> DataFrame:
    return reads.select("*", *[base_count(F.col(strand), b).alias(b.lower()) for b in BASES])


def reads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seq_reads")


def read_complement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial, reads whose antisense is not the complement of the sense strand."""
    mismatch = ~F.coalesce(F.col("antisense") == complement(F.col("sense")), F.lit(False))
    return reads_table(spark, data_dir).groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("reads"), F.count_if(mismatch).alias("mismatches")
    )


def read_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per read, the count of each base in the sense strand and their total."""
    counted = with_base_counts(reads_table(spark, data_dir).select("read_id", "sense"))
    return counted.select("read_id", "a", "t", "c", "g", (F.col("a") + F.col("t") + F.col("c") + F.col("g")).alias("total"))


def _proportions(a: Column, t: Column, c: Column, g: Column) -> list[Column]:
    n = a + t + c + g
    return [F.try_divide(x.cast("double"), F.when(n > 0, n)).alias(name) for x, name in zip([a, t, c, g], "atcg")]


def read_block_composition(spark: SparkSession, data_dir: str, blocks: int = 10, stretch: int = 1_000_000) -> DataFrame:
    """Base proportions in consecutive blocks of reads (in read_id order).

    Reads are numbered inside stretches of ids, so no single task numbers the
    whole table.
    """
    reads = with_base_counts(reads_table(spark, data_dir).select("read_id", "sense"))
    n = reads.select(F.count(F.lit(1))).scalar()
    size = F.greatest(F.bround(n / F.lit(blocks), 0), F.lit(1)).cast("bigint")
    positioned = dense_positions(reads.select("read_id", "a", "t", "c", "g"), "read_id", "position", stretch)
    per_block = positioned.groupBy((F.floor(F.col("position") / size) * size).cast("bigint").alias("block_start")).agg(
        F.count(F.lit(1)).alias("reads"), *[F.sum(b).alias(b) for b in "atcg"]
    )
    return per_block.select("block_start", "reads", *_proportions(*[F.col(b) for b in "atcg"]))


def composition_test(counts: DataFrame) -> DataFrame:
    """Chi-square test of equal base frequencies on rows holding a, t, c, g."""
    chi = chi_square_uniform([F.col(b).cast("double") for b in "atcg"])
    return counts.withColumn("chi_square", chi)


def read_overall_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total base counts of all sense strands and the uniformity test."""
    counted = with_base_counts(reads_table(spark, data_dir).select("sense"))
    totals = counted.agg(*[F.sum(b).cast("bigint").alias(b) for b in "atcg"])
    tested = composition_test(totals).withColumn("p_value", chi_square_sf_3df(F.col("chi_square")))
    return tested.withColumn("reject", F.col("p_value") < 0.05)


def cycle_counts(strands: DataFrame, strand: str = "sense") -> DataFrame:
    """How often each base stands at each cycle, a place in the strand from 1 on."""
    letters = F.posexplode(F.split(strand, "")).alias("place", "letter")
    placed = strands.select(letters).where(F.col("letter").isin(BASES))
    counts = [F.count_if(F.col("letter") == b).alias(b.lower()) for b in BASES]
    return placed.groupBy((F.col("place") + 1).alias("cycle")).agg(*counts)


def read_cycle_composition(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Share of each base at every cycle of the run, with the test for equal shares."""
    tested = composition_test(cycle_counts(reads_table(spark, data_dir).select("sense")))
    n = F.col("a") + F.col("t") + F.col("c") + F.col("g")
    tested = tested.select("cycle", n.alias("n"), *[(F.col(b) / n).alias(b) for b in "atcg"], "chi_square", chi_square_sf_3df(F.col("chi_square")).alias("p_value"))
    return tested.withColumn("reject", F.col("p_value") < alpha)


def trial_counts(reads: DataFrame) -> DataFrame:
    counted = with_base_counts(reads.select("trial_id", "gc_level", "sense"))
    return counted.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("depth"), F.first("gc_level").alias("gc_level"),
        *[F.sum(b).cast("bigint").alias(b) for b in "atcg"],
    )


def rejection_rates(reads: DataFrame) -> DataFrame:
    trials = composition_test(trial_counts(reads)).withColumn(
        "rejected", F.col("chi_square") > CHI2_3DF_CRITICAL_05
    )
    return trials.groupBy("depth", "gc_level").agg(
        F.count(F.lit(1)).alias("trials"), F.count_if("rejected").alias("rejected")
    ).withColumn("rate", F.col("rejected") / F.col("trials"))


def trial_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trials rejecting uniform composition, per depth and bias level."""
    return rejection_rates(reads_table(spark, data_dir))


def min_depth_for_power(spark: SparkSession, data_dir: str, target: float = 0.8) -> DataFrame:
    """Per bias level, the smallest depth whose rejection rate reaches ``target``."""
    rates = rejection_rates(reads_table(spark, data_dir))
    best = rates.groupBy("gc_level").agg(
        F.min(F.when(F.col("rate") >= target, F.struct("depth", "rate"))).alias("s")
    )
    return best.select("gc_level", F.col("s.depth").alias("min_depth"), F.col("s.rate").alias("rate_at_min"))


def score_confidence_by_point(spark: SparkSession, data_dir: str, points: int = 6) -> DataFrame:
    """Mean, standard error and 95% half-width of the score at each point.

    Each embedding with at least ``points`` elements is one series; its first
    ``points`` elements are its scores.
    """
    emb = read_table(spark, data_dir, "embeddings").where(
        F.col("embedding").isNotNull() & (F.size("embedding") >= points)
    )
    scores = emb.select(F.posexplode(F.slice("embedding", 1, points)).alias("point", "score")).where(
        F.col("score").isNotNull()
    )
    per_point = scores.groupBy(F.col("point").cast("int").alias("point")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("score").cast("double")).alias("mean"),
        F.stddev_samp(F.col("score").cast("double")).alias("sd"),
    )
    se = F.when(F.col("n") >= 2, F.col("sd") / F.sqrt("n"))
    return per_point.select("point", "n", "mean", se.alias("se"), (F.lit(1.96) * se).alias("half_width"))


def score_confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of the per-point mean scores and the mean 95% half-width."""
    return confidence_summary(score_confidence_by_point(spark, data_dir))


def confidence_summary(per_point: DataFrame) -> DataFrame:
    """Range of the per-point means and the mean half-width."""
    return per_point.agg(
        (F.max("mean") - F.min("mean")).alias("mean_range"), F.avg("half_width").alias("mean_half_width")
    )


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_COUNTS = ", ".join(
    f"CAST(length(sense) - length(replace(sense, '{b}', '')) AS INTEGER) AS {b.lower()}" for b in BASES
)
_CHI = (
    "((a - n / 4.0) ^ 2 + (t - n / 4.0) ^ 2 + (c - n / 4.0) ^ 2 + (g - n / 4.0) ^ 2) / (n / 4.0)"
)

READ_COMPLEMENT_CHECK_SQL = """
SELECT trial_id, count(*) AS reads,
       count(*) FILTER (WHERE NOT coalesce(antisense = translate(sense, 'ATCG', 'TAGC'), false)) AS mismatches
FROM seq_reads GROUP BY trial_id
"""

READ_SYMBOL_COUNTS_SQL = f"""
SELECT read_id, a, t, c, g, a + t + c + g AS total FROM (SELECT read_id, {_COUNTS} FROM seq_reads)
"""

READ_BLOCK_COMPOSITION_SQL = f"""
WITH r AS (SELECT row_number() OVER (ORDER BY read_id) - 1 AS pos, {_COUNTS} FROM seq_reads),
s AS (SELECT greatest(CAST(round_even((SELECT count(*) FROM seq_reads) / 10.0, 0) AS BIGINT), 1) AS size),
b AS (SELECT CAST(floor(pos / size) * size AS BIGINT) AS block_start, count(*) AS reads,
             sum(a) AS a, sum(t) AS t, sum(c) AS c, sum(g) AS g FROM r, s GROUP BY 1)
SELECT block_start, reads,
       CASE WHEN a + t + c + g > 0 THEN a / (a + t + c + g) END AS a,
       CASE WHEN a + t + c + g > 0 THEN t / (a + t + c + g) END AS t,
       CASE WHEN a + t + c + g > 0 THEN c / (a + t + c + g) END AS c,
       CASE WHEN a + t + c + g > 0 THEN g / (a + t + c + g) END AS g
FROM b
"""

_RATES_SQL = f"""
tr AS (SELECT trial_id, count(*) AS depth, any_value(gc_level) AS gc_level, sum(a) AS a, sum(t) AS t,
              sum(c) AS c, sum(g) AS g, CAST(sum(a) + sum(t) + sum(c) + sum(g) AS DOUBLE) AS n
       FROM (SELECT trial_id, gc_level, {_COUNTS} FROM seq_reads) GROUP BY trial_id),
rt AS (SELECT depth, gc_level, count(*) AS trials, count(*) FILTER (WHERE {_CHI} > 7.814727903251179) AS rejected
       FROM tr GROUP BY depth, gc_level)
"""

TRIAL_REJECTION_RATES_SQL = f"WITH {_RATES_SQL} SELECT depth, gc_level, trials, rejected, rejected / trials AS rate FROM rt"

MIN_DEPTH_FOR_POWER_SQL = f"""
WITH {_RATES_SQL},
r AS (SELECT depth, gc_level, rejected / trials AS rate FROM rt)
SELECT gc_level, min(depth) FILTER (WHERE rate >= 0.8) AS min_depth,
       arg_min(rate, depth) FILTER (WHERE rate >= 0.8) AS rate_at_min
FROM r GROUP BY gc_level
"""

SCORE_CONFIDENCE_BY_POINT_SQL = """
WITH e AS (SELECT embedding FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) >= 6),
s AS (SELECT CAST(p.i - 1 AS INTEGER) AS point, CAST(e.embedding[p.i] AS DOUBLE) AS score
      FROM e, (SELECT unnest(range(1, 7)) AS i) p),
g AS (SELECT point, count(score) AS n, avg(score) AS mean, stddev_samp(score) AS sd FROM s
      WHERE score IS NOT NULL GROUP BY point)
SELECT point, n, mean, CASE WHEN n >= 2 THEN sd / sqrt(n) END AS se,
       1.96 * CASE WHEN n >= 2 THEN sd / sqrt(n) END AS half_width
FROM g
"""
