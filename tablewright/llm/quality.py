"""Quality rules as a ledger of failure bits.

Every document is measured once.  Each rule sets one bit of ``failed_rules``
when the document breaks it, so any policy (a named set of rules) is one
bitwise test, and the effect of adding or dropping a rule is known from the
counts per bit pattern, without another look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.arrays import bind
from tablewright.llm.expressions import words
from tablewright.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """A named test on a document's measurements; its place in RULES is its bit."""

    name: str
    fails: Callable[[Column], Column]


# Only ever append: stored ledgers refer to rules by position.
RULES = (
    Rule("too_few_words", lambda m: m.n_words < 10),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("too_many_symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("odd_word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words)),
    Rule("shouting", lambda m: 2 * m.n_capitals > m.word_chars),
)

BASE_RULES = ("too_few_words", "repeated_windows")

# Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "too_many_symbols", "repeated_lines", "odd_word_length", "shouting"),
}
CURRENT_POLICY = 2


def rule_bits(names: tuple[str, ...]) -> int:
    """The bit mask of some rules."""
    places = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in set(names))


def repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) pairs
    brings equal windows together, so long texts cost n log n.
    """

    def covered(positions: Column) -> Column:
        gaps = F.transform(
            positions, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda w, i: F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False))
            | F.coalesce(F.get(ordered, i - 1)["hash"] == w["hash"], F.lit(False)),
        )
        return bind(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW_WORDS
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]))

    def counted(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(F.sort_array(pairs), repeats)
        )

    return bind(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: bind(windows(hashes), counted))


def measurements(text: Column) -> Column:
    """Everything the rules look at, in one struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit("[^\\x20\\x09-\\x0D]")))

    def chars(pattern: str) -> Column:
        """Characters in matches of a pattern."""
        return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("bigint")

    def of_words(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            repeated_window_words(tokens).cast("bigint").alias("n_repeat_words"),
        )

    def of_lines(rows: Column) -> Column:
        return F.struct(
            F.size(rows).cast("bigint").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("bigint").alias("n_dup_lines"),
        )

    return bind(
        F.struct(bind(words(text), of_words).alias("w"), bind(lines, of_lines).alias("l")),
        lambda parts: F.struct(
            parts["w"]["n_words"].alias("n_words"),
            chars("[^\\x20\\x09-\\x0D]+").alias("word_chars"),
            chars(SYMBOLS + "+").alias("n_symbols"),
            parts["l"]["n_dup_lines"].alias("n_dup_lines"),
            parts["w"]["n_repeat_words"].alias("n_repeat_words"),
            parts["l"]["n_lines"].alias("n_lines"),
            chars("\\p{Lu}+").alias("n_capitals"),
        ),
    )


def failed_rules(measured: Column) -> Column:
    """One bit per broken rule."""
    bits = F.lit(0).cast("bigint")
    for i, rule in enumerate(RULES):
        bits = bits + F.when(rule.fails(measured), F.lit(1 << i)).otherwise(F.lit(0))
    return bits


def passes(bits: Column, policy: int = CURRENT_POLICY) -> Column:
    """Whether a policy keeps a document with these failure bits."""
    return bits.bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def rule_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """Add the struct ``ledger``: ``measured`` and the bits ``failed_rules``.

    All columns and rows are kept; a column already named like ``ledger`` is
    replaced.  Null and empty texts measure zero everywhere and fail
    ``too_few_words``; repeated rows are judged alike.
    """
    entry = bind(
        measurements(F.col(text)),
        lambda m: F.struct(m.alias("measured"), failed_rules(m).alias("failed_rules")),
    )
    return docs.withColumn(ledger, entry)


def ablation(bits: DataFrame, policy: int = CURRENT_POLICY, column: str = "failed_rules") -> DataFrame:
    """What each rule does to a policy, from the failure bits alone.

    Per rule: documents that break it, documents that the policy rejects for
    this rule only (dropping the rule brings them back; for a rule outside
    the policy, documents that adding it would reject), and whether the
    policy has the rule.  Rows are first counted per bit pattern, of which
    there are at most two to the number of rules.
    """
    mask = rule_bits(POLICIES[policy])
    patterns = bits.groupBy(F.col(column).alias("bits")).agg(F.count("*").alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit")) for i, r in enumerate(RULES)]))
    each = patterns.select("bits", "n", rule.alias("r")).select("bits", "n", "r.rule", "r.bit")
    broken = F.col("bits").bitwiseAND(F.col("bit")) != 0
    others = F.col("bits").bitwiseAND(F.lit(mask)).bitwiseAND(F.bitwise_not(F.col("bit"))) == 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(broken & others, F.col("n"))), F.lit(0)).alias("n_failed_alone"),
        F.bool_or(F.lit(mask).bitwiseAND(F.col("bit")) != 0).alias("in_policy"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    bits = F.col("ledger.failed_rules")
    base_failed = bits.bitwiseAND(F.lit(rule_bits(BASE_RULES))) != 0
    return rule_ledger(docs).select(
        "doc_id",
        *[F.col(f"ledger.measured.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"),
        (~base_failed & passes(bits)).alias("kept"),
        bits.alias("failed_rules"),
        *[F.col(f"ledger.measured.{c}") for c in ("n_lines", "n_capitals")],
    )
