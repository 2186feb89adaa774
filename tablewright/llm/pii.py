"""Find personal data, and the terms that would still give it away.

Addresses and numbers are found by pattern.  Removing them is not enough when
the words around them name the same person: whoever reads a term that rarely
occurs away from a protected value needs hardly any more information to know
the value.  How many bits are missing is estimated from the corpus, by lines
and their neighbours, and depends on the term's own contexts alone, not on the
size of the corpus.  Terms that leave little open are replaced by a general
label, and those that leave even less removed, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.arrays import bind
from tablewright.llm.expressions import document_hash, matches
from tablewright.session import fresh_dir
from tablewright.sources.tables import read_table

# Patterns, with possessive steps and a guard against starting inside a run
# that has failed already; neither changes what is found.
EMAIL = "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
IP = "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}"
CARD = "[0-9](?:[\\x20-]?[0-9])++"
PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

TERM = "[\\p{L}\\p{N}]+"
# Bits that may still be missing when a term is generalised or removed.
GENERALISE, REMOVE = 0.9, 0.4


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# Kind, a character that every match contains or a pattern for it, the pattern, and the test of a match.
KINDS = (
    ("email", "@", EMAIL, lambda v: F.lit(True)),
    ("ip", "[0-9]\\.[0-9]", IP, lambda v: F.rlike(v, F.lit(f"^{BYTE}(?:\\.{BYTE}){{3}}$"))),
    ("card", "[0-9][\\x20-]?[0-9]", CARD, lambda v: bind(digits(v), lambda d: F.when(F.char_length(d).between(12, 19), F.call_function("luhn_check", d)).otherwise(False))),
    ("phone", "\\+[0-9]", PHONE, lambda v: F.char_length(digits(v)).between(9, 15)),
)
SPANS = "array<struct<start: bigint, rank: int, kind: string, end: bigint, value: string>>"


def spans_of(text: Column, rank: int) -> Column:
    """The valid matches of one kind; texts without its hint are not searched."""
    kind, hint, pattern, valid = KINDS[rank]
    span = lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")
    )
    found = F.transform(F.filter(matches(text, pattern), lambda m: valid(m["value"])), span)
    return F.when(F.rlike(text, F.lit(hint)), found).otherwise(F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """Personal data found by pattern: (start, rank, kind, end, value), in order of start and kind."""
    return F.sort_array(F.concat(*[spans_of(text, rank) for rank in range(len(KINDS))]))


def blanked(text: Column, spans: Column) -> Column:
    """The text with a blank for every character of its spans, so that all places stay."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))
    part = lambda begin, end: F.substring(text, (begin + 1).cast("int"), (end - begin).cast("int"))

    def step(done: Column, s: Column) -> Column:
        begin, end = F.greatest(done["at"], s["start"]), F.greatest(done["at"], s["end"])
        blanks = F.repeat(F.lit(" "), (end - begin).cast("int"))
        return F.struct(F.concat(done["out"], part(done["at"], begin), blanks).alias("out"), end.alias("at"))

    rest = lambda done: F.concat(done["out"], part(done["at"], F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def term_hashes(text: Column) -> Column:
    """The different terms of a text, without regard to case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), lambda t: F.xxhash64(F.lower(t))))


def value_hash(span: Column) -> Column:
    """A protected value by kind and lower-cased text."""
    return F.xxhash64(span["kind"], F.lower(span["value"]))


def lines_in_context(values: Column | None = None) -> Column:
    """The lines of a text without its values, each with a hash of itself and its neighbours.

    With ``values``, an array of value hashes for every line, a line also gets
    those ``near`` it: its own and its neighbours'.
    """
    parts = {"lines": F.split("text", "\n", -1), "bare": F.split(blanked(F.col("text"), F.col("spans")), "\n", -1)}
    if values is not None:
        parts["values"] = values

    def placed(text: Column) -> Column:
        around = lambda of, i: [F.get(text[of], i + step) for step in (-1, 0, 1)]

        def line(bare: Column, i: Column) -> Column:
            fields = [F.xxhash64(*[F.coalesce(x, F.lit("\n")) for x in around("lines", i)]).alias("context"), bare.alias("line")]
            if values is not None:
                near = F.concat(*[F.coalesce(x, F.array().cast("array<bigint>")) for x in around("values", i)])
                fields.append(F.array_distinct(near).alias("near"))
            return F.struct(*fields)

        return F.transform(text["bare"], line)

    return bind(F.struct(*[v.alias(k) for k, v in parts.items()]), placed)


def missing_bits(near: Column, contexts: Column) -> Column:
    """What stays open about a value for who reads a term that has it near in so many of its contexts.

    One more context without the value is assumed, so a single meeting, which
    may be chance, leaves a whole bit open.
    """
    return F.log2((contexts + 1) / near)


def term_risks(texts: DataFrame) -> DataFrame:
    """Disclosing terms, each with the fewest bits that it leaves open about a protected value.

    A term meets a value that stands in the same line or a neighbouring one.
    Different contexts count, so copies of one text prove nothing.
    """
    of_line = lambda line: F.array_distinct(F.transform(pattern_spans(line), value_hash))
    values = F.transform(F.split("text", "\n", -1), of_line)
    protected = texts.where(F.size("spans") > 0).select(F.explode(lines_in_context(values)).alias("l")).select("l.*").where(F.size("near") > 0).checkpoint()
    together = (
        protected.select("context", "line", "near")
        .distinct()
        .select(F.explode("near").alias("value"), term_hashes(F.col("line")).alias("terms"))
        .select("value", F.explode("terms").alias("term"))
        .groupBy("value", "term")
        .agg(F.count("*").alias("n_both"))
    )
    contexts = texts.select(F.explode(lines_in_context()).alias("l")).select("l.*").distinct()
    counts = contexts.select(F.explode(term_hashes(F.col("line"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    judged = together.groupBy("term").agg(F.max("n_both").alias("n_both")).join(counts, "term")
    bits = missing_bits(F.col("n_both"), F.col("n_term"))
    return judged.select("term", bits.alias("open")).where(F.col("open") <= GENERALISE)


def term_spans(text: Column, risks: Column) -> Column:
    """Every place of the disclosing terms in a text; ``risks`` maps their hashes to the bits they leave open."""
    known = F.transform(matches(text, TERM), lambda m: F.struct(m.alias("m"), F.try_element_at(risks, F.xxhash64(F.lower(m["value"]))).alias("open")))

    def span(t: Column) -> Column:
        removed = t["open"] <= REMOVE
        return F.struct(
            t["m"]["start"].alias("start"),
            F.when(removed, len(KINDS) + 1).otherwise(len(KINDS)).alias("rank"),
            F.when(removed, "removed").otherwise("generalised").alias("kind"),
            t["m"]["end"].alias("end"),
            t["m"]["value"].alias("value"),
        )

    return F.transform(F.filter(known, lambda t: t["open"].isNotNull()), span)


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the array ``spans`` of everything to take out of each text.

    A span has start and end (code points, end exclusive), kind and value:
    ``email``, ``ip``, ``card`` and ``phone`` by pattern, ``generalised`` and
    ``removed`` for terms that disclose such a value of any text.  All rows
    and columns are kept; a column already named like ``spans`` is replaced.
    Null and empty texts have no spans; rows that repeat key and text get the
    same spans.
    """
    rows = docs.select(F.struct("*").alias("row"), document_hash(key, text).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = rows.withColumn("spans", pattern_spans(F.col("text")))
    # Stored first, so that Spark knows its size and need not move the terms of all texts for a small table.
    table = fresh_dir(docs.sparkSession, "disclosing-terms")
    term_risks(texts).write.parquet(table)
    bare = blanked(F.col("text"), F.col("spans"))
    held = texts.select("doc", F.explode(term_hashes(bare)).alias("term")).join(docs.sparkSession.read.parquet(table), "term")
    risks = held.groupBy("doc").agg(F.map_from_entries(F.collect_set(F.struct("term", "open"))).alias("risks"))
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != spans]
    every = F.when(F.col("risks").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", term_spans(bare, F.col("risks")))))
    return texts.join(risks, "doc", "left").select(*others, every.alias(spans))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with its spans taken out.

    Values become their kind in brackets; generalised terms become ``[name]``
    when capitalised, ``[number]`` when numeric and else ``[term]``; removed
    terms vanish.  Of overlapping spans, the first one stands.
    """
    label = lambda s: (
        F.when(s["kind"] == "removed", "")
        .when(s["kind"] != "generalised", F.concat(F.lit("["), s["kind"], F.lit("]")))
        .when(F.rlike(s["value"], F.lit("^\\p{N}+$")), "[number]")
        .when(F.rlike(s["value"], F.lit("^\\p{Lu}")), "[name]")
        .otherwise("[term]")
    )
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.when(s["start"] < done["at"], done).otherwise(
            F.struct(F.concat(done["out"], before, label(s)).alias("out"), s["end"].alias("at"))
        )

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data and disclosing terms in every document."""
    found = personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind, *_ in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < len(KINDS))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
