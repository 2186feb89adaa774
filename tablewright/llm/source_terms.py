"""How the word use of each source differs from the others and from its whole language.

Terms travel as 64-bit digests.  The first pass counts the terms of many
documents at once and writes each with its text to a table, of which the later
passes read and shuffle the digests alone.  The smallest and the greatest text
of a digest tell whether different terms share it; such digests are counted
again by text.  The others get their text back only in the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.expressions import in_groups
from tablewright.llm.tables import stored
from tablewright.sources.tables import read_table

# A term needs so many documents of its language.
MIN_DOCS = 10
TOP_TERMS = 10
# Shares are whole numbers of this part.
SCALE_STEPS = (1000, 1000, 1000)
# Bytes of text whose terms are counted together, which bounds memory.
GROUP_BYTES = 24_000_000
# Terms times sources that one call compares.
CELLS = 1 << 17

# Terms are runs of ASCII letters and characters beyond ASCII; A-Z is lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def counted_terms(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Terms of groups of documents: (lang, digest, term, sources), the last with occurrences and documents."""
    mask = (1 << digest_bits) - 1

    def language(lang: str, texts: dict[str, list[str]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        found = []
        for number, own in enumerate(texts.values()):
            occurrences, documents = Counter(), Counter()
            for text in own:
                terms = text.encode().translate(TERM_BYTES).split()
                occurrences.update(terms)
                documents.update(set(terms))
            n = len(occurrences)
            term = np.fromiter(map(numbers.__getitem__, occurrences), np.int64, n)
            docs_with = np.fromiter(map(documents.__getitem__, occurrences), np.int64, n)
            found.append((term, np.full(n, number), np.fromiter(occurrences.values(), np.int64, n), docs_with))
        term, source, n, docs_with = map(np.concatenate, zip(*found))
        order = np.argsort(term, kind="stable")
        names = pa.array(list(texts), pa.string()).take(pa.array(source[order]))
        sources = pa.StructArray.from_arrays([names, pa.array(n[order]), pa.array(docs_with[order])], ["source", "n", "docs"])
        offsets = np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(numbers))))).astype(np.int32)
        digests = np.fromiter((xxhash.xxh64_intdigest(t) & mask for t in numbers), np.uint64, len(numbers))
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(numbers), pa.string()),
            "digest": pa.array(digests.view(np.int64)),
            "term": pa.array(list(numbers), pa.binary()).cast(pa.string()),
            "sources": pa.ListArray.from_arrays(pa.array(offsets), sources),
        })

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_groups(batch, GROUP_BYTES):
                texts: dict[str, dict[str, list[str]]] = defaultdict(lambda: defaultdict(list))
                for lang, source, text in zip(*(part[c].to_pylist() for c in ("lang", "source", "text"))):
                    texts[lang][source].append(text)
                for lang in texts:
                    yield language(lang, texts[lang])

    return docs.mapInArrow(counted, "lang string, digest long, term string, sources array<struct<source: string, n: long, docs: long>>")


def frequent_terms(counted: DataFrame, min_docs: int, *by: str) -> DataFrame:
    """Terms in enough documents of their language: (lang, digest, ``by``, counts), the last by source.

    Rows are counted before they get here, one per group of documents and
    source, so even the commonest term has few, and one shuffle serves both sums.
    """
    rows = counted.select("lang", "digest", *by, F.inline("sources")).repartition("lang", "digest", *by)
    sums = rows.groupBy("lang", "digest", *by, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = sums.groupBy("lang", "digest", *by).agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return terms.where(F.col("docs") >= min_docs).drop("docs")


def kept_terms(counted: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """The frequent terms, with ``term`` only where a digest stands for several, and the text of the other digests."""
    by_digest = stored(frequent_terms(counted, min_docs))
    texts = counted.select("digest", "term").join(by_digest.select("digest").distinct(), "digest", "left_semi")
    texts = stored(texts.groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("last")))
    shared = texts.where(F.col("text") < F.col("last")).select("digest")
    alone = by_digest.join(shared, "digest", "left_anti").withColumn("term", F.lit(None).cast("string"))
    split = frequent_terms(counted.join(shared, "digest", "left_semi"), min_docs, "term")
    return stored(alone.unionByName(split)), texts.select("digest", "text")


def shares(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 (n + 2) / total), digit by digit so that no product overflows."""
    rest, share = n + 2, np.zeros_like(n)
    for step in SCALE_STEPS:
        rest = rest * step
        share = share * step + rest // total
        rest %= total
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compared(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Compare all sources of a language over some of its terms.

    Returns a row per ordered pair of sources with the sum over these terms,
    and each source's own terms with at least the value of its ``top``-th best.
    """
    names, totals, kept = groups["source"].combine_chunks(), groups["n"].to_numpy(), groups["terms"][0].as_py()
    counts = terms["counts"].combine_chunks()
    n = np.zeros((len(terms), len(names)), np.int64)
    if len(terms):
        cells = counts.flatten()
        n[pc.list_parent_indices(counts).to_numpy(), pc.index_in(cells.field("source"), names).to_numpy()] = cells.field("n").to_numpy()
    own = shares(n, totals + 2 * kept) if kept else n
    whole = shares(n.sum(axis=1), totals.sum() + 2 * kept) if kept else n.sum(axis=1)
    source, other, value, term = [], [], [], []
    for i in range(len(names)):
        later = np.arange(i + 1, len(names))
        sums = divergence(own[:, i : i + 1], own[:, i + 1 :]).sum(axis=0)
        high = np.flatnonzero((n[:, i] > 0) & (own[:, i] > whole))
        values = divergence(own[high, i], whole[high])
        if len(high) > top:
            best = values >= np.partition(values, -top)[-top]
            high, values = high[best], values[best]
        none = np.full(len(later), -1)
        source += [np.full(len(later), i), later, np.full(len(high), i)]
        other += [later, np.full(len(later), i), np.full(len(high), -1)]
        term += [none, none, high]
        value += [sums, sums, values]
    source, other, value, term = map(np.concatenate, (source, other, value, term))
    at = pa.array(term, mask=term < 0)
    return pa.table({
        "lang": groups["lang"].take(pa.array(np.zeros(len(source), np.int64))),
        "source": names.take(pa.array(source)),
        "other": names.take(pa.array(other, mask=other < 0)),
        "digest": terms["digest"].take(at),
        "term": terms["term"].take(at),
        "value": pa.array(value, pa.int64()),
    })


def source_divergence(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
    min_docs: int = MIN_DOCS, top: int = TOP_TERMS, digest_bits: int = 64,
) -> DataFrame:
    """Rows (lang, source, part, item, value, rank): what sets each source apart.

    Part ``pair`` compares a source with every other one of its language over
    all terms that stand in at least ``min_docs`` documents of the language;
    part ``term`` lists the ``top`` terms that a source uses more than its
    language does.  Ranks start at 1, the greatest value first, then the
    smaller item.  Values compare smoothed shares in whole numbers, so results
    are exact.  Null columns count as empty strings, which name a language or
    source like any other, a source without terms is compared as well, and
    repeated rows count each time.  Other columns of ``docs`` take no part.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for a, c in (("lang", lang), ("source", source), ("text", text))])
    terms, texts = kept_terms(stored(counted_terms(docs, digest_bits)), min_docs)

    used = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0, ["n", "terms"]).checkpoint()
    cells = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = cells // CELLS + 1
    parts = terms.withColumn("block", F.pmod("digest", F.lit(blocks)))
    sides = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    found = parts.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInArrow(
        lambda left, right: compared(left, right, top), "lang string, source string, other string, digest long, term string, value long"
    ).checkpoint()

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    pairs = found.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    best = found.where("other is null").withColumn("rank", F.rank().over(ranked)).where(F.col("rank") <= top)
    best = best.join(texts, "digest", "left").select("lang", "source", F.coalesce("term", "text").alias("item"), "value")
    rank = F.row_number().over(ranked.orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(*columns)
    return pairs.union(best.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top).select(*columns))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
