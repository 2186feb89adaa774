"""Remove lines that repeat, exactly or nearly, an earlier line of the corpus.

An exact set-similarity join.  The tokens of a line are its five-word
shingles; a line of fewer words is a single token.  Tokens are ordered by
rarity; two lines whose Jaccard similarity reaches the threshold must then
share one of the first few tokens of each (the prefix), at places that leave
enough tokens behind them, and must be of similar length.  Pairs that pass
are verified on their whole token sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.arrays import bind
from tablewright.llm.expressions import document_hash
from tablewright.llm.tables import Among, stored
from tablewright.sources.tables import read_table

SHINGLE_WORDS = 5
# Two lines are near copies from 4/5 of their joint tokens on.
SIMILAR = (4, 5)
# Token counts are kept per hash bucket.  A bucket's count is a fixed upper
# bound of its tokens' counts, and any fixed order gives the same pairs.
BUCKET_BITS = 18
# Bytes of text hashed at a time, which bounds memory; longer texts are cut at line breaks.
GROUP_BYTES = 500_000
# Columns of 64 bits each that hold a token set's odd counts.
ODD = ["odd_0", "odd_1", "odd_2", "odd_3"]

# White space other than single blanks between words and single breaks between lines.
ODD_GAPS = (b"  ", b" \n", b"\n ", b"\t", b"\r", b"\x0b", b"\x0c")

BYTE_VALUES = np.random.default_rng(1).integers(1 << 62, size=256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse."""
    return np.multiply.accumulate(np.full(size, BASE)), np.multiply.accumulate(np.full(size, BASE_INVERSE))


def line_shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all five-word shingles of the lines, and the line of each.

    A line of one to four words is one shingle, and a blank line has none.  A shingle's hash is that of its words joined by single blanks, taken as
    the difference of two running sums over the text.
    """
    text = b"\n".join([b"", *lines, b""])
    if any(gap in text for gap in ODD_GAPS):
        text = b"\n".join([b"", *(b" ".join(line.split()) for line in lines), b""])
    data = np.frombuffer(text, np.uint8)[1:]
    bases, inverses = powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * bases[: len(data)], out=sums[1:])
    # Words end at a blank or line break and begin behind one; several line breaks may follow each other.
    gaps = np.flatnonzero((data == 32) | (data == 10))
    begins = np.concatenate(([0], gaps[:-1] + 1))
    starts, ends = begins[begins < gaps], gaps[begins < gaps]
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    begin = np.flatnonzero(np.diff(line, prepend=-1))
    n = np.diff(begin, append=len(line))
    word, final = np.arange(len(line)), np.repeat(begin + n - 1, n)
    used = (word + SHINGLE_WORDS - 1 <= final) | (word == np.repeat(begin, n))
    first, last = starts[used], ends[np.minimum(word + SHINGLE_WORDS - 1, final)[used]]
    return mixed((sums[last] - sums[first]) * inverses[first]), line[used]


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray, np.ndarray]]:
    """Lines in lower case, in groups: the batch, the lines, and the row and place in its text of each."""
    for batch in batches:
        lines, rows, places, size = [], [], [], 0
        for row, text in enumerate(batch["text"]):
            for place, line in enumerate((text.as_py() or "").encode().lower().split(b"\n")):
                lines.append(line)
                rows.append(row)
                places.append(place)
                size += len(line)
                if size >= GROUP_BYTES:
                    yield batch, lines, np.array(rows), np.array(places, np.int32)
                    lines, rows, places, size = [], [], [], 0
        if lines:
            yield batch, lines, np.array(rows), np.array(places, np.int32)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of tokens per hash bucket over the whole corpus: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, lines, _, _ in grouped(batches):
            buckets = (line_shingles(lines)[0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            total += np.bincount(buckets, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """One row per comparable line: its place, and a hash of its token set with the set's size and prefix.

    Bit i of the ``ODD`` columns is set if an odd number of tokens end in i, so
    two sets differ by at least as many tokens as these bits do.  A prefix
    holds the upper half of each token; sets that share only this half are
    told apart when they are verified.
    """
    # Doublings of the count, as fine as the order needs to be.
    levels = docs.sparkSession.sparkContext.broadcast(np.ceil(np.log2(counts + 1)).astype(np.uint8))
    key_type = docs.schema["key"].dataType.simpleString()
    share, whole = SIMILAR

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lines, row, place in grouped(batches):
            tokens, line = line_shingles(lines)
            level = levels.value[(tokens >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
            by = np.lexsort((tokens, line << 8 | level))
            tokens, line = tokens[by], line[by]
            new = np.ones(len(tokens), bool)
            new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
            tokens, line = tokens[new], line[new]
            used, begin, n = np.unique(line, return_index=True, return_counts=True)
            sets = np.add.reduceat(mixed(tokens ^ BASE), begin) if len(used) else np.zeros(0, np.uint64)
            bits, word = np.uint64(1) << (tokens & np.uint64(63)), tokens >> np.uint64(6) & np.uint64(len(ODD) - 1)
            odd = [np.bitwise_xor.reduceat(np.where(word == w, bits, 0), begin) if len(used) else bits for w in range(len(ODD))]
            kept = n - (share * n + whole - 1) // whole + 1
            inside = np.arange(len(tokens)) - np.repeat(begin, n) < np.repeat(kept, n)
            doc = pa.array(row[used])
            offsets = pa.array(np.concatenate(([0], np.cumsum(kept))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(doc),
                    batch["doc"].take(doc),
                    pa.array(place[used]),
                    pa.array(sets.view(np.int64)),
                    pa.array(n.astype(np.int32)),
                    *(pa.array(x.astype(np.uint64).view(np.int64)) for x in odd),
                    pa.ListArray.from_arrays(offsets, pa.array((tokens[inside] >> np.uint64(32)).astype(np.uint32).view(np.int32))),
                ],
                ["key", "doc", "line", "set", "n", *ODD, "prefix"],
            )

    return docs.mapInArrow(lines_of, f"key {key_type}, doc long, line int, set long, n int, {' long, '.join(ODD)} long, prefix array<int>")


def shared_steps(classes: DataFrame) -> Column:
    """The tokens of a prefix that may stand in others, each with its place and the two such tokens before it.

    Most runs of words occur once, and need not be shuffled to find that out.
    """
    tokens = classes.select(F.explode("prefix").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    repeated = Among(tokens.where("n > 1").select("token"))

    @F.arrow_udf("array<struct<at: int, token: int, last: int, before: int>>")
    def steps(prefixes: pa.Array) -> pa.Array:
        sizes = prefixes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        token, row = prefixes.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(token)) - (np.cumsum(sizes) - sizes)[row]
        kept = repeated.holds(token.astype(np.int64))
        token, row, at = token[kept], row[kept], at[kept]

        def earlier(steps: int) -> pa.Array:
            same = np.concatenate((np.zeros(min(steps, len(row)), bool), row[steps:] == row[:-steps]))
            return pa.array(np.roll(token, steps), mask=~same)

        fields = {"at": pa.array(at.astype(np.int32)), "token": pa.array(token), "last": earlier(1), "before": earlier(2)}
        offsets = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(sizes))))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    return steps(F.col("prefix"))


def candidates(classes: DataFrame) -> DataFrame:
    """Pairs of token sets that share a prefix token and pass the length, position and difference filters.

    The first token that two sets share leaves at most the rest of the
    shorter tail for the others, which must suffice for the threshold.  Sets
    that share one of the two tokens before it have met there.  Different sets
    are never similar if one is so small that a single other token is too much.
    """
    share, whole = SIMILAR
    classes = classes.where((whole - share) * F.col("n") >= share)
    tokens = classes.select("set", "n", *ODD, F.inline(shared_steps(classes)))
    a, b = tokens.alias("a"), tokens.alias("b")
    size = F.col("a.n") + F.col("b.n")
    differ = sum((F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in ODD), F.lit(0))
    met = [F.coalesce(F.col(f"a.{x}") == F.col(f"b.{y}"), F.lit(False)) for x in ("last", "before") for y in ("last", "before")]
    most = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    return (
        a.join(
            b,
            (F.col("a.token") == F.col("b.token"))
            & (F.col("a.set") < F.col("b.set"))
            & (whole * F.least("a.n", "b.n") >= share * F.greatest("a.n", "b.n"))
            & ((share + whole) * most >= share * size)
            & ((share + whole) * differ <= (whole - share) * size)
            & ~(met[0] | met[1] | met[2] | met[3]),
        )
        .select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))
        .distinct()
    )


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose whole token sets are similar enough, from the lines' texts."""
    share, whole = SIMILAR

    @F.arrow_udf("array<long>")
    def token_set(lines: pa.Array) -> pa.Array:
        return pa.array([np.unique(line_shingles([x.as_py().encode().lower()])[0]).view(np.int64) for x in lines])

    pairs = stored(pairs)
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    places = stored(classes.join(wanted, "set").select("set", "first.doc", "first.line"))
    held = Among(places.select("doc"))
    texts = docs.where(held(F.col("doc"))).join(places, "doc").select("set", F.get(F.split("text", "\n", -1), F.col("line")).alias("line"))
    sets = stored(texts.dropDuplicates(["set"]).select("set", token_set(F.col("line")).alias("tokens")))
    a, b = sets.toDF("a", "tokens_a"), sets.toDF("b", "tokens_b")
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - both
    return pairs.join(a, "a").join(b, "b").where(whole * both >= share * union).select("a", "b")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line that repeats an earlier one: ``doc``, ``line``, ``of_key``, ``of_line``, ``n_links``.

    ``doc`` is the hash of key and text that ``document_hash`` gives, ``line``
    the line's place in the text from 0.  Lines are ordered by key, ``doc``
    and place.  A line repeats the earliest line whose token set is equal, or
    similar to that of its own class of equal sets; ``n_links`` counts the
    different token sets that are similar to its own.
    """
    texts = docs.select(F.col(key).alias("key"), document_hash(key, text).alias("doc"), F.col(text).alias("text"))
    lines = stored(prefixes(texts, bucket_counts(texts)))
    # Lines with equal token sets are one class, known by its first line.
    classes = stored(lines.groupBy("set").agg(F.min(F.struct("key", "doc", "line")).alias("first"), F.any_value(F.struct("n", *ODD, "prefix")).alias("tokens")))
    links = stored(verified(candidates(classes.select("set", "tokens.*")), classes, texts.select("doc", "text")))
    both_ways = links.union(links.select("b", "a")).toDF("set", "other")
    others = classes.select(F.col("set").alias("other"), F.col("first").alias("near"))
    near = both_ways.join(others, "other").groupBy("set").agg(F.min("near").alias("near"), F.count("*").alias("n_links"))
    known = classes.join(near, "set", "left")
    source = F.least("first", "near")
    here = F.struct("key", "doc", "line")
    return (
        lines.select("key", "doc", "line", "set")
        .join(known, "set")
        .where(source < here)
        .select("doc", "line", source["key"].alias("of_key"), source["line"].alias("of_line"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
        .distinct()
    )


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "removed_lines") -> DataFrame:
    """Drop from every text the lines that repeat an earlier line of the corpus.

    All rows and columns are kept; ``removed`` is added (or replaced) and
    lists the dropped lines by their old place, with the key and place of the
    earlier line and the number of different similar lines.  Null texts stay
    null, a text may end up empty, and rows that repeat key and text are
    edited alike.  Blank lines always stay.
    """
    found = repeated_lines(docs, key, text).groupBy("doc")
    by_doc = stored(found.agg(F.sort_array(F.collect_list(F.struct("line", "of_key", "of_line", "n_links"))).alias("found")))
    touched = Among(by_doc.select("doc"))
    here = docs.select(F.struct("*").alias("row"), document_hash(key, text).alias("doc")).withColumn("touched", touched(F.col("doc")))
    lines = F.split(F.col(f"row.{text}"), "\n", -1)

    def rest(parts: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.transform("found", lambda x: x["line"]))
        return F.array_join(F.transform(stay, lambda i: parts[i]), "\n")

    edited = F.when(F.col("found").isNull(), F.col(f"row.{text}")).otherwise(bind(lines, rest))
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in (text, removed)]
    none = F.array().cast(by_doc.schema["found"].dataType)
    # Only texts that may lose a line move to where the lines to drop are known.
    moved = here.where("touched").join(by_doc, "doc", "left").select(*others, edited.alias(text), F.coalesce("found", none).alias(removed))
    return moved.unionByName(here.where("not touched").select(*others, F.col(f"row.{text}").alias(text), none.alias(removed)))


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the lines to drop and the earlier lines that they repeat."""
    docs = remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines")
