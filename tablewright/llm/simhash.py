"""Near-duplicate texts by SimHash fingerprints.

A fingerprint summarises a text's word shingles in 64 bits; texts whose
fingerprints differ in a few bits are near copies.  Equal fingerprints are
merged first, so a thousand copies cost one row.  The others are cut into
blocks: if two fingerprints differ in at most ``distance`` bits, then at
least ``BLOCKS - distance`` of their blocks are equal, so an equi-join on
pairs of blocks meets every close pair, and the bit distance is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCKS = 4
HASH_SEED = 42
# Shingles hashed and summed at a time, which bounds memory for very long texts.
CHUNK = 50_000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles.

    A-Z is lower-cased, words are split at ASCII white space, and repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; a null text, or one without words, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : min(start + CHUNK, total) + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a signed 64-bit column."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return of_texts(text)


def block_masks(distance: int) -> list[int]:
    """Signed 64-bit masks, one per combination of blocks that a close pair may share."""
    width = 64 // BLOCKS
    masks = [sum(((1 << width) - 1) << (width * b) for b in chosen) for chosen in combinations(range(BLOCKS), BLOCKS - distance)]
    return [mask - (1 << 64) if mask >= 1 << 63 else mask for mask in masks]


def close_pairs(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints within the bit distance.

    ``fingerprints`` has one row per value, in column ``fingerprint``.  A pair
    that shares several combinations of blocks is reported for the first only.
    """
    if not 0 <= distance < BLOCKS:
        raise ValueError(f"the bit distance must be from 0 to {BLOCKS - 1}")
    masks = block_masks(distance)
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("combination"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    blocks = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.combination", "key.bits")
    a, b = blocks.alias("a"), blocks.alias("b")
    different = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first_shared = F.coalesce(*[F.when(different.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return a.join(
        b,
        (F.col("a.combination") == F.col("b.combination"))
        & (F.col("a.bits") == F.col("b.bits"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(different) <= distance)
        & (first_shared == F.col("a.combination")),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: key, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest key that a chain of
    links reaches.  Null and empty texts have fingerprint zero and are linked
    like any other; a null key keeps its row but never names a component
    unless the whole component has no key.  Other columns are left out.
    """
    prints = docs.select(F.col(key).alias(key), fingerprint(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    values = prints.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    linked = connected_components(close_pairs(values, distance)).withColumnRenamed("node", "fingerprint")
    grouped = values.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
