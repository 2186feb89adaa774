"""Find passages of test questions and answers in a corpus.

Every run of ten consecutive words of a test item is a pattern of one
Aho-Corasick automaton, and each text is scanned once for all of them.  The
automaton reads numbers of words, not letters, which keeps it small for large
test sets.  Matches are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import pickle
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

WINDOW_WORDS = 10
# A word: digits, letters a to z (after lower-casing A-Z) and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Normalisation byte by byte: A-Z to a-z, other ASCII outside words to a blank.
NORMAL = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)

PASSAGES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("passages", pa.list_(pa.struct([(k, pa.int64()) for k in ("first_word", "n_words", "start", "end")]))),
        ("items", pa.list_(pa.string())),
    ]
)
PASSAGES_DDL = (
    "struct<n_words: bigint, "
    "passages: array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>, items: array<string>>"
)


def text_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; null has none."""
    return (text or "").encode().translate(NORMAL).split()


class Scanner:
    """An automaton over the word windows of test items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in text_words(text))
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(words[i : i + window], set()).add(name)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, names in owners.items():
            self.automaton.add_word(words, (len(words), names))
        self.automaton.make_automaton()
        self.shortest = min(map(len, owners), default=1)

    def _matches(self, text: str | None) -> tuple[int, list[tuple[int, tuple[int, set[str]]]]]:
        """The number of words, and (last word, (length, items)) of every window found.

        Only runs of words that occur in test items at all are looked at.
        """
        words = [self.numbers.get(w, 0) for w in text_words(text)]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], np.array(words, np.int64) > 0, [0]))))
        runs = [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= self.shortest]
        return len(words), [(a + last, window) for a, b in runs for last, window in self.automaton.iter(tuple(words[a:b]))]

    def scan(self, text: str | None) -> dict:
        """The passages of a text that stand in test items, and the names of these items."""
        n_words, found = self._matches(text)
        if not found:
            return {"n_words": n_words, "passages": [], "items": []}
        change, items = np.zeros(n_words + 1, np.int64), set()
        for last, (size, names) in found:
            change[last - size + 1] += 1
            change[last + 1] -= 1
            items |= names
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        spans = [m.span() for m in re.finditer(WORD, text)]
        passages = [
            {"first_word": a, "n_words": b - a, "start": spans[a][0], "end": spans[b - 1][1]}
            for a, b in edges.reshape(-1, 2).tolist()
        ]
        return {"n_words": n_words, "passages": passages, "items": sorted(items)}


@lru_cache(maxsize=1)
def shared_scanner(items: bytes, window: int) -> Scanner:
    """The scanner for some pickled items, built once per Python worker."""
    return Scanner(pickle.loads(items), window)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    found: str = "benchmark",
) -> DataFrame:
    """Add the struct ``found``: ``n_words``, ``passages`` and ``items``.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  ``passages`` are the runs of document words inside any
    occurrence of a window, with their place among the words and their
    character offsets (end exclusive) in the original text; ``items`` are the
    sorted names of the items found.  Null and empty texts have no words;
    items without words are never found; repeated items count once and an
    item without a name is called by the empty string.  All columns and rows
    are kept, except that a column already named like ``found`` is replaced.

    The test items go to every worker; like any test set, they must fit there.
    """
    named = items.select(F.coalesce(F.col(item_key).cast("string"), F.lit("")), F.col(item_text)).distinct()
    known = docs.sparkSession.sparkContext.broadcast(pickle.dumps([tuple(r) for r in named.collect()]))

    @F.arrow_udf(PASSAGES_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = shared_scanner(known.value, window)
        return pa.array([scanner.scan(t.as_py()) for t in texts], PASSAGES)

    return docs.withColumn(found, scan(F.col(text)))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in the test set, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = F.aggregate("benchmark.passages", F.lit(0).cast("bigint"), lambda total, p: total + p["n_words"])
    found = find_passages(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "benchmark", hits.alias("n_hit"))
    return found.select(
        "doc_id",
        F.col("benchmark.n_words").alias("n_words"),
        "n_hit",
        F.size("benchmark.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("benchmark.passages").alias("passages"),
    )
