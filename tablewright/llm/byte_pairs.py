"""Byte-level BPE encoding and decoding with numpy.

Texts are split into pieces by a pattern, and the distinct pieces of a batch
are merged together: pieces of similar length form one padded matrix of token ids,
and in each round every row merges its leftmost pair of minimum rank.  Ranks of
pairs come from a hash table, and finished rows leave the matrix.  A very long
piece has a row of its own, in which a round merges all equal pairs that would
come next one after the other.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tablewright.sources.tables import read_table

# How this family of vocabularies splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = regex.compile(SPLIT)
# Where a blank has text behind it.
BLANK = re.compile(r"(?= \S)")
# Rank of a pair that is no token.
NONE = np.iinfo(np.int32).max

# Characters of text whose pieces are merged together, which bounds memory.
GROUP_CHARS = 2_000_000
# Bytes from which a piece has a row of its own.
LONG_PIECE = 256


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Tokens and their ranks from lines that hold a token in base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of such lines."""
    with open(path, "rb") as lines:
        return parse_ranks(lines)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` with these starts and lengths, end to end."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def numbered(rows: Iterable[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct strings in rows of strings; all strings by number; the size of each row."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    codes, sizes = array("q"), array("q")
    for row in rows:
        codes.extend(map(numbers.__getitem__, row))
        sizes.append(len(row))
    return list(numbers), np.array(codes, np.int64), np.array(sizes, np.int64)


def joined(ids: np.ndarray, counts: np.ndarray, order: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the id runs of numbered strings together to those of their rows."""
    lengths = counts[order]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return gather(ids, (np.cumsum(counts) - counts)[order], lengths), np.diff(ends[np.cumsum([0, *sizes])])


def split_word(word: str) -> list[str]:
    """The pieces of a text; letters behind a blank are one piece, which needs no search."""
    return [word] if word[:1] == " " and word[1:].isalpha() else PIECE.findall(word)


class BytePairs:
    """A vocabulary with its pair table, ready to encode and decode."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = sorted(ranks, key=ranks.__getitem__)
        ids = np.array([ranks[t] for t in tokens])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.zeros(self.size, np.int64)
        self.token_lengths[ids] = [len(t) for t in tokens]
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        pairs = {
            ranks[t[:i]] * self.size + ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self._fill_table(np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def _fill_table(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Open addressing: a key lies in its slot or in the next free one behind it."""
        self.bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 1))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        at, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[at[left]] == -1]
            self.keys[at[free]] = keys[free]
            placed = self.keys[at[left]] == keys[left]
            self.values[at[left[placed]]] = values[left[placed]]
            left = left[~placed]
            at[left] = (at[left] + 1) & ((1 << self.bits) - 1)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair forms; NONE where there is none."""
        keys = left.astype(np.int64) * self.size + right
        at = self._slots(keys)
        found = np.where(self.keys[at] == keys, self.values[at], NONE)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1) & (left >= 0) & (right >= 0))
        keys, at = keys.reshape(-1)[open_], at.reshape(-1)[open_]
        flat = found.reshape(-1)
        while len(open_):
            at = (at + 1) & ((1 << self.bits) - 1)
            same = self.keys[at] == keys
            flat[open_[same]] = self.values[at[same]]
            more = ~same & (self.keys[at] != -1)
            open_, keys, at = open_[more], keys[more], at[more]
        return np.where((left >= 0) & (right >= 0), found, NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces end to end, and the number of ids of each."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths) - lengths
        data = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        counts = np.ones(len(pieces), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for row in np.flatnonzero(lengths > LONG_PIECE):
            ids = self._merge_long(data[starts[row] : starts[row] + lengths[row]])
            done.append((np.array([row]), ids[None, :]))
        widths[lengths > LONG_PIECE] = 0
        for width in np.unique(widths[widths > 0]):
            rows = np.flatnonzero(widths == width)
            ids = np.full((len(rows), width), -1, np.int32)
            ids[np.arange(width) < lengths[rows, None]] = gather(data, starts[rows], lengths[rows])
            self._merge_rows(rows, ids, done)
        for rows, ids in done:
            counts[rows] = (ids >= 0).sum(axis=1)
        ends = np.cumsum(counts)
        out = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
        for rows, ids in done:
            held = ids >= 0
            places = (ends[rows] - counts[rows])[:, None] + np.arange(ids.shape[1])
            out[places[held]] = ids[held]
        return out, counts

    def _merge_rows(self, rows: np.ndarray, ids: np.ndarray, done: list[tuple[np.ndarray, np.ndarray]]) -> None:
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows) and ids.shape[1] > 1:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            if (over := best == NONE).any():
                done.append((rows[over], ids[over]))
                rows, ids, ranks, at, best = (x[~over] for x in (rows, ids, ranks, at, best))
            n, width = ids.shape
            each = np.arange(n)
            ids[each, at] = best
            kept = np.ones((n, width), bool)
            kept[each, at + 1] = False
            ids = ids[kept].reshape(n, width - 1)
            kept = np.ones((n, width - 1), bool)
            kept[each, at] = False
            ranks = ranks[kept].reshape(n, width - 2)
            for shift in (-1, 0):  # the pairs left and right of the new token
                near = np.flatnonzero((at + shift >= 0) & (at + shift < width - 2))
                place = at[near] + shift
                ranks[near, place] = self.pair_ranks(ids[near, place], ids[near, place + 1])
        done.append((rows, ids))

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long row.

        All pairs of minimum rank merge together, from left to right up to the
        first that brings about a pair of lower rank, which has to merge next.
        """
        ranks = self.pair_ranks(ids[:-1], ids[1:])
        while len(ids) > 1 and (low := ranks.min()) != NONE:
            at = np.flatnonzero(ranks == low)
            begins = np.concatenate(([True], np.diff(at) != 1))
            at = at[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]  # pairs that overlap take turns
            padded = np.concatenate(([-1], ids, [-1]))
            before, token = padded[at], np.full(len(at), low)
            before[1:][np.diff(at) == 2] = low  # has just been merged itself
            lower = np.minimum(self.pair_ranks(before, token), self.pair_ranks(token, padded[at + 3])) < low
            if lower.any():
                at = at[: lower.argmax() + 1]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids[at] = low
            ids, ranks = ids[kept], np.delete(ranks, at)
            at = at - np.arange(len(at))
            for near in (at[at > 0] - 1, at[at < len(ranks)]):
                ranks[near] = self.pair_ranks(ids[near], ids[near + 1])
        return ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the number of ids of each text.

        A blank with more text behind it always begins a piece, so texts are
        cut there first, and each distinct part is split and merged once.
        """
        parts, order, sizes = numbered(BLANK.split(text) if text else [] for text in texts)
        pieces, piece_order, piece_sizes = numbered(map(split_word, parts))
        ids, counts = joined(*self.merge_pieces([p.encode() for p in pieces]), piece_order, piece_sizes)
        return joined(ids, counts, order, sizes)

    def merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``merge``, but a piece that is a token as a whole is that token."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int32, len(pieces))
        parts = np.flatnonzero(whole < 0)
        merged, part_counts = self.merge([pieces[i] for i in parts])
        counts = np.ones(len(pieces), np.int64)
        counts[parts] = part_counts
        starts = np.cumsum(counts) - counts
        ids = np.empty(int(counts.sum()), np.int32)
        ids[starts[whole >= 0]] = whole[whole >= 0]
        ids[gather(np.arange(len(ids)), starts[parts], part_counts)] = merged
        return ids, counts

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a sequence of token ids stands for."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes()


def in_groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about GROUP_CHARS characters."""
    group, chars = [], 0
    for text in texts:
        group.append(text.as_py())
        chars += len(group[-1] or "")
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    yield group


@lru_cache(maxsize=1)
def shared_tables(ranks: bytes) -> BytePairs:
    """The tables for the content of a rank file, built once per Python worker."""
    return BytePairs(parse_ranks(ranks.splitlines()))


class Tokenizer:
    """Column functions that encode and decode with one vocabulary.

    ``ranks_path`` is read once, on the driver.  A vocabulary is bounded by
    the tokenizer, not by the data, and goes to the executors as a broadcast.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        with open(ranks_path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text as array<int>; null and empty texts have none.

        Marked as nondeterministic so that Spark computes the ids once,
        however many later columns use them.
        """
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            ids, counts = zip(*(shared_tables(ranks.value).encode(group) for group in in_groups(texts)), strict=True)
            offsets = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))

        return token_ids.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of token ids as binary, exactly as they were encoded; null is empty."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decoded(rows: pa.Array) -> pa.Array:
            return pa.array([shared_tables(ranks.value).decode(list_values(row)) for row in rows], pa.binary())

        return decoded(ids)


def list_values(row: pa.ListScalar) -> np.ndarray:
    """The values of one list; none for null."""
    return np.zeros(0, np.int32) if row.values is None else row.values.to_numpy(zero_copy_only=False)


@F.arrow_udf(BinaryType())
def little_endian(rows: pa.Array) -> pa.Array:
    """Token ids as consecutive little-endian unsigned 32-bit integers."""
    return pa.array([list_values(row).astype("<u4").tobytes() for row in rows], pa.binary())


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to.

    ``ranks_path`` names a rank file; by default the multilingual vocabulary
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = Tokenizer(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(little_endian(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
