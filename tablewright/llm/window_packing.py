"""Fill training windows with whole documents, leaving next to no padding.

Minimum bin slack: a window starts with the longest piece that is left, and
the sums that the other lengths can reach, kept as the bits of one number,
tell which of them bring it closest to its capacity.  A document is cut only
if it is longer than a window, or if no choice of lengths fills one exactly.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_pairs import SPLIT, parse_ranks
from tablewright.llm.expressions import in_groups
from tablewright.sources.tables import read_table

LENGTH = 2048
# Id that ends every document.
END_ID = 1
# Tokens packed together, which bounds memory; windows never span groups.
GROUP_TOKENS = 4_000_000
# Bytes of text encoded at a time.
GROUP_BYTES = 2_000_000


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding for the content of a rank file, built once per Python worker."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=parse_ranks(ranks.splitlines()), special_tokens={})


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best without exceeding it.

    ``lengths`` are those of ``counts`` in ascending order.  Bit s of a reach
    tells whether some choice adds up to s; the reach before each length is
    kept to find back how many of it the best sum took.
    """
    reach, steps = 1, []
    for length in reversed(lengths[: bisect_right(lengths, room)]):
        steps.append((length, reach))
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            reach |= reach << length * copies
            left, copies = left - copies, 2 * copies
        reach &= (2 << room) - 1
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def fill_windows(sizes: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of pieces (document number, start, length) that cover every document.

    All windows are full but those at the end, which take what is left: their
    lengths are different powers of two.  Documents without tokens have no piece.
    """
    windows = [[(i, at, length)] for i, n in enumerate(sizes) for at in range(0, n - length + 1, length)]
    left: dict[int, list[tuple[int, int]]] = {}
    for i, n in enumerate(sizes):
        if n % length:
            left.setdefault(n % length, []).append((i, n - n % length))
    lengths, counts = sorted(left), {n: len(pieces) for n, pieces in left.items()}

    def take(n: int) -> tuple[int, int, int]:
        counts[n] -= 1
        if not counts[n]:
            lengths.remove(n)
        return (*left[n].pop(), n)

    while lengths:
        window = [take(lengths[-1])]
        room = length - window[0][2]
        for n, copies in closest_fill(counts, lengths, room).items():
            window += [take(n) for _ in range(copies)]
            room -= n * copies
        if room and lengths:  # whatever is left is longer than the room
            i, start, n = take(lengths[-1])
            window.append((i, start, room))
            left.setdefault(n - room, []).append((i, start + room))
            counts[n - room] = counts.get(n - room, 0) + 1
            if counts[n - room] == 1:
                insort(lengths, n - room)
            room = 0
        windows += [window] if not room else powers_of_two(window)
    return windows


def powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The same tokens in windows whose lengths are different powers of two, the longest first."""
    windows, pieces = [], pieces[::-1]
    total = sum(n for _, _, n in pieces)
    while total:
        room, window = 1 << total.bit_length() - 1, []
        total -= room
        while room:
            i, start, n = pieces.pop()
            window.append((i, start, min(n, room)))
            if n > room:
                pieces.append((i, start + room, n - room))
            room -= window[-1][2]
        windows.append(window)
    return windows


def packed_pieces(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document: ``key``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ranks_path`` names a vocabulary as for ``read_ranks``.  A document is its
    text's ids and ``end_id``; null and empty texts are that id alone, and
    repeated rows are packed as often as they occur.  ``ids`` are little-endian
    unsigned 32-bit integers, ``start`` counts the document's ids before the
    piece and ``offset`` those before it in its sequence.  Sequences are full,
    or as long as a power of two.  Each task packs the rows it reads, in
    groups of bounded size.  Other columns are left out.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    key_type = docs.schema[key].dataType.simpleString()

    def rows(keys: list[pa.Array], tokens: list[bytes], first_sequence: int, windows: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
        pieces = [(i, start, n, first_sequence + w) for w, window in enumerate(windows) for i, start, n in window]
        doc, start, size, sequence = np.array(pieces, np.int64).T
        before = np.cumsum(size) - size
        first = np.concatenate(([True], sequence[1:] != sequence[:-1]))
        columns = {
            "key": pa.concat_arrays(keys).take(pa.array(doc)),
            "start": pa.array(start),
            "ids": pa.array([tokens[i][4 * a : 4 * (a + n)] for i, a, n, _ in pieces], pa.binary()),
            "doc_tokens": pa.array(np.array([len(t) // 4 for t in tokens])[doc]),
            "sequence_id": pa.array(sequence),
            "offset": pa.array(before - np.maximum.accumulate(np.where(first, before, 0))),
        }
        return pa.RecordBatch.from_pydict(columns)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequences = encoding(ranks.value).encode_ordinary, TaskContext.get().partitionId() << 33
        keys, tokens, held = [], [], 0
        for batch in batches:
            for part in in_groups(batch, GROUP_BYTES):
                keys.append(part["key"])
                tokens += [np.array([*encode(t or ""), end_id], "<u4").tobytes() for t in part["text"].to_pylist()]
                held += sum(map(len, tokens[-len(part) :])) // 4
                if held >= GROUP_TOKENS:
                    windows = fill_windows([len(t) // 4 for t in tokens], length)
                    yield rows(keys, tokens, sequences, windows)
                    keys, tokens, held, sequences = [], [], 0, sequences + len(windows)
        if tokens:
            yield rows(keys, tokens, sequences, fill_windows([len(t) // 4 for t in tokens], length))

    schema = f"key {key_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(packed, schema)
    return found.withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids.

    The default vocabulary is the file ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packed_pieces(read_table(spark, data_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
