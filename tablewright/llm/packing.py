"""Pack token ids of documents into sequences of one length.

Best-fit decreasing: the longest pieces are placed first, each into the open
sequence that it fills best, which a segment tree over the free lengths finds
in a few steps.  Documents longer than a sequence are split without loss.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_pairs import list_values
from tablewright.llm.window_packing import encoding
from tablewright.sources.tables import read_table

LENGTH = 2048
# Tokens packed together, which bounds memory; sequences never span groups.
GROUP_TOKENS = 4_000_000


class FreeLengths:
    """A segment tree over free lengths 0 to ``most``, counting the open sequences of each."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: dict[int, list[int]] = {}

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, free: int, sequence: int) -> None:
        self.open.setdefault(free, []).append(sequence)
        self._count(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The open sequence with the least free length of at least ``size``, and that length."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: go on above
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.open[free].pop(), free


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Sequences as lists of piece numbers; every piece has from 1 to ``length`` tokens."""
    free, sequences = FreeLengths(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = free.take(sizes[piece])
        place, room = found or (len(sequences), length)
        if found is None:
            sequences.append([])
        sequences[place].append(piece)
        if room > sizes[piece]:
            free.put(room - sizes[piece], place)
    return sequences


def pack(docs: DataFrame, key: str = "doc_id", ids: str = "ids", length: int = LENGTH, padding: int = 0) -> DataFrame:
    """One row per packed sequence.

    ``input_ids`` holds ``length`` ids and ``position_ids`` their positions,
    which start again at 0 with every piece, both as little-endian unsigned
    32-bit integers, so rows put together are matrices; the rest is
    ``padding`` with position 0.  ``segment_ends`` are the cumulative lengths
    of the pieces from 0 on, and ``pieces`` names the document and the first
    token of each.  Documents with null or no ids fill no piece; repeated rows
    are packed as often as they occur.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def rows(batch: pa.RecordBatch, first: int, tokens: list[np.ndarray]) -> pa.RecordBatch:
        pieces = [(i, at) for i, t in enumerate(tokens) for at in range(0, len(t), length)]
        values = [tokens[i][at : at + length] for i, at in pieces]
        packed = best_fit([len(v) for v in values], length)
        matrix, positions = np.full((len(packed), length), padding, "<u4"), np.zeros((len(packed), length), "<u4")
        ends = []
        for row, members in enumerate(packed):
            ends.append(np.cumsum([0, *(len(values[m]) for m in members)]))
            matrix[row, : ends[-1][-1]] = np.concatenate([values[m] for m in members])
            positions[row, : ends[-1][-1]] = np.concatenate([np.arange(len(values[m])) for m in members])
        members = [m for row in packed for m in row]
        offsets = pa.array(np.cumsum([0, *map(len, packed)]), pa.int32())
        names = batch["key"].take(pa.array([first + pieces[m][0] for m in members], pa.int64()))
        starts = pa.array([pieces[m][1] for m in members], pa.int64())
        held = pa.StructArray.from_arrays([names, starts], ["key", "first_token"])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r.tobytes() for r in matrix], pa.binary()),
                pa.array([r.tobytes() for r in positions], pa.binary()),
                pa.array([e.tolist() for e in ends], pa.list_(pa.int32())),
                pa.ListArray.from_arrays(offsets, held),
            ],
            ["input_ids", "position_ids", "segment_ends", "pieces"],
        )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, tokens, held = 0, [], 0
            for i, row in enumerate(batch["ids"], 1):
                tokens.append(list_values(row))
                held += len(tokens[-1])
                if held >= GROUP_TOKENS or i == len(batch):
                    yield rows(batch, first, tokens)
                    first, tokens, held = i, [], 0

    schema = f"input_ids binary, position_ids binary, segment_ends array<int>, pieces array<struct<key: {key_type}, first_token: bigint>>"
    return docs.select(F.col(key).alias("key"), F.col(ids).alias("ids")).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents as packed sequences of token ids; ranks as for ``document_tokens``."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encode = encoding(ranks.value).encode_ordinary
        ids = [np.array(encode(t.as_py() or ""), np.int32) for t in texts]
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return pack(read_table(spark, data_dir, "documents").select("doc_id", token_ids(F.col("text")).alias("ids")))
