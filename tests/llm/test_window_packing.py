"""Packed windows: whole round trip, exact ids, and fills against a search of all choices."""

import os
import random
from collections import defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tablewright.llm import window_packing
from tablewright.llm.window_packing import closest_fill, fill_windows

# The same vocabulary as a model file and as ranks.
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_fills_match_a_search_of_all_choices():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        counts = {n: sizes.count(n) for n in sizes}
        room = rng.randrange(80)
        best = max(sum(c) for k in range(len(sizes) + 1) for c in combinations(sizes, k) if sum(c) <= room)
        taken = closest_fill(counts, sorted(counts), room)
        assert sum(n * k for n, k in taken.items()) == best
        assert all(k <= counts[n] for n, k in taken.items())


def test_windows_cover_every_document_without_padding():
    rng = random.Random(2)
    for length in (8, 64, 100):
        for n in (0, 1, 2, 50, 400):
            sizes = [rng.choice([0, 1, 3, rng.randrange(1, length + 1), 3 * length + 5]) for _ in range(n)]
            windows = fill_windows(sizes, length)
            covered = defaultdict(list)
            for window in windows:
                total = sum(size for _, _, size in window)
                assert total == length or total < length and total & (total - 1) == 0
                for i, start, size in window:
                    covered[i] += range(start, start + size)
            assert {i: sorted(c) for i, c in covered.items()} == {i: list(range(s)) for i, s in enumerate(sizes) if s}
    sizes = [rng.randrange(1, 100) for _ in range(2000)]
    assert sum(map(len, fill_windows(sizes, 100))) < 1.05 * 2000  # few documents are cut


def test_ids_are_those_of_the_model_file():
    plain = Tokenizer.from_file(MODEL)
    plain.encode_special_tokens = True
    rng = random.Random(3)
    marks = ["Rain", "it's", "é", "日本", "\n", "\t", " ", "  ", "\r\n", "\x1c", "\u2003", "12", ",", "<|endoftext|>", "x" * 90, ""]
    texts = ["", " ", "   ", "a\n  b", *("".join(rng.choice(marks) + rng.choice(["", " "]) for _ in range(40)) for _ in range(300))]
    with open(RANKS, "rb") as file:
        encode = window_packing.encoding(file.read()).encode_ordinary
    for text in texts:
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_come_back_whole(spark):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choice(["rain", "falls", "on", "Hügel", "\n"]) for _ in range(rng.choice([1, 9, 200]))) for i in range(70)}
    rows = [*((i, t, 1) for i, t in texts.items()), (70, None, 1), (71, "", 1), (72, "rain", 1), (72, "rain", 1), (None, "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    got = window_packing.packed_pieces(table, RANKS, length=64).collect()
    plain = Tokenizer.from_file(MODEL)
    want = sorted(crc32(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for _, t, _ in rows)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        documents[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    back = []
    for i, pieces in documents.items():
        pieces.sort()
        if i == 72:
            back += [crc32(ids) for _, ids, _ in pieces]
            continue
        ids = b"".join(ids for _, ids, _ in pieces)
        assert len(ids) // 4 == pieces[0][2] and [s for s, _, _ in pieces] == [sum(len(p[1]) for p in pieces[:k]) // 4 for k in range(len(pieces))]
        back.append(crc32(ids))
    assert sorted(back) == want
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at == 64 or at & (at - 1) == 0
    assert window_packing.packed_pieces(table.limit(0), RANKS).collect() == []
