"""Packed sequences: exact round trip, and best fit against a plain search."""

import random

import numpy as np

from tablewright.llm import packing


def plain_best_fit(sizes, length):
    sequences, free = [], []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [f for f in free if f >= sizes[i]]
        if not fits:
            sequences.append(0)
            free.append(length)
            fits = [length]
        free[free.index(min(fits))] -= sizes[i]
    return sorted(free)


def test_best_fit_matches_a_plain_search():
    rng = random.Random(1)
    for length in (1, 7, 64, 100):
        sizes = [rng.randrange(1, length + 1) for _ in range(200)]
        packed = packing.best_fit(sizes, length)
        assert sorted(i for row in packed for i in row) == list(range(200))
        assert sorted(length - sum(sizes[i] for i in row) for row in packed) == plain_best_fit(sizes, length)


def test_documents_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 300)
    rng = random.Random(2)
    docs = {i: [rng.randrange(70_000) for _ in range(rng.choice([0, 1, 5, 16, 17, 100]))] for i in range(60)}
    table = spark.createDataFrame([*((i, t, 1) for i, t in docs.items()), (99, None, 1)], "doc_id long, ids array<int>, key int")
    parts = {}
    for r in packing.pack(table, length=16).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(positions) == 16
        for piece, a, b in zip(r.pieces, r.segment_ends, r.segment_ends[1:]):
            parts[piece.key, piece.first_token] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    back = {i: [] for i in docs}
    for (i, _), ids in sorted(parts.items()):
        back[i] += ids
    assert back == docs
    assert packing.pack(table.limit(0)).collect() == []
