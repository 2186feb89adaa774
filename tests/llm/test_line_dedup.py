"""Repeated lines against a comparison of all pairs of lines."""

import random

from tablewright.llm import line_dedup


def tokens(line):
    words = line.encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def plain_repeats(docs):
    """Places of lines with an earlier line of similarity 0.8, or linked through an equal token set."""
    lines = [(i, j, tokens(x)) for i, t in docs for j, x in enumerate((t or "").split("\n"))]
    lines = sorted(x for x in lines if x[2])
    return {
        (i, j)
        for k, (i, j, own) in enumerate(lines)
        if any(5 * len(own & x[2]) >= 4 * len(own | x[2]) for x in lines[:k])
        or any(x[2] == own for x in lines[:k])
    }


def made_up_documents():
    rng = random.Random(8)
    some = lambda n: [rng.choice(["the", "of", "a", "Rain", "é", "falls", "on", "hills"]) for _ in range(n)]
    known = [some(n) for n in (5, 5, 6, 9, 12, 20, 31, 60)]
    docs = [(0, None), (1, ""), (2, "\n\n"), (3, "one two\none two"), (4, "a  B c d e\nA b\tc d e")]
    for i in range(5, 60):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(known)) if rng.random() < 0.6 else some(rng.randrange(12))
            if line and rng.random() < 0.5:
                line[rng.choice([0, -1, rng.randrange(len(line))])] = "new"
            lines.append(" ".join(line))
        docs.append((i, "\n".join(lines)))
    return docs


def test_removed_lines_match_all_pairs(spark):
    docs = made_up_documents()
    table = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, line long")
    rows = line_dedup.remove_repeated_lines(table).collect()
    want = plain_repeats(docs)
    assert len(want) > 20
    assert {(r.doc_id, x.line) for r in rows for x in r.removed_lines} == want
    for r in rows:
        text = dict(docs)[r.doc_id]
        stay = text and "\n".join(x for j, x in enumerate(text.split("\n")) if (r.doc_id, j) not in want)
        assert r.text == stay and r.line == r.doc_id


def test_repeated_rows_and_no_rows(spark):
    twice = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "x y")]
    table = spark.createDataFrame(twice, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in line_dedup.remove_repeated_lines(table).collect())
    assert got == [(0, "x y"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "")]
    assert line_dedup.remove_repeated_lines(table.limit(0)).collect() == []


def test_copies_lose_their_short_lines_too(spark):
    text = "Rain\n\nfalls on the hills\nand it falls on the sea as well"
    table = spark.createDataFrame([(1, text), (2, text.upper()), (3, "Rain falls\nrain\non the hills")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table).collect()}
    assert got == {1: text, 2: "", 3: "Rain falls\non the hills"}
