"""Benchmark passages against a plain search for every window."""

import random

from tablewright.llm import decontamination


def plain_words(text):
    out, word, start = [], "", 0
    for i, c in enumerate((text or "") + " "):
        if c.isascii() and not c.isalnum():
            if word:
                out.append((word, start, i))
            word = ""
        else:
            start = start if word else i
            word += c.lower() if c.isascii() else c
    return out


def plain_scan(text, items):
    words = plain_words(text)
    hit, names = set(), set()
    for name, item in items:
        own = [w for w, _, _ in plain_words(item)]
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if [w for w, _, _ in words[j : j + size]] == own[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(name))
    return len(words), hit, sorted(names), words


def test_passages_match_a_plain_search(spark):
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choice(["a", "B", "é", "10", "x-y"]) for _ in range(n))
    items = [(i, some(12 + i)) for i in range(9)] + [(9, "Two, WORDS"), (10, None), (11, "..."), (0, "two words")]
    texts = [None, "", "?!", "two words", "Two;; words", "xtwo words", items[3][1].upper()]
    texts += [f"{some(5)} -- {items[i][1]}\n{some(4)}, {items[i + 1][1][7:]}!" for i in range(8)]
    texts.append(("lorem " * 20_000) + items[5][1])
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, benchmark int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.find_passages(docs, tests).collect():
        n_words, hit, names, words = plain_scan(r.text, items)
        got = {p.first_word + k for p in r.benchmark.passages for k in range(p.n_words)}
        assert (r.benchmark.n_words, got, r.benchmark.items) == (n_words, hit, names)
        for p in r.benchmark.passages:
            assert (p.start, p.end) == (words[p.first_word][1], words[p.first_word + p.n_words - 1][2])


def test_no_documents_and_no_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert decontamination.find_passages(none, none).collect() == []
    assert decontamination.find_passages(docs, none).first().benchmark.passages == []
