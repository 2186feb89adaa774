"""Source differences against plain counting with Python's whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.llm import source_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_divergence(docs, min_docs, top):
    docs = [tuple(x or "" for x in row) for row in docs]
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = TERM.findall(text.translate(CAPITALS))
        counts[lang, source].update(terms)
        spread[lang].update(set(terms))
    rows = set()
    for lang in {d[0] for d in docs}:
        kept = sorted(t for t, n in spread[lang].items() if n >= min_docs)
        sources = sorted(s for la, s in counts if la == lang)

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-differ(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            rows |= {(lang, s, "pair", item, -v, i) for i, (v, _, item) in enumerate(sorted(pairs), 1)}
            rows |= {(lang, s, "term", item, -v, i) for i, (v, _, item) in enumerate(sorted(terms)[:top], 1)}
    return rows


def made_up_documents():
    rng = random.Random(6)
    words = ["rain", "Rain", "FALLS", "é", "É", "日本", "on", "the", "a1b", "x_y", "it's", "[z]", *(f"w{chr(97 + i)}" for i in range(26))]
    docs = [
        (rng.choice(["en", "en", "en", "de", None]), rng.choice(["web", "web", "news", "é", None]), " ".join(rng.choices(words, k=rng.randrange(30))))
        for _ in range(150)
    ]
    return [*docs, ("fr", "a", "seul"), ("fr", "b", None), ("fr", "c", "1 2"), ("it", "a", "solo"), *[("en", "web", "rain")] * 4]


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_all_parts_match_plain_counting(spark, monkeypatch, digest_bits):
    monkeypatch.setattr(source_terms, "CELLS", 40)
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, value int, term string").repartition(3)
    got = source_terms.source_divergence(table, min_docs=5, top=4, digest_bits=digest_bits).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_divergence(docs, 5, 4)


def test_no_documents(spark):
    table = spark.createDataFrame([], "lang string, source string, text string")
    assert source_terms.source_divergence(table).collect() == []


def test_shares_of_very_large_counts_are_exact():
    n, total = [0, 10**12, 3 * 10**15], 7 * 10**15
    assert source_terms.shares(np.array(n), total).tolist() == [1 + 10**9 * (x + 2) // total for x in n]
