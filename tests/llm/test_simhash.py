"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from tablewright.llm import simhash
from tablewright.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, near):
    component = {v: v for v in values}
    moved = True
    while moved:
        moved = False
        for a in values:
            for b in values:
                if near(a, b) and component[b] < component[a]:
                    component[a], moved = component[b], True
    return component


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = " ".join(rng.choice(["in", "the", "Ñu", "a b", "X", "y", "zz"]) for _ in range(400))
    texts = [None, "", " \t", "one", "one two", base, base, base.upper()]
    for _ in range(40):
        words = base.split(" ")
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = rng.choice(["new", "old"])
        texts.append(" ".join(words))
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(30)) for _ in range(10)]
    docs = spark.createDataFrame([(i + 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i + 7: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    assert 1 < len(set(groups.values())) < len(groups)


def test_every_close_pair_is_met(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(30)}
    for v in list(values):
        for bits in (1, 2, 3):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert {tuple(r) for r in pairs} == want and len(pairs) == len(want)


def test_long_text_is_hashed_in_parts(spark, monkeypatch):
    text = " ".join(str(i * i) for i in range(1000))
    whole = simhash.text_fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert simhash.text_fingerprint(text) == whole == plain_fingerprint(text)


def test_long_chain_is_one_component(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
