"""Personal data against plain regular expressions, and terms that disclose it.

All addresses, numbers and names here are made up for the tests.
"""

import random
import re

from pyspark.sql import functions as F

from tablewright.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def valid(kind, value):
    digits = re.sub(r"[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_match_plain_patterns(spark):
    rng = random.Random(6)
    bits = ["a@b.c", "_x@y.z", "x@", "@", ".", "1.2.3.4", "256.1.1.1", "0001.2.3.255", "4539 1488 0343 6467", "4539148803436467", "+1 (555) 010-9999", "+", "é\U0001f600", " ", "\n", "-", "7", "12", "%", "com"]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "+12345678 9+1234567890"]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 25))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = docs.select("doc_id", pii.pattern_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.s] == plain_spans(texts[r.doc_id]), texts[r.doc_id][:200]


def test_long_runs(spark):
    texts = ["a" * 100_000 + "@", "9" * 100_000, "x@y" + ".z" * 20_000, "a@b.c " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in docs.select("doc_id", pii.pattern_spans(F.col("text")).alias("s")).collect()}
    assert [len(got[i]) for i in range(4)] == [0, 0, 1, 2000]
    assert (got[2][0].end, got[3][-1].start) == (40_003, 6 * 1999)


def test_disclosing_terms(spark):
    rows = [f"Ask Marlowe, he is number {i} at m@example.org or so" for i in range(8)]
    rows += [f"he is number {i} or so, ask at the desk" for i in range(60)]
    rows += ["Write to Copperfield at c@example.org"] * 20  # copies of one line prove nothing
    docs = spark.createDataFrame([(i, f"first line\n{t}", 1) for i, t in enumerate(rows)], "doc_id long, text string, doc int")
    found = {r.doc_id: r for r in pii.personal_data(docs).withColumn("clean", pii.sanitised(F.col("text"), F.col("spans"))).collect()}
    assert len(found) == len(rows)
    assert [(s.kind, s.value) for s in found[3].spans] == [("removed", "Marlowe"), ("email", "m@example.org")]
    assert found[3].clean == "first line\nAsk , he is number 3 at [email] or so"
    assert found[20].spans == [] and found[20].clean == found[20].text
    assert [s.kind for s in found[70].spans] == ["email"]


def test_names_of_rare_values_go_everywhere(spark):
    rows = [f"the desk has number {i % 40} and is open on day {i % 7}" for i in range(400)]
    for i in (5, 6, 7):
        rows[i] = f"open on day {i}\nHavisham\nh@example.org\nthe desk"
    rows[9] = "the desk is open\nand number 9\nand day 3\nask havisham"
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in pii.personal_data(docs).collect()}
    assert [found[i] for i in (5, 6, 7)] == [[("generalised", "Havisham"), ("email", "h@example.org")]] * 3
    assert found[9] == [("generalised", "havisham")]
    assert not any(v in ("the", "desk") for spans in found.values() for _, v in spans)


def test_no_documents(spark):
    assert pii.personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
