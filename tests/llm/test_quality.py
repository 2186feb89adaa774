"""Quality measurements against plain Python, and the ledger's bit arithmetic."""

import random
import re

from pyspark.sql import functions as F

from tablewright.llm import quality

SPACE = " \t\n\x0b\x0c\r"


def plain_measure(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
    seen, covered = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i : i + 5]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            covered.update(s + k for s in starts for k in range(5))
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b c d e", "a a a a a a a", "é😀 ü x\x0b#", "l\nl\n \nl\r\nl"]
    for _ in range(60):
        words = [rng.choice(["a", "bb", "é", "D", "#", "x\ny"]) for _ in range(rng.randrange(60))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts.append(" ".join(str(i) for i in range(30_000)) + " the end of it all the end of it all")
    return texts


def test_measurements_match_plain_python(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ledger string")
    rows = quality.rule_ledger(docs).select("doc_id", "ledger.measured.*").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: plain_measure(t) for i, t in enumerate(texts)}


def test_policies_and_ablation(spark):
    bit = {rule.name: 1 << i for i, rule in enumerate(quality.RULES)}
    few, symbols = bit["too_few_words"], bit["too_many_symbols"]
    ledger = spark.createDataFrame([(0,), (few,), (few | symbols,), (symbols,), (symbols,)], "failed_rules long")
    kept = ledger.select(quality.passes(F.col("failed_rules"), 1).alias("v1"), quality.passes(F.col("failed_rules"), 2).alias("v2"))
    assert [tuple(r) for r in kept.collect()] == [(True, True), (False, False), (False, False), (True, False), (True, False)]
    effect = {r.rule: (r.n_failed, r.n_failed_alone, r.in_policy) for r in quality.ablation(ledger, 1).collect()}
    assert effect["too_few_words"] == (2, 2, True)
    assert effect["too_many_symbols"] == (3, 2, False)
    assert effect["shouting"] == (0, 0, False)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.rule_ledger(docs).count() == 0
    assert quality.ablation(quality.rule_ledger(docs).select("ledger.failed_rules")).where("n_failed > 0").count() == 0
