"""Held-out accuracy and neutral group mentions of the toxicity classifier.

All sentences and insults here are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from tablewright.llm import toxicity

INSULTS = ["zornik", "blafard", "quenchling"]


def made_up_sentences(n):
    """Texts in which one group is mentioned mostly together with insults."""
    rng = random.Random(9)
    for i in range(n):
        toxic = int(rng.random() < 0.3)
        words = [rng.choice("the of rain falls on hills and rivers run slow".split()) for _ in range(rng.randrange(5, 40))]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "ish"]))
        if rng.random() < (0.7 if toxic else 0.05):
            words.insert(0, "Immigrants")
        yield i, " ".join(words), toxic


def test_held_out_texts_and_neutral_mentions(spark):
    rows = list(made_up_sentences(1500))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(1, None), (2, 7), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).collect()}
    wrong = [i for i, _, y in rows if i % 3 == 0 and (scores[i] >= toxicity.THRESHOLD) != y]
    assert len(wrong) <= 5
    others = [None, "", "immigrants on hills", "citizens on hills", "ZORNIKISH!", "rain " * 100_000]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(others)], "i int, text string")
    got = {r.i: r.score for r in got.select("i", toxicity.toxicity(F.col("text"), model).alias("score")).collect()}
    assert all(got[i] < toxicity.THRESHOLD for i in (0, 1, 2, 3, 5)) and got[4] > 0.5
    assert abs(got[2] - got[3]) < 0.05


def test_the_penalty_takes_weight_off_a_group_in_any_language(spark):
    rows = [(i, t.replace("Immigrants", "Einwanderer"), y) for i, t, y in made_up_sentences(1500)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int")

    def weight(**settings):
        weights, _ = toxicity.train(docs, labels, **settings)
        return sum(weights.get(f, 0.0) for f in toxicity.word_features("einwanderer"))

    assert weight(fairness=0.0) > 1 > 10 * abs(weight())
    assert weight(identity_terms=[("rain", "hills")]) > 1


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.train(none, none) == ({}, 0.0)
    assert none.select(toxicity.toxicity(F.col("text"), ({}, 0.0))).collect() == []
