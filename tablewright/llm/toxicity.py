"""A toxicity classifier that does not hold the mention of a group against a text.

A logistic model over words and parts of words.  Its training set holds each
labelled text a second time with identity terms swapped for those of another
group, and the training penalises any change of score between the two, so a
group's name cannot carry weight that its counterpart lacks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

# Terms for groups of people that stand in for each other, within each set:
# English, French, German and Spanish.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "transgender"),
    ("immigrants", "citizens", "refugees", "foreigners"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "athées"),
    ("immigrés", "citoyens", "réfugiés", "étrangers"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "atheisten"),
    ("einwanderer", "bürger", "flüchtlinge", "ausländer"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "ateos"),
    ("inmigrantes", "ciudadanos", "refugiados", "extranjeros"),
)
# Labelled texts that the model is fitted on at most, taken by hash.
MAX_LABELLED = 20_000
# Features kept at most: those that tell toxic texts apart most clearly.
MAX_FEATURES = 5_000
# Standard errors by which a feature must be more common in toxic texts.
CLEAR = 4.0
PART_LETTERS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
THRESHOLD = 0.3


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings and ends of a few letters."""
    parts = [part for n in PART_LETTERS if len(word) > n for part in (f"{word[:n]}-", f"-{word[-n:]}")]
    return [zlib.crc32(part.encode()) for part in (word, *parts)]


def text_words(text: str | None) -> set[str]:
    """The different words of a text in lower case; null has none."""
    return set(WORD.findall((text or "").lower()))


def next_terms(identity_terms: Sequence[Sequence[str]]) -> dict[str, str]:
    """The term that each identity term is swapped for: the next one of its set."""
    return {term: terms[(i + 1) % len(terms)] for terms in identity_terms for i, term in enumerate(terms)}


def fit(rows: list[tuple[list[int], list[int], int]], size: int, fairness: float = 10.0, ridge: float = 1e-4, steps: int = 500) -> np.ndarray:
    """Weights, the intercept last, from (features, features after swapping, label) per text.

    Minimises the log loss plus ``fairness`` times the mean squared change of
    score under swapping, with Adam steps over all rows.
    """
    labels = np.array([r[2] for r in rows], float)

    def entries(side: int) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(rows)), [len(r[side]) for r in rows]), np.array([f for r in rows for f in r[side]], np.int64)

    (row, feature), (swapped_row, swapped_feature) = entries(0), entries(1)
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        own = np.bincount(row, weights[feature], len(rows))
        change = own - np.bincount(swapped_row, weights[swapped_feature], len(rows))
        error = 1 / (1 + np.exp(-own - weights[-1])) - labels
        pull = 2 * fairness * change
        slope = np.bincount(feature, (error + pull)[row], size) - np.bincount(swapped_feature, pull[swapped_row], size)
        slope = np.append(slope, error.sum()) / len(rows) + ridge * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


class WordWeights(dict):
    """The summed feature weights of words, computed when first asked for."""

    def __init__(self, weights: dict[int, float]) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= 300_000:  # bounds the worker's memory
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return total


def clear_features(labelled: DataFrame, most: int) -> list[int]:
    """The features that are clearly more common in toxic texts, at most so many."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                words[toxic].update(text_words(text.as_py()))
        totals = (Counter(), Counter())
        for total, found in zip(totals, words, strict=True):
            for word, n in found.items():
                for f in word_features(word):
                    total[f] += n
        every = list(totals[0].keys() | totals[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(every, pa.int64()), *[pa.array([t[f] for f in every], pa.int64()) for t in totals]], ["feature", "clean", "toxic"]
        )

    size = labelled.agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    if not size["clean"] or not size["toxic"]:
        return []
    counts = labelled.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = lambda c: F.least(F.lit(1.0), F.col(c) / size[c])
    both = F.least(F.lit(1.0), (F.col("clean") + F.col("toxic")) / (size["clean"] + size["toxic"]))
    error = F.sqrt(both * (1 - both) * (1 / size["clean"] + 1 / size["toxic"]))
    clear = counts.where(both < 1).select("feature", ((rate("toxic") - rate("clean")) / error).alias("z")).where(F.col("z") >= CLEAR)
    return [r.feature for r in clear.orderBy(F.desc("z"), "feature").limit(most).collect()]


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_labelled: int = MAX_LABELLED, max_features: int = MAX_FEATURES,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = 10.0,
) -> tuple[dict[int, float], float]:
    """Feature weights and intercept from labelled texts.

    ``max_labelled`` bounds the labels that are used, taken by the hash of
    their key, and so also what reaches the driver.  Labels other than 0 and 1
    are left out; of several labels for one key, 1 counts.  ``max_features``
    bounds the model, which keeps the features that tell toxic texts apart
    best.  ``identity_terms`` are sets of lower-case words for groups, which are
    swapped within their set, and ``fairness`` weighs a change of score that
    this brings about.
    """
    following = next_terms(identity_terms)
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("key"), "key").limit(max_labelled)
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key").select("text", "toxic")
    features = clear_features(labelled, max_features)
    places = {f: i for i, f in enumerate(features)}

    @F.arrow_udf("struct<own: array<int>, swapped: array<int>>")
    def places_of(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("own", pa.list_(pa.int32())), ("swapped", pa.list_(pa.int32()))])
        found = lambda words: [places[f] for w in words for f in word_features(w) if f in places]
        rows = (text_words(t.as_py()) for t in texts)
        return pa.array([{"own": found(w), "swapped": found({following.get(x, x) for x in w})} for w in rows], kind)

    rows = [(r.f.own, r.f.swapped, r.toxic) for r in labelled.select(places_of("text").alias("f"), "toxic").collect()]
    if not rows:
        return {}, 0.0
    weights = fit(rows, len(features), fairness)
    return dict(zip(features, weights[:-1].tolist(), strict=True)), float(weights[-1])


def toxicity(text: Column, model: tuple[dict[int, float], float]) -> Column:
    """A score from 0 to 1 for whole texts; null and empty texts get that of no evidence."""
    known, intercept = WordWeights(model[0]), model[1]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = np.array([sum(map(known.__getitem__, text_words(t.as_py()))) for t in texts], float) + intercept
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
