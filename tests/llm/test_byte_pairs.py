"""Token ids against the tiktoken library, and exact round trips."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tablewright.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", " ", "\n\n  x \t", "don't  WON'T 'll", "a" * 3000, " " * 700, "日本語" * 40, "\U0001f600é́\x00"]
    texts += ["".join(rng.choice("abcdeést  \n'.12") for _ in range(rng.randrange(400))) for _ in range(40)]
    return texts + ["the end " * 30_000]


def test_ids_match_the_library_and_decode_exactly(spark, ranks_path, monkeypatch):
    monkeypatch.setattr(byte_pairs, "GROUP_CHARS", 500)
    library = tiktoken.Encoding(
        "test", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(ranks_path), special_tokens={}
    )
    texts = made_up_texts()
    tokenizer = byte_pairs.Tokenizer(spark, ranks_path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    ids = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    for r in ids.select("doc_id", "ids", tokenizer.decode(F.col("ids")).alias("back")).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert bytes(r.back) == text.encode()


def test_no_documents(spark, ranks_path):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(byte_pairs.Tokenizer(spark, ranks_path).encode(F.col("text"))).collect() == []


def test_long_runs_of_letters_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(path))
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(9)
    runs = [rng.choices(letters, k=n) for letters in ("a", "ab", "abcde", "etaoinsrhdlu", "éàü", "日本語") for n in (300, 1001, 5000)]
    for text in map("".join, runs):
        ids, counts = pairs.encode([text, "x " + text])
        assert ids[: counts[0]].tolist() == plain.encode_ordinary(text)
        assert ids[counts[0] :].tolist() == plain.encode_ordinary("x " + text)
