"""The whole pipeline on made-up documents, and its stages without any."""

import os
import uuid

import corpus_pipeline


def prose(seed, n=40):
    return " ".join(f"w{(seed * 7919 + i * i) % 9973}x" for i in range(n))


def test_each_stage_takes_effect(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    near = prose(2, 300)
    texts = {
        0: prose(0), 1: prose(1), 2: near, 3: near.replace("w1", "v1", 1), 4: "too short", 5: None,
        6: f"{prose(1)}\n{prose(6)}", 7: f"{prose(7)}\n{prose(77, 12)} {prose(8)}",
    }
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, prose(77, 12)), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(got) == [0, 1, 2, 6]
    assert got[6].text == prose(6) and got[6].n_chars == len(prose(6))
    assert all(r.decodes and r.token_ids for r in got.values())


def test_stages_without_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs.limit(0), small_dir)
        assert out.collect() == [], name
        assert out.columns[: len(docs.columns)] == docs.columns, name


def test_different_documents_stay_whatever_their_ids(spark):
    rows = [(None, 1), (None, 2), (7, 3), (7, 4), (7, 4), (3, 4), (None, 3)]
    docs = spark.createDataFrame([(i, prose(n)) for i, n in rows], "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in got} == {(None, prose(1)), (None, prose(2)), (7, prose(3)), (3, prose(4))}
    assert len(got) == 4
