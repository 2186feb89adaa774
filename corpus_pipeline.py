"""From raw documents to token ids: a corpus cleaned for language-model training.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_pairs import Tokenizer
from tablewright.llm.decontamination import find_passages
from tablewright.llm.expressions import document_hash
from tablewright.llm.line_dedup import remove_repeated_lines
from tablewright.llm.quality import passes, rule_ledger
from tablewright.llm.simhash import near_duplicates
from tablewright.session import fresh_dir
from tablewright.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the current quality policy accepts."""
    return rule_ledger(docs, ledger="_ledger").where(passes(F.col("_ledger.failed_rules"))).drop("_ledger")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus; those left without a word go."""
    edited = remove_repeated_lines(docs, removed="_removed")
    edited = edited.where((F.size("_removed") == 0) | F.rlike("text", F.lit("[^\\x20\\x09-\\x0D]")))
    length = F.when(F.size("_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return edited.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id.

    Documents are told apart by id and text, so different ones that share an
    id, or have none, stay; a document without an id gives way to one with it.
    """
    doc = document_hash("doc_id", "text")
    rows = docs.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", doc.alias("doc")).alias("row"), "text")
    kept = near_duplicates(rows, key="row").where(F.col("row").eqNullSafe(F.col("component_id"))).select(F.col("row.doc").alias("_doc")).distinct()
    return docs.withColumn("_doc", doc).join(kept, "_doc", "left_semi").dropDuplicates(["_doc"]).select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the test set."""
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"), found="_benchmark")
    return found.where(F.size("_benchmark.passages") == 0).drop("_benchmark")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its token ids, checked to decode to the text."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = docs.withColumn("token_ids", tokenizer.encode(F.col("text")))
    same = tokenizer.decode(F.col("token_ids")) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("decodes", same)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte-level bpe", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
