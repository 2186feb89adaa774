"""A folder of UTF-8 text files (pages) as one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """(file_name, html): each file's whole text in one row, under its name on disk.

    Whole-text reading keeps line numbering inside a file exact; files are
    spread over tasks, so the corpus is read in parallel, each file once.
    Empty files and names starting with '_' or '.' are skipped by the file
    source.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    rows = reader.text(path, wholetext=True)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return rows.select(name.alias("file_name"), F.col("value").alias("html"))
