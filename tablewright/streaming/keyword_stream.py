"""Keyword-in-context report kept current as pages arrive.

Pages are independent, so the report is a stateless, append-only stream:
each arriving page's matches are appended and never revised.  Every
micro-batch runs the batch search on its own pages and writes the matches
under its batch id; a batch replayed after a restart rewrites the same
folder, so every match is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.search import keyword_in_context, page_lines
from ..session import fresh_dir
from ..sources.tables import table_glob
from .runner import file_stream, read_batches, run_until_drained, write_batches

PAGE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("html", T.StringType())])


def start_keyword_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    needle: str = "data",
    width: int = 15,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    pages = file_stream(spark, source, PAGE_SCHEMA, max_files_per_trigger)

    sink = write_batches(output, lambda batch: keyword_in_context(page_lines(batch), needle, width))
    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("index", T.IntegerType()),
        T.StructField("context", T.StringType()),
    ]
)


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """The report written so far (no rows before the first batch)."""
    return read_batches(spark, output, REPORT_SCHEMA).drop("batch")


def corpus_keyword_stream(spark: SparkSession, data_dir: str, needle: str = "data", width: int = 15) -> DataFrame:
    """Stream the page table through the report and return the final report."""
    base = fresh_dir(spark, "keyword-stream")
    query = start_keyword_stream(
        spark, table_glob(data_dir, "wiki_pages"), f"{base}/report", f"{base}/checkpoint", needle, width
    )
    run_until_drained(query)
    return read_report(spark, f"{base}/report")
