"""Price table kept current as capture rows arrive, late corrections merged.

Each micro-batch keeps the latest capture per ticker and date of its own rows,
and readers let the batches compete in the same way: the greatest
``captured_at`` wins.  The stream keeps no state, and a row may arrive any time
late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.latest import latest_per_key
from ..plans.prices import PRICE_SCHEMA
from ..session import fresh_dir
from ..sources.tables import table_glob
from .runner import file_stream, read_batches, run_until_drained, write_batches

KEYS = ["ticker", "trade_date"]


def latest_captures(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, KEYS, "captured_at")


def start_price_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    captures = file_stream(spark, source, PRICE_SCHEMA, max_files_per_trigger)
    writer = captures.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_batches(table, latest_captures)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_price_table(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table (no rows before the first batch)."""
    return latest_captures(read_batches(spark, table, PRICE_SCHEMA).drop("batch"))


def price_bars_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the capture rows through the upsert and return the final table."""
    base = fresh_dir(spark, "price-upsert")
    query = start_price_upsert(spark, table_glob(data_dir, "price_bars"), f"{base}/table", f"{base}/checkpoint")
    run_until_drained(query)
    return read_price_table(spark, f"{base}/table")
