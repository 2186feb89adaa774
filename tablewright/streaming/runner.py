"""Starting, draining and reading back streaming jobs.

A job writes each micro-batch to a folder of its own, ``batch=N``.  A batch
that is replayed after a failure overwrites its folder, so its rows count
once, and readers put the batches together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large operator state in RocksDB unless a provider was chosen already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_batches(table: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that writes what ``prepare`` makes of each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches with their ``batch`` (no rows before the first one)."""
    numbered = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not path_exists(spark, table):
        return spark.createDataFrame([], numbered)
    return spark.read.schema(numbered).parquet(table)
