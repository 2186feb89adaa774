"""Catalogue exports that arrive as raw files: which encoding they have, and what they list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import DIGITS_TEXT
from ..session import fresh_dir
from ..sources.csv import csv_fields, csv_records
from ..sources.encoding import encoding_audit, encoding_of, text_of
from ..sources.tables import read_table

# Names in the header record, which may come in any order.
FIELDS = ["Id", "Company", "Product", "TypeName", "Inches", "Ram", "OpSys", "Weight", "Price"]


def file_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoding of every raw file, to choose how to read it."""
    return encoding_audit(read_table(spark, data_dir, "raw_files"))


def catalogue_records(files: DataFrame) -> DataFrame:
    """Every record behind the header of every file: its fields by name, and whether it is ``malformed``.

    A record is malformed if it has more or fewer fields than the header, if
    the header lacks a name, or if the price is not a whole number.
    """
    texts = files.select("file_name", encoding_of(F.col("content")).alias("encoding"), "content")
    records = texts.select("file_name", "encoding", csv_records(text_of(F.col("content"), F.col("encoding"))).alias("records"))
    header = csv_fields(F.get("records", F.lit(0)))
    rows = records.select("file_name", "encoding", header.alias("header"), F.explode(F.filter("records", lambda _, i: i > 0)).alias("record"))
    rows = rows.withColumn("fields", csv_fields(F.col("record")))
    values = {f.lower(): F.get("fields", F.array_position("header", F.lit(f)).cast("int") - 1) for f in FIELDS}
    named = F.size(F.array_intersect("header", F.array(*map(F.lit, FIELDS)))) == len(FIELDS)
    price = F.when(values["price"].rlike(DIGITS_TEXT), values["price"].try_cast("bigint"))
    whole = (F.size("fields") == F.size("header")) & named & price.isNotNull()
    return rows.select(
        "file_name", "encoding", "record", *[v.alias(c) for c, v in (values | {"price": price}).items()],
        (~F.coalesce(whole, F.lit(False))).alias("malformed"),
    )


def load_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records in one pass, malformed ones in a folder of their own, and return them as stored."""
    path = fresh_dir(spark, "catalogue")
    records = catalogue_records(read_table(spark, data_dir, "raw_files"))
    records.write.partitionBy("malformed").parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def catalogue_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items of all catalogue files as one typed table; malformed records are set aside."""
    return load_catalogue_files(spark, data_dir).where(~F.col("malformed")).drop("record", "malformed")


def catalogue_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records set aside, as they stand in their file."""
    return load_catalogue_files(spark, data_dir).where("malformed").select("file_name", "encoding", "record")
