"""CSV and list inputs: header files with quoted fields, ragged rows, other charsets, texts that hold CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's charset names for common aliases of Latin-1.
CHARSET_ALIASES = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1"}


def _reader(spark: SparkSession, sep: str, encoding: str | None):
    reader = spark.read.option("header", True).option("escape", '"').option("sep", sep)
    return reader.option("encoding", CHARSET_ALIASES.get(encoding.lower(), encoding)) if encoding else reader


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
    sep: str = ",",
    encoding: str | None = None,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Header CSV with quoted fields (doubled quotes escape a quote).

    Without a schema every column is a string, to be profiled and cast
    later; with one, values are typed, and those that don't fit are NULL.
    Fields equal to any of ``null_values`` are NULL.  ``columns`` selects a
    subset (the parser skips the others) and ``limit`` keeps the first rows.
    """
    reader = _reader(spark, sep, encoding)
    if schema is None:
        df = reader.csv(path)
        types = {}
    else:
        fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        df = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in fields])).csv(path)
        types = {f.name: f.dataType for f in fields}
    df = df.select(*columns) if columns else df

    def value(name: str) -> Column:
        text = F.col(f"`{name}`")
        text = F.when(~text.isin(*null_values), text) if null_values else text
        return text.try_cast(types.get(name, T.StringType())).alias(name)

    df = df.select(*map(value, df.columns))
    return df if limit is None else df.limit(limit)


def drop_ragged_rows(spark: SparkSession, path: str, sep: str = ",", encoding: str | None = None) -> DataFrame:
    """All-string rows whose field count equals the header's; other rows dropped.

    The header fixes the all-string schema; DROPMALFORMED drops rows with
    too few or too many fields.  Parser column pruning is turned off so that
    every row is checked whatever columns a query later selects.
    """
    header = _reader(spark, sep, encoding).csv(path).columns
    reader = _reader(spark, sep, encoding).schema(T.StructType([T.StructField(c, T.StringType()) for c in header]))
    return reader.option("mode", "DROPMALFORMED").option("columnPruning", False).csv(path)


def listed_key(line: Column) -> Column:
    """The key on one line of a plain list, trimmed and upper-cased by Unicode rules.

    NULL for a blank line and for a comment, whose very first character is '#'.
    """
    key = F.upper(F.regexp_replace(line, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))
    return F.when(~line.startswith("#") & (key != ""), key)


def key_list_scan(spark: SparkSession, path: str) -> DataFrame:
    """The keys of a text file with one per line."""
    return spark.read.text(path).select(listed_key(F.col("value")).alias("key")).where(F.col("key").isNotNull())


def csv_records(text: Column) -> Column:
    """The records of a CSV text as an array; empty lines are none.

    A quoted part may hold line breaks; a doubled quote is two quoted parts side by side.
    """
    return F.regexp_extract_all(text, F.lit(r'(?:[^"\r\n]++|\r(?!\n)|"[^"]*+")++'), F.lit(0))


def csv_fields(record: Column) -> Column:
    """The fields of a CSV record as an array, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(r',((?:[^",]++|"[^"]*+")*+)'), F.lit(1))
    inside = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(F.startswith(f, F.lit('"')), inside(f)).otherwise(f))
