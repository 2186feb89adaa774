"""Text of raw files whose encoding nobody wrote down.

Files come as rows with their whole content, as Spark's ``binaryFile`` source
reads a folder.  A byte-order mark means UTF-16, valid UTF-8 is taken as such,
and everything else is read as Latin-1, which can decode any byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encoding_of(content: Column) -> Column:
    """'UTF-16', 'UTF-8' or 'Latin-1'."""
    mark = F.hex(F.substring(content, 1, 2))
    return (
        F.when(mark.isin("FFFE", "FEFF"), F.lit("UTF-16"))
        .when(F.is_valid_utf8(content.cast("string")), F.lit("UTF-8"))
        .otherwise(F.lit("Latin-1"))
    )


def text_of(content: Column, encoding: Column) -> Column:
    """The content decoded by its label, without a leading byte-order mark."""
    text = (
        F.when(encoding == "UTF-16", F.decode(content, "UTF-16"))
        .when(encoding == "UTF-8", content.cast("string"))
        .otherwise(F.decode(content, "ISO-8859-1"))
    )
    return F.regexp_replace(text, "^\\x{FEFF}", "")


def encoding_audit(files: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """(name, bytes, nul_share, encoding) of every file.

    Many NUL bytes in a file that is not labelled UTF-16 suggest that its
    byte-order mark is missing.
    """
    size, text = F.octet_length(content), F.col(content).cast("string")
    nuls = size - F.octet_length(F.replace(text, F.lit("\u0000"), F.lit("")))
    return files.select(
        name, size.cast("bigint").alias("bytes"), F.try_divide(nuls, F.nullif(size, F.lit(0))).alias("nul_share"),
        encoding_of(F.col(content)).alias("encoding"),
    )
