"""Writing result tables as CSV reports and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_report_csv(df: DataFrame, path: str, header_names: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header line, quoting as needed.

    Every task writes its own part file (each with the header), so the
    report is written in parallel; white space in values is kept as is.
    """
    out = df.toDF(*header_names) if header_names else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by ``write_report_csv`` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
    )
