"""Corpus search over downloaded encyclopedia pages (``wiki_pages``).

Every query reads each page once.  Line-level questions (which lines match,
how many) are answered inside the page's own row; only match-level results
(one row per occurrence) explode into more rows, after non-matching lines
have been dropped on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import count_lines, fold_case, split_lines
from ..operators.search import grep_pages, keyword_in_context, matching_line_count, occurrences, page_lines
from ..session import fresh_dir
from ..sources.reports import read_report_csv, write_report_csv
from ..sources.tables import read_table

DEFAULT_NEEDLE = "data"
REPORT_HEADER = ["File", "Line", "Index", "Context"]


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_pages")


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered lines of every page: the form every search starts from."""
    return page_lines(pages(spark, data_dir))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, UTF-8 bytes and characters per page (empty pages included)."""
    return pages(spark, data_dir).select(
        F.col("file_name").alias("file"),
        count_lines(F.col("html")).alias("n_lines"),
        F.octet_length("html").cast("bigint").alias("n_bytes"),
        F.length("html").cast("bigint").alias("n_chars"),
    )


def corpus_totals(sizes: DataFrame) -> DataFrame:
    """File count, total lines and total bytes of a ``corpus_size`` result."""
    return sizes.agg(
        F.count(F.lit(1)).alias("files"), F.sum("n_lines").alias("lines"), F.sum("n_bytes").alias("bytes")
    )


def corpus_size_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count, total lines and total UTF-8 bytes of the corpus."""
    return corpus_totals(corpus_size(spark, data_dir))


def page_words(html: Column) -> Column:
    """All words of a page as an array: runs of letters, marks and digits outside tags, in lower case.

    A tag reaches from '<' to the next '>'; a '<' without one is text.
    """
    words = F.regexp_extract_all(F.regexp_replace(html, "<[^>]*+>", " "), F.lit(r"[\p{L}\p{M}\p{N}]++"), F.lit(0))
    return F.transform(words, fold_case)


def word_index(page_rows: DataFrame) -> DataFrame:
    """(word, file, occurrences, pages, weight) for every word of every page.

    The weight is high for words that stand often in the page and on few others.
    """
    total = page_rows.select(F.count("*")).scalar()
    counts = page_rows.select(F.explode(page_words(F.col("html"))).alias("word"), F.col("file_name").alias("file"))
    counts = counts.groupBy("word", "file").agg(F.count("*").alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count("*").alias("pages"))
    return counts.join(spread, "word").select(
        "word", "file", "occurrences", "pages", (F.col("occurrences") * F.log(total / F.col("pages"))).alias("weight")
    )


def write_word_index(index: DataFrame, path: str) -> None:
    """Write the index sorted by word, so that a search for a few words reads little of it."""
    index.repartitionByRange("word", "file").sortWithinPartitions("word", "file").write.parquet(path)


def corpus_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weighted word index of the corpus, and return it as searches read it."""
    path = fresh_dir(spark, "word-index")
    write_word_index(word_index(pages(spark, data_dir)), path)
    return spark.read.parquet(path)


def grep_lines(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Per page, the numbers of lines containing ``needle`` exactly."""
    return grep_pages(pages(spark, data_dir), needle, caseless=False)


def grep_lines_caseless(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Per page, the numbers of lines containing ``needle`` ignoring case."""
    return grep_pages(pages(spark, data_dir), needle, caseless=True)


def grep_occurrences(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Every caseless occurrence as (file, line_no, offset), overlaps included."""
    return occurrences(corpus_lines(spark, data_dir), needle).select("file", "line_no", "offset")


def caseless_extra_matches(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Per page, how many more lines match ignoring case than matching exactly."""
    split = pages(spark, data_dir).select(F.col("file_name").alias("file"), split_lines(F.col("html")).alias("lines"))
    counted = split.select(
        "file",
        matching_line_count(F.col("lines"), needle, True, split=False).cast("int").alias("caseless_lines"),
        matching_line_count(F.col("lines"), needle, False, split=False).cast("int").alias("exact_lines"),
    )
    return counted.where(F.col("caseless_lines") > 0).withColumn(
        "extra", (F.col("caseless_lines") - F.col("exact_lines")).cast("int")
    )


def write_keyword_report(report: DataFrame, path: str) -> None:
    """Write a keyword-in-context result as CSV under File,Line,Index,Context."""
    write_report_csv(report.select("file", "line", "index", "context"), path, REPORT_HEADER)


def corpus_keyword_context(
    spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE, width: int = 15
) -> DataFrame:
    """Write every caseless occurrence with the text around it as a CSV report, and return the report's rows."""
    path = fresh_dir(spark, "keyword-report")
    write_keyword_report(keyword_in_context(corpus_lines(spark, data_dir), needle, width), path)
    return read_report_csv(spark, path, "file string, line int, index int, context string")


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_LINES_SQL = r"""
parts AS (SELECT file_name, string_split_regex(html, '\r\n|\r|\n') AS p FROM wiki_pages),
trimmed AS (SELECT file_name,
                   CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS lines FROM parts),
lines AS (SELECT file_name AS file, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS line_no,
                 unnest(lines) AS line FROM trimmed)
"""

CORPUS_LINES_SQL = f"WITH {_LINES_SQL} SELECT file, line_no, line FROM lines"

CORPUS_SIZE_SQL = f"""
WITH {_LINES_SQL}
SELECT file_name AS file, CAST(len(lines) AS BIGINT) AS n_lines,
       CAST(octet_length(encode(p.html)) AS BIGINT) AS n_bytes, CAST(length(p.html) AS BIGINT) AS n_chars
FROM trimmed JOIN wiki_pages p USING (file_name)
"""

GREP_LINES_SQL = f"""
WITH {_LINES_SQL}
SELECT file, list(line_no ORDER BY line_no) AS line_numbers, CAST(count(*) AS INTEGER) AS n_lines
FROM lines WHERE contains(line, 'data') GROUP BY file
"""

GREP_LINES_CASELESS_SQL = f"""
WITH {_LINES_SQL}
SELECT file, list(line_no ORDER BY line_no) AS line_numbers, CAST(count(*) AS INTEGER) AS n_lines
FROM lines WHERE contains(lower(line), 'data') GROUP BY file
"""

_OCCURRENCES_SQL = """
hits AS (SELECT file, line_no, line, lower(line) AS folded FROM lines WHERE contains(lower(line), 'data')),
occ AS (SELECT file, line_no, line, CAST(i AS INTEGER) AS off
        FROM hits, range(0, length(folded)) t(i)
        WHERE substring(folded, i + 1, 4) = 'data')
"""

GREP_OCCURRENCES_SQL = f"WITH {_LINES_SQL}, {_OCCURRENCES_SQL} SELECT file, line_no, off AS offset FROM occ"

CASELESS_EXTRA_MATCHES_SQL = f"""
WITH {_LINES_SQL},
c AS (SELECT file, count(*) FILTER (WHERE contains(lower(line), 'data')) AS caseless_lines,
             count(*) FILTER (WHERE contains(line, 'data')) AS exact_lines FROM lines GROUP BY file)
SELECT file, CAST(caseless_lines AS INTEGER) AS caseless_lines, CAST(exact_lines AS INTEGER) AS exact_lines,
       CAST(caseless_lines - exact_lines AS INTEGER) AS extra
FROM c WHERE caseless_lines > 0
"""

CORPUS_KEYWORD_CONTEXT_SQL = f"""
WITH {_LINES_SQL}, {_OCCURRENCES_SQL}
SELECT file, line_no AS line, off AS index,
       substring(line, greatest(off - 15, 0) + 1, off + 4 + 15 - greatest(off - 15, 0)) AS context
FROM occ
"""

CORPUS_SIZE_TOTALS_SQL = f"""
WITH {_LINES_SQL}
SELECT count(*) AS files, CAST(sum(len(lines)) AS BIGINT) AS lines,
       CAST(sum(octet_length(encode(p.html))) AS BIGINT) AS bytes
FROM trimmed JOIN wiki_pages p USING (file_name)
"""
