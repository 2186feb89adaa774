"""Literal substring search over a corpus of pages, line by line.

A page is one row (file name and full text).  Lines are produced by
splitting the text, never by a shuffle, and a JVM-side ``contains`` test
drops non-matching lines before any per-match work, so only matching lines
pay for offset enumeration.  Case-insensitive search folds both sides with a
one-to-one per-character lower-casing, so offsets in the folded line are
offsets in the original line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import bind, totals_before
from ..functions.text import fold_case, fold_case_text, quote_regex, split_lines


def _check_needle(needle: str) -> None:
    if not needle:
        raise ValueError("the search text must not be empty")


def page_lines(pages: DataFrame, file_col: str = "file_name", text_col: str = "html") -> DataFrame:
    """(file, line_no, line): every line of every page, numbered from 0."""
    return pages.select(
        F.col(file_col).alias("file"),
        F.posexplode(split_lines(F.col(text_col))).alias("line_no", "line"),
    ).select("file", F.col("line_no").cast("int").alias("line_no"), "line")


def _matches(line: Column, needle: str, caseless: bool) -> Column:
    if caseless:
        return F.contains(fold_case(line), F.lit(fold_case_text(needle)))
    return F.contains(line, F.lit(needle))


def matching_line_numbers(text: Column, needle: str, caseless: bool, split: bool = True) -> Column:
    """Ascending numbers of the lines of ``text`` that contain ``needle``.

    With ``split=False`` the column already holds the array of lines.
    """
    _check_needle(needle)
    lines = split_lines(text) if split else text
    tagged = F.transform(lines, lambda line, i: F.when(_matches(line, needle, caseless), i))
    return F.filter(tagged, lambda i: i.isNotNull())


def matching_line_count(text: Column, needle: str, caseless: bool, split: bool = True) -> Column:
    return F.size(matching_line_numbers(text, needle, caseless, split))


def grep_pages(
    pages: DataFrame, needle: str, caseless: bool = False, file_col: str = "file_name", text_col: str = "html"
) -> DataFrame:
    """Per page with a match: the ascending matching line numbers and their count.

    Works page by page in a single projection: no shuffle at all.
    """
    numbers = matching_line_numbers(F.col(text_col), needle, caseless)
    return (
        pages.select(F.col(file_col).alias("file"), numbers.alias("line_numbers"))
        .withColumn("n_lines", F.size("line_numbers").cast("int"))
        .where(F.col("n_lines") > 0)
    )


def _split_at_needle(folded_line: Column, folded_needle: str) -> Column:
    """Split the folded line at the needle's first character where the rest of the needle follows.

    Each split point is one (possibly overlapping) occurrence: the look-ahead
    does not consume the rest of the needle.
    """
    first, rest = folded_needle[0], folded_needle[1:]
    pattern = quote_regex(first) + (f"(?={quote_regex(rest)})" if rest else "")
    return F.split(folded_line, pattern, -1)


def occurrence_offsets(folded_line: Column, folded_needle: str) -> Column:
    """0-based offsets of every (overlapping) occurrence of the needle, computed in the row.

    An occurrence starts behind all pieces before it and the character that
    each split between them took.
    """

    def starts(pieces: Column) -> Column:
        before = totals_before(F.transform(pieces, lambda p: F.length(p) + 1))
        return F.transform(F.slice(before, 2, F.size(pieces)), lambda x: (x - 1).cast("int"))

    return bind(_split_at_needle(folded_line, folded_needle), starts)


def occurrences(lines: DataFrame, needle: str) -> DataFrame:
    """(file, line_no, line, offset): every caseless occurrence, overlaps included.

    Lines without the needle are dropped first; the offsets of the others are
    found inside their own row, so every page is read once and nothing is
    shuffled.
    """
    _check_needle(needle)
    folded_needle = fold_case_text(needle)
    folded = fold_case(F.col("line"))
    hits = lines.where(F.contains(folded, F.lit(folded_needle)))
    return hits.select("file", "line_no", "line", F.explode(occurrence_offsets(folded, folded_needle)).alias("offset"))


def keyword_in_context(lines: DataFrame, needle: str, width: int = 15) -> DataFrame:
    """(file, line, index, context) for every caseless occurrence of ``needle``.

    The context is the original-case text from ``width`` characters before the
    match to ``width`` characters after it, cut at the line's ends.
    """
    found = occurrences(lines, needle)
    start = F.greatest(F.col("offset") - width, F.lit(0))
    stop = F.col("offset") + len(needle) + width
    return found.select(
        "file",
        F.col("line_no").alias("line"),
        F.col("offset").alias("index"),
        F.substring(F.col("line"), start + 1, stop - start).alias("context"),
    )
