"""Text helpers: case folding with stable positions, regex quoting, line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks: Windows, old Mac and Unix.
LINE_BREAK = r"\r\n|\r|\n"


def fold_case(col: Column) -> Column:
    """Lower-case every character on its own, one character to one character.

    A plain ``lower`` follows the full Unicode rules, which turn the dotted
    capital I into two characters and pick a final sigma by context; both
    would shift offsets between the original and the folded text.  Mapping
    those two letters to their simple lower-case forms first keeps offsets
    identical.
    """
    return F.lower(F.translate(col, "İΣ", "iσ"))


def fold_case_text(text: str) -> str:
    """The same simple, per-character lower-casing for a Python string."""
    return "".join(_fold_char(ch) for ch in text)


def _fold_char(ch: str) -> str:
    if ch == "İ":
        return "i"
    if ch == "Σ":
        return "σ"
    low = ch.lower()
    return low if len(low) == 1 else ch


def quote_regex(text: str) -> str:
    """Quote a literal for Java regular expressions, character by character."""
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in text)


def split_lines(text: Column) -> Column:
    """Split text into its lines: breaks excluded, a final break starts no line.

    Empty text has no lines; empty lines between breaks are kept.
    """
    pieces = F.split(text, LINE_BREAK, -1)
    return F.when(
        F.element_at(pieces, -1) == F.lit(""), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)


def count_lines(text: Column) -> Column:
    """Number of lines under the same rules as ``split_lines``."""
    return F.size(split_lines(text)).cast("bigint")


def non_ascii_count(col: Column) -> Column:
    """Number of code points above 127."""
    return F.regexp_count(col, F.lit(r"[^\x00-\x7F]"))


def whitespace_trim(col: Column) -> Column:
    """Trim all leading and trailing white space, tabs included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
