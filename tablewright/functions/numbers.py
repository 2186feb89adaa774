"""Reading numbers out of text and rounding them the way reports expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Anything else is not a number, so values such
# as 'NaN', 'Infinity' or '1d', which a plain cast would accept, are refused,
# and so is a line break at the end.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"


def parse_double(col: Column, trim: bool = True) -> Column:
    """Text to double, NULL unless the whole (trimmed) text is a decimal number."""
    text = F.trim(col) if trim else col
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_long(col: Column, trim: bool = True) -> Column:
    """Text to bigint, NULL unless the whole (trimmed) text is an integer."""
    text = F.trim(col) if trim else col
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strip_tokens(col: Column, tokens: list[str]) -> Column:
    """Remove every literal occurrence of each token (for '$', ',', 'km', '+')."""
    for token in tokens:
        col = F.replace(col, F.lit(token), F.lit(""))
    return col


def clean_number(col: Column, tokens: list[str], name: str = "value") -> Column:
    """Remove decoration tokens and read the rest as bigint; fail on leftovers.

    A value that is still not an integer after the tokens are removed stops
    the job with an error naming the value, instead of becoming NULL.
    """
    stripped = strip_tokens(col, tokens)
    parsed = F.when(stripped.rlike(INTEGER_TEXT), stripped.try_cast("bigint"))
    return F.when(col.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"{name} is not an integer: "), col)).cast("bigint"),
        )
    )


def clean_count(col: Column) -> Column:
    """Thousands-separated count to bigint; missing or unreadable values give 0."""
    return F.coalesce(parse_long(F.replace(col, F.lit(","), F.lit(""))), F.lit(0).cast("bigint"))


def clean_percent(col: Column) -> Column:
    """'12.5%' to 12.5 (0 to 100 scale): trailing '%' signs dropped; bad values NULL."""
    return parse_double(F.regexp_replace(col, r"%+$", ""))


def to_cents(price: Column) -> Column:
    """A money amount in units to whole cents, rounding half up.

    The double goes through its shortest decimal form first, so 901.15 gives
    exactly 90115 and not 90114.99999999999.
    """
    return F.round(price.cast("decimal(20,4)") * 100, 0).cast("bigint")


def money(col: Column) -> Column:
    """Amount as decimal(18,2), rounded half up from the value's decimal form."""
    return col.cast("decimal(18,2)")


def round_half_up(col: Column, places: int) -> Column:
    """Round half up (Spark's ``round``; decimals exactly, doubles by their decimal form)."""
    return F.round(col, places)


def clean_term(col: Column, unit: str = " months") -> Column:
    """' 36 months' to 36: trimmed, the unit removed, read as an integer; else NULL."""
    return parse_long(F.replace(F.trim(col), F.lit(unit), F.lit(""))).try_cast("int")


def clean_flag(col: Column) -> Column:
    """Trimmed, caseless 'y' to true and 'n' to false; anything else NULL."""
    low = F.lower(F.trim(col))
    return F.when(low == "y", F.lit(True)).when(low == "n", F.lit(False))
