"""Formatting results for reports, labels and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_currency(col: Column, places: int = 2, symbol: str = "$") -> Column:
    """12345.678 -> '$12,345.68' (half up)."""
    return F.concat(F.lit(symbol), F.format_number(F.round(col, places), places))


def as_percent(col: Column, places: int = 1, scale: float = 100.0) -> Column:
    """0.1234 -> '12.3%' (multiplied by ``scale`` first)."""
    return F.concat(F.format_number(F.round(col * scale, places), places), F.lit("%"))


def as_multiple(col: Column, places: int = 1) -> Column:
    """2.345 -> '2.3x'."""
    return F.concat(F.format_number(F.round(col, places), places), F.lit("x"))


def hour_label(ts: Column) -> Column:
    """Hour of a timestamp as 'HH:00'."""
    return F.date_format(ts, "HH:00")


def iso_day(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def first_field(col: Column, sep: str = ",") -> Column:
    """Text before the first separator (the whole text when there is none)."""
    return F.split_part(col, F.lit(sep), F.lit(1))


def caseless_capture(col: Column, pattern: str, group: int = 1) -> Column:
    """A regex capture matched ignoring case; NULL instead of '' when nothing matches."""
    return F.nullif(F.regexp_extract(col, f"(?i){pattern}", group), F.lit(""))


def full_name(*parts: Column) -> Column:
    """Trimmed parts joined by single spaces; any NULL part gives NULL."""
    out = F.trim(parts[0])
    for p in parts[1:]:
        out = F.concat(out, F.lit(" "), F.trim(p))
    return out
