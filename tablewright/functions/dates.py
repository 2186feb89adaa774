"""Parsing the date and time spellings found in raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_US_TIMESTAMP = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\s*\z"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_MONTH_YEAR = r"^([A-Za-z]{3})-([0-9]{4})\z"


def parse_us_timestamp(col: Column) -> Column:
    """'M/d/yyyy H:mm' (month, day, hour padded or not) to timestamp_ntz, else NULL.

    Surrounding blanks are ignored.  The text is read as wall-clock time, so
    the result does not depend on the session time zone.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(col, _US_TIMESTAMP, i).try_cast("int")

    return F.when(
        col.rlike(_US_TIMESTAMP),
        F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0)),
    )


def parse_iso_date(col: Column) -> Column:
    """Strict 'yyyy-MM-dd' to date; any other spelling or an impossible date is NULL."""
    def part(i: int) -> Column:
        return F.regexp_extract(col, _ISO_DATE, i).try_cast("int")

    return F.when(col.rlike(_ISO_DATE), _make_date(part(1), part(2), part(3)))


def _make_date(year: Column, month: Column, day: Column) -> Column:
    # try_make_timestamp_ntz returns NULL for impossible dates (Feb 30, month 13).
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def parse_month_year(col: Column) -> Column:
    """'Dec-2011' in any letter case to the first day of that month, else NULL."""
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
        F.lower(F.regexp_extract(col, _MONTH_YEAR, 1)),
    ).cast("int")
    year = F.regexp_extract(col, _MONTH_YEAR, 2).try_cast("int")
    return F.when(col.rlike(_MONTH_YEAR) & (month > 0), _make_date(year, month, F.lit(1)))


def year_month(col: Column) -> Column:
    """year * 100 + month as an int, e.g. 201601."""
    return (F.year(col) * 100 + F.month(col)).cast("int")
