"""Day-first date parsing and trade-date validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import trim_whitespace

# Day-first layouts accepted in export cells, tried in this order; each may carry a time of day,
# which is dropped. Two-digit years are 2000-2099. Month-first is never tried.
DAY_FIRST_PATTERNS = [
    "d/M/yyyy[ HH:mm:ss]",
    "d/M/yy[ HH:mm:ss]",
    "d-M-yyyy[ HH:mm:ss]",
    "d-MMM-yyyy[ HH:mm:ss]",
    "d-MMM-yy[ HH:mm:ss]",
    "yyyy-MM-dd[ HH:mm:ss]",
]

# The text shape each layout can read. A layout is only tried on text of its shape, so a cell is
# parsed once instead of failing through the layouts before it (a failed parse is costly).
_TIME = r"( \d{2}:\d{2}:\d{2})?$"
_SHAPES = [
    r"^\d{1,2}/\d{1,2}/\d{4}" + _TIME,
    r"^\d{1,2}/\d{1,2}/\d{2}" + _TIME,
    r"^\d{1,2}-\d{1,2}-\d{4}" + _TIME,
    r"^\d{1,2}-[A-Za-z]{3}-\d{4}" + _TIME,
    r"^\d{1,2}-[A-Za-z]{3}-\d{2}" + _TIME,
    r"^\d{4}-\d{2}-\d{2}" + _TIME,
]


def parse_dayfirst_date(c: Column) -> Column:
    """First layout that reads the trimmed text as a real calendar date, else NULL."""
    text = trim_whitespace(c)
    return F.coalesce(
        *[F.when(text.rlike(shape), F.try_to_date(text, p)) for shape, p in zip(_SHAPES, DAY_FIRST_PATTERNS)]
    )


def parse_trade_date(c: Column) -> Column:
    """A trade date written exactly as yyyy-MM-dd and naming a real day, else NULL."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def format_dayfirst(c: Column) -> Column:
    """Format a date as dd/MM/yyyy, the history CSV layout."""
    return F.date_format(c, "dd/MM/yyyy")
