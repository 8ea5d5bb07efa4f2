"""Share-code normalisation and missing-value handling as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that export readers treat as a missing value, matched exactly.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Export code texts that mean "no code", compared after trimming and lower-casing.
CODE_SENTINELS = ["nan", "none", "n/a", "-", ""]

# Characters trimmed from both ends of codes, dates and numbers: the white space of Python's
# ``str.strip()`` -- tab, line feed, vertical tab, form feed, carriage return, the separators
# \x1c-\x1f, space, next line, no-break space, ogham space mark, the spaces U+2000 to U+200A, line
# and paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(c: Column) -> Column:
    """Trim all whitespace at both ends, tabs and Unicode spaces included (``trim`` only drops ' ')."""
    return F.btrim(c, F.lit(WHITESPACE))


def nullify_missing(c: Column) -> Column:
    """NULL when the cell is one of the missing-value tokens, else the cell unchanged."""
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def normalize_code(c: Column) -> Column:
    """Normal form of a share code: drop '*', trim, upper-case, drop inner spaces.

    ``**scb pref**`` becomes ``SCBPREF``. NULL stays NULL.
    """
    return F.replace(F.upper(trim_whitespace(F.regexp_replace(c, r"\*", ""))), F.lit(" "), F.lit(""))


def clean_export_code(raw: Column) -> Column:
    """Export rule: missing tokens and sentinels give the empty code, else the normal form."""
    cell = nullify_missing(raw)
    is_sentinel = F.lower(trim_whitespace(cell)).isin(CODE_SENTINELS)
    return F.when(cell.isNull() | is_sentinel, F.lit("")).otherwise(normalize_code(cell))


def is_dirty_code(code: Column) -> Column:
    """True when a stored code differs from its normal form (exact comparison)."""
    return ~code.eqNullSafe(normalize_code(code))


def has_residual_dirt(code: Column) -> Column:
    """True when a code still holds '*', a space or a lower-case letter."""
    return code.contains("*") | code.contains(" ") | (code != F.upper(code))


def is_feed_source(source_file: Column) -> Column:
    """True for rows written by the quote feed; a NULL source is not a feed row."""
    return F.coalesce(source_file.startswith("api:"), F.lit(False))
