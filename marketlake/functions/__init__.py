"""Scalar Column -> Column functions: codes, numbers and dates."""

from .codes import (
    CODE_SENTINELS,
    MISSING_TOKENS,
    clean_export_code,
    has_residual_dirt,
    is_dirty_code,
    is_feed_source,
    normalize_code,
    nullify_missing,
    trim_whitespace,
)
from .dates import DAY_FIRST_PATTERNS, format_dayfirst, parse_dayfirst_date, parse_trade_date
from .numbers import (
    grouped_number_text,
    parse_grouped_number,
    parse_plain_number,
    parse_unbounded_number,
    traded_value,
    unbounded_number,
)

__all__ = [
    "CODE_SENTINELS",
    "DAY_FIRST_PATTERNS",
    "MISSING_TOKENS",
    "clean_export_code",
    "format_dayfirst",
    "grouped_number_text",
    "has_residual_dirt",
    "is_dirty_code",
    "is_feed_source",
    "normalize_code",
    "nullify_missing",
    "parse_dayfirst_date",
    "parse_grouped_number",
    "parse_plain_number",
    "parse_trade_date",
    "parse_unbounded_number",
    "traded_value",
    "trim_whitespace",
    "unbounded_number",
]
