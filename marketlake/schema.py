"""Column names, types and the canonical export layout of the trading table."""

from __future__ import annotations

from pyspark.sql import types as T

# Export header names, in canonical order, with the table column each one fills.
CANONICAL_HEADERS: list[tuple[str, str]] = [
    ("Daily Date", "daily_date"),
    ("Share Code", "share_code"),
    ("Year High (GH¢)", "year_high"),
    ("Year Low (GH¢)", "year_low"),
    ("Previous Closing Price - VWAP (GH¢)", "prev_closing_vwap"),
    ("Opening Price (GH¢)", "opening_price"),
    ("Last Transaction Price (GH¢)", "last_transaction_price"),
    ("Closing Price - VWAP (GH¢)", "closing_vwap"),
    ("Price Change (GH¢)", "price_change"),
    ("Closing Bid Price (GH¢)", "closing_bid"),
    ("Closing Offer Price (GH¢)", "closing_offer"),
    ("Total Shares Traded", "total_shares_traded"),
    ("Total Value Traded (GH¢)", "total_value_traded"),
]

# Header names an export must carry to be accepted (compared after trimming, case-sensitive).
REQUIRED_HEADERS = ("Daily Date", "Share Code")

# The nine price measures are decimal(12,4); volume and value are decimal(20,4).
PRICE_MEASURES = [
    "year_high",
    "year_low",
    "prev_closing_vwap",
    "opening_price",
    "last_transaction_price",
    "closing_vwap",
    "price_change",
    "closing_bid",
    "closing_offer",
]
VOLUME_MEASURES = ["total_shares_traded", "total_value_traded"]
MEASURES = PRICE_MEASURES + VOLUME_MEASURES

PRICE_TYPE = T.DecimalType(12, 4)
VOLUME_TYPE = T.DecimalType(20, 4)
SUM_TYPE = T.DecimalType(38, 4)

# Largest absolute values the stored types hold (exclusive bounds).
PRICE_BOUND = 10**8
VOLUME_BOUND = 10**16


def measure_type(name: str) -> T.DecimalType:
    return VOLUME_TYPE if name in VOLUME_MEASURES else PRICE_TYPE


HISTORY_COLUMNS = ["date", "share_code", *MEASURES, "source_file"]
TABLE_COLUMNS = [*HISTORY_COLUMNS, "loaded_at"]
STORED_COLUMNS = ["id", *TABLE_COLUMNS]

# The four measures a quote feed supplies.
FEED_MEASURES = ["closing_vwap", "price_change", "total_shares_traded", "total_value_traded"]

# Prefix of source_file for rows written by the quote feed.
FEED_PREFIX = "api:"
FEED_PROVIDER = "quotefeed"

# Limits of the stored table's bounded text columns.
MAX_CODE_LENGTH = 20
MAX_SOURCE_LENGTH = 100

# Export files are the ones with these suffixes, compared case-insensitively.
EXPORT_SUFFIXES = (".csv", ".xlsx", ".xls")
# The combined output written into the export folder itself, never an input.
COMBINED_OUTPUT_NAME = "complete_data.csv"

QUOTE_RECORD_FIELDS = ["name", "price", "change", "volume"]
