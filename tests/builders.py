"""Small hand-made tables for tests. Every value here is invented for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

CANONICAL = [
    "Daily Date",
    "Share Code",
    "Year High (GH¢)",
    "Year Low (GH¢)",
    "Previous Closing Price - VWAP (GH¢)",
    "Opening Price (GH¢)",
    "Last Transaction Price (GH¢)",
    "Closing Price - VWAP (GH¢)",
    "Price Change (GH¢)",
    "Closing Bid Price (GH¢)",
    "Closing Offer Price (GH¢)",
    "Total Shares Traded",
    "Total Value Traded (GH¢)",
]

OBJECT_SCHEMA = "key string, etag string, size bigint, last_modified timestamp, header array<string>"
LINE_SCHEMA = "file_key string, line_no int, cells array<string>"
SNAPSHOT_SCHEMA = "path string, trade_date string, landed_at timestamp, body string"
TABLE_SCHEMA = (
    "id bigint, date date, share_code string, year_high decimal(12,4), year_low decimal(12,4), "
    "prev_closing_vwap decimal(12,4), opening_price decimal(12,4), last_transaction_price decimal(12,4), "
    "closing_vwap decimal(12,4), price_change decimal(12,4), closing_bid decimal(12,4), closing_offer decimal(12,4), "
    "total_shares_traded decimal(20,4), total_value_traded decimal(20,4), source_file string, loaded_at timestamp"
)

T0 = dt.datetime(2024, 2, 1, 9, 0, 0)

# Two invented export files: a January file with repeated, blank and impossible rows, and a late
# file with a padded, reordered, partial header and an extra column.
JAN = "historical/2024/jan.csv"
LATE = "historical/2023/late.CSV"
JAN_LINES = [
    ["02/01/2024", "**MTNGH**", "1.60", "1.20", "1.40", "1.40", "1.50", "1.50", "0.10", "1.49", "1.51", "1,000", "1,500.00"],
    ["02/01/2024", "mtngh", "1.60", "1.20", "1.40", "1.40", "1.50", "1.50", "0.10", "1.49", "1.51", "600", "900.00"],
    ["02/01/2024", "SCB PREF", "0.90", "0.90", "0.90", "0.90", "0.90", "0.90", "0.00", "", "", "-", "-"],
    ["03/01/2024", "GCB", "5.00", "3.00", "4.10", "4.10", "4.00", "4.00", "-0.10", "3.95", "4.05", "50", "200.00"],
    ["03/01/2024", "NEWCO", "2.00", "2.00", "2.00", "2.00", "2.00", "2.00", "0.00", "", "", "10", "20.00"],
    ["03/01/2024", "-", "", "", "", "", "", "", "", "", "", "", ""],
    ["31/02/2024", "CAL", "0.50", "0.50", "0.50", "0.50", "0.50", "0.50", "0.00", "", "", "10", "5.00"],
]
LATE_HEADER = [" Share Code ", "Daily Date", "Total Value Traded (GH¢)", "Total Shares Traded", "Note"]
LATE_LINES = [["GCB", "03/01/2024", "400.00", "100", "restated"], ["GCB", "29/12/2023", "41.00", "10", ""]]


def export_fixture(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    objects = spark.createDataFrame(
        [
            (JAN, "aaa", 900, T0, CANONICAL),
            (LATE, "ccc", 200, T0 + dt.timedelta(days=40), LATE_HEADER),
            ("historical/2024/other.csv", "ddd", 10, T0, ["a", "b"]),
            ("historical/complete_data.csv", "eee", 10, T0, CANONICAL),
            ("historical/2024/.hidden.csv", "fff", 10, T0, CANONICAL),
            ("historical/2024/notes.txt", "ggg", 10, T0, None),
            ("historical/2024/legacy.xls", "hhh", 10, T0, None),
        ],
        OBJECT_SCHEMA,
    )
    rows = [(JAN, i + 1, cells) for i, cells in enumerate(JAN_LINES)]
    rows += [(LATE, i + 1, cells) for i, cells in enumerate(LATE_LINES)]
    rows += [("historical/2024/other.csv", 1, ["1", "2"])]
    return objects, spark.createDataFrame(rows, LINE_SCHEMA)


# An invented quote snapshot: names with asterisks, lower case and spacing, a bad price, a repeated
# code (the later record counts), and two records without a usable name.
QUOTE_BODY = json.dumps(
    [
        {"name": "**MTNGH**", "price": 1.5, "change": 0.0, "volume": 100},
        {"name": "scb pref", "price": "0.9", "change": None, "volume": 0},
        {"name": "GCB", "price": "x", "change": -0.1, "volume": 5},
        {"name": "MTNGH", "price": 1.55, "change": 0.05, "volume": 20},
        {"price": 1.0},
        {"name": None, "price": 1.0},
    ]
)


def snapshot_fixture(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [
            ("quotes/trade_date=2024-01-04/0001.json", "2024-01-04", dt.datetime(2024, 1, 4, 16, 0), QUOTE_BODY),
            ("quotes/trade_date=20240105/0001.json", "20240105", dt.datetime(2024, 1, 5, 16, 0), "[]"),
            ("quotes/trade_date=2024-01-05/0002.json", "2024-01-05", dt.datetime(2024, 1, 5, 16, 0), '[{"name": "A"'),
            ("quotes/trade_date=2024-01-05/0003.json", "2024-01-05", dt.datetime(2024, 1, 5, 16, 0), '{"name": "A"}'),
            ("quotes/trade_date=2024-01-06/0001.json", "2024-01-06", dt.datetime(2024, 1, 6, 16, 0), "[]"),
        ],
        SNAPSHOT_SCHEMA,
    )


def table_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Stored rows from dicts; absent columns are NULL."""
    from decimal import Decimal

    cols = [c.split()[0] for c in TABLE_SCHEMA.split(", ")]
    data = []
    for i, r in enumerate(rows):
        row = []
        for c in cols:
            v = r.get(c, i + 1 if c == "id" else None)
            if isinstance(v, (int, float)) and c not in ("id",):
                v = Decimal(str(v))
            row.append(v)
        data.append(tuple(row))
    return spark.createDataFrame(data, TABLE_SCHEMA)
