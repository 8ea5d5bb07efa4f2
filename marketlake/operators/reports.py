"""Reports over history or the stored trading table: yearly, daily, per-stock and lookups.

Aggregations are plain ``groupBy`` with partial (map-side) aggregation, so a hot stock or date is
combined inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import is_feed_source, normalize_code


def _sum(c: str) -> Column:
    """Exact decimal sum ignoring NULLs (NULL when every value is NULL), as decimal(38,4)."""
    return F.sum(c).cast(S.SUM_TYPE)


def yearly_summary(table: DataFrame) -> DataFrame:
    """Per calendar year: distinct dates, distinct codes (as written), total volume and value."""
    return (
        table.groupBy(F.year("date").cast("int").alias("yr"))
        .agg(
            F.count_distinct("date").alias("trading_days"),
            F.count_distinct("share_code").alias("stocks"),
            _sum("total_shares_traded").alias("volume"),
            _sum("total_value_traded").alias("value"),
        )
        .orderBy("yr")
    )


# Relative standard deviation of the HyperLogLog++ sketches; 1% keeps estimates well within 5%.
APPROX_RSD = 0.01


def approx_yearly_summary(table: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Yearly summary with sketch-based distinct counts (no per-value state), exact sums."""
    return (
        table.groupBy(F.year("date").cast("int").alias("yr"))
        .agg(
            F.approx_count_distinct("date", rsd).cast("double").alias("trading_days_est"),
            F.approx_count_distinct("share_code", rsd).cast("double").alias("stocks_est"),
            _sum("total_shares_traded").alias("volume"),
            _sum("total_value_traded").alias("value"),
        )
        .orderBy("yr")
    )


def provenance(source_file: Column) -> Column:
    """'feed' for quote-feed rows, 'none' for rows without a source, else 'file'."""
    return (
        F.when(source_file.isNull(), F.lit("none"))
        .when(is_feed_source(source_file), F.lit("feed"))
        .otherwise(F.lit("file"))
    )


def yearly_provenance_summary(table: DataFrame) -> DataFrame:
    """Per year and provenance: rows, distinct codes and traded value."""
    return (
        table.groupBy(F.year("date").cast("int").alias("yr"), provenance(F.col("source_file")).alias("provenance"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("share_code").alias("stocks"),
            _sum("total_value_traded").alias("value"),
        )
        .orderBy("yr", "provenance")
    )


def table_row_count(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("rows"))


def feed_rows_for_date(table: DataFrame, trade_date: dt.date) -> DataFrame:
    """Feed-sourced rows stored for one date; one row, 0 when there are none."""
    rows = table.filter((F.col("date") == F.lit(trade_date)) & is_feed_source(F.col("source_file")))
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(trade_date).alias("trade_date"), "rows")


def trading_days_per_stock(table: DataFrame) -> DataFrame:
    """Rows per stock, zero-volume days included, ordered by code."""
    return table.groupBy("share_code").agg(F.count(F.lit(1)).alias("trading_days")).orderBy("share_code")


def per_stock_report(table: DataFrame) -> DataFrame:
    """Per stock: date span, rows, days with trades, volume and value, last closing price, feed rows.

    The last close comes from ``max_by`` over the date, a per-group aggregate with map-side
    combining, so no per-stock sort is needed.
    """
    return table.groupBy("share_code").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_shares_traded") > 0).alias("traded_days"),
        _sum("total_shares_traded").alias("volume"),
        _sum("total_value_traded").alias("value"),
        F.max_by("closing_vwap", "date").alias("last_close"),
        F.count_if(is_feed_source(F.col("source_file"))).alias("feed_rows"),
    )


def daily_market_summary(table: DataFrame) -> DataFrame:
    """Per date: distinct codes, traded rows, volume, value, provisional and unsourced rows."""
    return table.groupBy("date").agg(
        F.count_distinct("share_code").alias("stocks"),
        F.count_if(F.col("total_shares_traded") > 0).alias("traded"),
        _sum("total_shares_traded").alias("volume"),
        _sum("total_value_traded").alias("value"),
        F.count_if(is_feed_source(F.col("source_file"))).alias("feed_rows"),
        F.count_if(F.col("source_file").isNull()).alias("null_source"),
    )


LOOKUP_COLUMNS = [
    "id",
    "date",
    "share_code",
    "closing_vwap",
    "price_change",
    "total_shares_traded",
    "total_value_traded",
    "source_file",
]


def lookup_by_date_range(table: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Stored rows with from_date <= date <= to_date, newest first (the filter reaches the scan)."""
    rows = table.filter(F.col("date").between(F.lit(from_date), F.lit(to_date)))
    return rows.select(*LOOKUP_COLUMNS).orderBy(F.col("date").desc(), "share_code", "id")


def code_spellings(table: DataFrame) -> DataFrame:
    """Every stored spelling (``share_code``) with its normal form ``code`` and its number of rows."""
    counted = table.groupBy("share_code").agg(F.count("*").alias("rows"))
    return counted.select("share_code", normalize_code(F.col("share_code")).alias("code"), "rows")


# A stock has a handful of spellings; beyond this many the codes are cleaned row by row instead.
MOST_SPELLINGS = 1000


def lookup_by_stock(
    table: DataFrame,
    code: str,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """One stock's stored rows under any spelling, newest first, optionally within a date range.

    ``spellings`` is the result of ``code_spellings``, by default taken from the table. The spellings of the stock
    are pushed into the scan as plain values, so files without any of them are not read.
    """
    wanted = normalize_code(F.lit(code))
    spellings = code_spellings(table) if spellings is None else spellings
    found = [r.share_code for r in spellings.filter(F.col("code") == wanted).select("share_code").limit(MOST_SPELLINGS + 1).collect()]
    few = len(found) <= MOST_SPELLINGS
    rows = table.filter(F.col("share_code").isin(found) if few else normalize_code(F.col("share_code")) == wanted)
    if from_date is not None:
        rows = rows.filter(F.col("date") >= F.lit(from_date))
    if to_date is not None:
        rows = rows.filter(F.col("date") <= F.lit(to_date))
    return rows.select(*LOOKUP_COLUMNS).orderBy(F.col("date").desc(), "id")


def provisional_rows(table: DataFrame) -> DataFrame:
    """Stored rows written by the quote feed ('api:' prefix, case-sensitive; NULL never matches)."""
    return table.filter(is_feed_source(F.col("source_file"))).select(
        "id",
        "date",
        "share_code",
        *S.FEED_MEASURES,
        "source_file",
        "loaded_at",
    )


def history_profile(clean: DataFrame) -> DataFrame:
    """New rows before cross-file dedup, duplicates removed, totals and the real date range.

    The per-file rule keeps exactly one row per distinct (file, date, code) and the cross-file rule
    one per distinct (date, code), so every figure follows from distinct keys: two key-only
    aggregations with map-side combining, no row of measures is shuffled or sorted.
    """
    per_file_keys = clean.select("source_file", "date", "share_code").distinct()
    history_keys = per_file_keys.groupBy("date", "share_code").agg(F.count(F.lit(1)).alias("files"))
    profile = history_keys.agg(
        F.coalesce(F.sum("files"), F.lit(0)).cast("long").alias("new_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("share_code").alias("stocks"),
        F.count_distinct("date").alias("dates"),
    )
    return profile.select(
        "new_rows",
        (F.col("new_rows") - F.col("total_rows")).alias("dupes_removed"),
        "total_rows",
        "first_date",
        "last_date",
        "stocks",
        "dates",
    )


def rows_per_file(files: DataFrame, clean: DataFrame) -> DataFrame:
    """Per accepted file, its rows after the per-file rule: its distinct (date, code) keys, 0 if none."""
    counts = clean.select("source_file", "date", "share_code").distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return files.join(counts, "source_file", "left").select(
        "source_file", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
