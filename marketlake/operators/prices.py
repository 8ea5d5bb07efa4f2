"""Price series per stock: returns and trends, monthly bars, and closes that do not carry over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import is_feed_source
from .joins import bounded_broadcast


def stock_price_trends(table: DataFrame) -> DataFrame:
    """Daily return, 20-row average and trailing-year range of every stored closing price.

    Rows without a closing price take no part. The year counts calendar days, the average rows.
    """
    prices = table.filter(F.col("closing_vwap").isNotNull()).select("date", "share_code", "closing_vwap")
    series = Window.partitionBy("share_code").orderBy("date")
    year = Window.partitionBy("share_code").orderBy(F.unix_date("date")).rangeBetween(-364, 0)
    last_20 = series.rowsBetween(-19, 0)
    price = F.col("closing_vwap").cast("double")
    before = F.lag("closing_vwap").over(series).cast("double")
    return prices.select(
        "date",
        "share_code",
        "closing_vwap",
        F.when(before != 0, price / before - 1).alias("daily_return"),
        F.when(F.count("*").over(last_20) == 20, F.avg("closing_vwap").over(last_20).cast("double")).alias("avg_20"),
        F.max("closing_vwap").over(year).alias("high_year"),
        F.min("closing_vwap").over(year).alias("low_year"),
    )


def monthly_price_bars(table: DataFrame) -> DataFrame:
    """Per stock and month: first, highest, lowest and last close, volume, value and days traded."""
    priced = F.when(F.col("closing_vwap").isNotNull(), F.col("date"))
    return table.groupBy("share_code", F.trunc("date", "month").alias("month")).agg(
        F.min_by("closing_vwap", priced).alias("first_close"),
        F.max("closing_vwap").alias("high_close"),
        F.min("closing_vwap").alias("low_close"),
        F.max_by("closing_vwap", priced).alias("last_close"),
        F.sum("total_shares_traded").cast(S.SUM_TYPE).alias("volume"),
        F.sum("total_value_traded").cast(S.SUM_TYPE).alias("value"),
        F.count_if(F.col("total_shares_traded") > 0).alias("traded_days"),
        F.bool_or(F.coalesce(is_feed_source(F.col("source_file")), F.lit(False))).alias("provisional"),
    )


def closing_price_breaks(history: DataFrame) -> DataFrame:
    """Rows whose stated previous close is not the close recorded for the preceding market date.

    Market dates are those of the whole history; a stock without a row on the preceding one is not compared.
    """
    # One row per trading day of the calendar, so this window stays small at any number of stocks.
    dates = history.select("date").distinct()
    before = dates.select("date", F.lag("date").over(Window.orderBy("date")).alias("market_before"))
    series = Window.partitionBy("share_code").orderBy("date")
    compared = history.join(F.broadcast(before), "date").select(
        "date",
        "share_code",
        "market_before",
        F.lag("date").over(series).alias("prev_date"),
        F.col("prev_closing_vwap").alias("stated_close"),
        F.lag("closing_vwap").over(series).alias("recorded_close"),
        "source_file",
        F.lag("source_file").over(series).alias("prev_source_file"),
    )
    breaks = compared.filter((F.col("prev_date") == F.col("market_before")) & (F.col("stated_close") != F.col("recorded_close")))
    gap = (F.col("stated_close") - F.col("recorded_close")).cast("decimal(13,4)")
    return breaks.select("date", "share_code", "prev_date", "stated_close", "recorded_close", gap.alias("gap"), "source_file", "prev_source_file")


def daily_price_panel(table: DataFrame) -> DataFrame:
    """One row per stock and market date from its first to its last row, with the last known close carried forward.

    Market dates are all dates of the table; numbered in order, a few hundred a year. Each row then stands for the
    dates up to the stock's next one, so the series are filled without joining stocks to dates.
    """
    days = bounded_broadcast(table.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date"))))
    series = Window.partitionBy("share_code").orderBy("day")
    known = F.last(F.when(F.col("closing_vwap").isNotNull(), F.struct("closing_vwap", "date")), ignorenulls=True).over(series)
    rows = table.join(days, "date").select(
        "share_code", "day", "total_shares_traded", known.alias("known"), F.coalesce(F.lead("day").over(series), F.col("day") + 1).alias("next")
    )
    filled = rows.withColumn("at", F.explode(F.sequence(F.col("day"), F.col("next") - 1)))
    has_row = F.col("at") == F.col("day")
    return filled.select(
        "share_code",
        F.col("at"),
        has_row.alias("has_row"),
        F.col("known.closing_vwap").alias("closing_vwap"),
        F.col("known.date").alias("price_date"),
        F.when(has_row, F.col("total_shares_traded")).alias("total_shares_traded"),
    ).join(days.withColumnRenamed("day", "at"), "at").select("date", "share_code", "has_row", "closing_vwap", "price_date", "total_shares_traded")


def daily_top_movers(table: DataFrame, size: int = 5) -> DataFrame:
    """Per date the ``size`` stocks whose price rose most and the ``size`` whose price fell most, in percent.

    The previous price is the close less its change; rows without both, or whose previous price is not above zero,
    take no part. Of equal changes the higher traded value comes first, then the smaller code.
    """
    previous = F.col("closing_vwap") - F.col("price_change")
    change = (F.lit(100) * F.col("price_change") / previous).cast("decimal(20,4)")
    moved = table.filter(previous > 0).withColumn("change_pct", change).filter(F.col("change_pct") != 0)
    sided = moved.withColumn("side", F.when(F.col("change_pct") > 0, "gainer").otherwise("loser"))
    order = Window.partitionBy("date", "side").orderBy(F.abs("change_pct").desc(), F.col("total_value_traded").desc_nulls_last(), "share_code")
    ranked = sided.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    provisional = F.coalesce(is_feed_source(F.col("source_file")), F.lit(False)).alias("provisional")
    return ranked.select("date", "side", "rank", "share_code", "closing_vwap", "price_change", "change_pct", provisional)
