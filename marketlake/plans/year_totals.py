"""Yearly summary of a stored trading table that counts a year again only when its rows have changed.

Every figure of the summary belongs to one year, distinct dates and stocks included, and the folders that hold a
year's rows never change once written. So the totals of a year stand as long as the table reads it from the same
folders. They are stored with those folders beside the table, in versions like the table's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.reports import yearly_summary
from ..sinks.trading_table import TradingTableStore
from .history import VersionedFolder


def stored_yearly_summary(store: TradingTableStore) -> DataFrame:
    """``reports.yearly_summary`` of the whole table, from stored totals where they still hold.

    Years that come from the store's base table are counted every time, since that table may change in place.
    """
    totals = VersionedFolder(store.spark, f"{store.root}-totals")
    folders = {year: ",".join(paths) for year, paths in store.whole_years().items()}
    known = store.spark.read.parquet(totals.current()) if totals.current() else None
    stored = known.filter("folders IS NOT NULL").select("yr", "folders").collect() if known else []
    held = {r.yr for r in stored if folders.get(r.yr) == r.folders}
    if folders and held == set(folders) and (store.base is None or store.current_path()):
        return known.filter(F.col("yr").isin(list(held))).drop("folders").orderBy("yr")
    fresh = yearly_summary(store.read().filter(~F.col("yr").isin(list(held)) | F.col("yr").isNull()))
    where = store.spark.createDataFrame(list(folders.items()), "yr int, folders string")
    counted = fresh.join(F.broadcast(where), "yr", "left")
    if known:
        counted = known.filter(F.col("yr").isin(list(held))).unionByName(counted)
    path = totals.next()
    counted.coalesce(1).write.parquet(path)
    return store.spark.read.parquet(path).drop("folders").orderBy("yr")
