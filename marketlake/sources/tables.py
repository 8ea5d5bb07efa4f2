"""Readers of the market tables as stored in Parquet, one folder holding one dataset per table.

Every reader selects its columns explicitly, so scans carry a narrow ReadSchema and any filter a
caller adds is pushed into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S

_COLUMNS = {
    "bucket_objects": ["key", "etag", "size", "last_modified", "header"],
    "export_lines": ["file_key", "line_no", "cells"],
    "quote_snapshots": ["path", "trade_date", "landed_at", "body"],
    "manifest_entries": ["key", "etag", "rows", "processed_at"],
    "eod_prices": S.STORED_COLUMNS,
    "known_codes": ["share_code"],
    "local_files": ["rel_path", "size", "modified"],
    "export_files": ["key", "etag", "last_modified", "content"],
}


# Tables whose rows carry per-row parsing work; a scan of them is spread over all cores.
_ROW_HEAVY = {"export_lines", "eod_prices", "quote_snapshots"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the default parallelism when it yields fewer partitions.

    A dataset stored as one Parquet row group is read by one task; the parsing that follows would
    then run on one core. Large datasets scan as many splits as they have row groups and are
    returned unchanged, so no shuffle is added where the scan is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _as_ntz(c):
    return F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


@dataclass
class MarketTables:
    """The tables of one data folder: ``<base>/<name>.parquet`` each.

    ``bucket_objects``  listing of the export folder with each object's first line split in cells
    ``export_lines``    data lines of the export files, cells in the order of their header
    ``quote_snapshots`` landed quote-feed files: folder trade date, arrival time and JSON body
    ``manifest_entries`` processed-file state of the previous combine run
    ``eod_prices``      the stored daily trading table
    ``known_codes``     reference list of listed tickers
    ``local_files``     local copy of the export folder, for syncing to the bucket
    ``export_files``    landed export files of another bucket as raw bytes
    """

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A glob naming exactly this table's dataset, file or folder alike.

        File-source streams take a folder or a glob; a glob lets one stream read a dataset stored
        as a single file next to other tables.
        """
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name)).select(*_COLUMNS[name])
        return spread(df) if name in _ROW_HEAVY else df

    def bucket_objects(self) -> DataFrame:
        return self.read("bucket_objects")

    def export_lines(self) -> DataFrame:
        return self.read("export_lines")

    def quote_snapshots(self) -> DataFrame:
        return self.read("quote_snapshots")

    def manifest_entries(self) -> DataFrame:
        df = self.read("manifest_entries")
        if dict(df.dtypes)["processed_at"] != "timestamp_ntz":
            df = df.withColumn("processed_at", _as_ntz(F.col("processed_at")))
        return df

    def eod_prices(self) -> DataFrame:
        return self.read("eod_prices")

    def known_codes(self) -> DataFrame:
        return self.read("known_codes")

    def export_files(self) -> DataFrame:
        return self.read("export_files")

    def local_files(self) -> DataFrame:
        df = self.read("local_files")
        if dict(df.dtypes)["modified"] != "timestamp_ntz":
            df = df.withColumn("modified", _as_ntz(F.col("modified")))
        return df
