"""Landed files as tables: the export folder (listing, headers and data lines) and quote snapshots.

They produce the same shapes as the stored tables, so every job runs unchanged on files:
``export_listing`` -> ``bucket_objects``, ``export_lines`` -> ``export_lines``, and
``snapshot_files`` -> ``quote_snapshots``.

Spark's file listing skips names starting with '_' or '.', so dotfiles never appear; suffixes are
matched case-insensitively by the catalog operators, not by a glob.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import export_documents

cloudpickle.register_pickle_by_value(export_documents)


def file_records(files: DataFrame) -> DataFrame:
    """Records of raw export files (``key``, ``content``), each under its own header of any width.

    Returns ``file_key, line_no, cells, fault``: line 0 is the header, or one row with only the fault of a file
    that cannot be read. A file is parsed by one task, since quoted cells may hold line breaks. Files are dealt out
    first, so that no task holds all that one stored table of them brings.
    """
    dealt = files.select("key", "content").repartition(files.sparkSession.sparkContext.defaultParallelism, "key")
    return dealt.mapInArrow(export_documents.read_records, export_documents.RECORDS_SCHEMA)


def header_of(cells):
    """A header record up to its last name; blank names before that keep their place."""
    names = F.filter(F.transform(cells, lambda c, i: F.when(c.isNotNull(), i + 1)), lambda i: i.isNotNull())
    return F.transform(F.slice(cells, 1, F.coalesce(F.array_max(names), F.lit(0))), lambda c: F.coalesce(c, F.lit("")))


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return str(fs.makeQualified(path).toString()).rstrip("/")


def _relative(path_col, root_uri: str, prefix: str):
    return F.concat(F.lit(prefix), F.expr(f"substring({path_col}, {len(root_uri) + 2})"))


def _decoded_path():
    # _metadata.file_path is URL-encoded; '+' is protected so that it survives decoding.
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def export_lines(spark: SparkSession, root: str, prefix: str = "historical/") -> DataFrame:
    """Lines of the CSV files under ``root``: (file_key, line_no, cells), line 0 being the header.

    Empty cells read as NULL, and files that cannot be read give no lines.
    """
    root_uri = _qualified(spark, root)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .load(root)
        .select(_relative("path", root_uri, prefix).alias("key"), "content")
    )
    return file_records(files).filter("line_no IS NOT NULL").select("file_key", "line_no", "cells")


def export_listing(
    spark: SparkSession, root: str, prefix: str = "historical/", lines: DataFrame | None = None
) -> DataFrame:
    """The export folder as (key, etag, size, last_modified, header).

    The fingerprint is size plus modification time, so old files are never read to detect a
    change; the header is line 0 of each CSV file or workbook (NULL for other files, which the
    header gate then reports as unreadable). Pass the lines of ``folder_lines`` to share their scan.
    """
    root_uri = _qualified(spark, root)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("last_modified"))
        .select(
            _relative("path", root_uri, prefix).alias("key"),
            F.concat_ws("-", F.col("size").cast("string"), F.unix_micros("last_modified").cast("string")).alias(
                "etag"
            ),
            "size",
            "last_modified",
        )
    )
    if lines is None:
        from .workbooks import folder_lines

        lines = folder_lines(spark, root, prefix)
    headers = lines.filter(F.col("line_no") == 0).select(
        F.col("file_key").alias("key"),
        header_of(F.col("cells")).alias("header"),
    )
    return listing.join(headers, "key", "left").select("key", "etag", "size", "last_modified", "header")


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only (line numbers from 1), as in the ``export_lines`` table."""
    return lines.filter(F.col("line_no") > 0)


SNAPSHOT_TRADE_DATE = r"trade_date=([^/]*)/"


def snapshot_files(spark: SparkSession, root: str, prefix: str = "quotes/") -> DataFrame:
    """Landed quote snapshot files as (path, trade_date, landed_at, body).

    trade_date is the folder name text after 'trade_date=' as written; landed_at is the file's
    modification time. Folder names are not parsed as partition values.
    """
    root_uri = _qualified(spark, root)
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return _snapshot_columns(files, root_uri, prefix)


def _snapshot_columns(files: DataFrame, root_uri: str, prefix: str) -> DataFrame:
    path = _relative("_path", root_uri, prefix)
    return files.select(
        _decoded_path().alias("_path"), F.col("_metadata.file_modification_time").alias("landed_at"), "value"
    ).select(
        path.alias("path"),
        F.regexp_extract(path, SNAPSHOT_TRADE_DATE, 1).alias("trade_date"),
        "landed_at",
        F.col("value").alias("body"),
    )


def snapshot_file_stream(spark: SparkSession, root: str, prefix: str = "quotes/") -> DataFrame:
    """Snapshot files as a stream, one row per file as it lands."""
    root_uri = _qualified(spark, root)
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .load(root)
    )
    return _snapshot_columns(files, root_uri, prefix)
