"""Rows of the stored table that came from export files no longer listed, and what takes their place.

Loads only ever add and replace rows, so what a withdrawn file brought in stays until it is taken out here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import is_feed_source
from .catalog import list_export_files
from .exports import rebuild_history
from .joins import bounded_broadcast
from .merge import KEY, upsert_authoritative
from .repair import repair_share_codes, with_clean_code


def mark_withdrawn(table: DataFrame, objects: DataFrame) -> DataFrame:
    """``table`` with ``withdrawn``: whether a row names a source file that the bucket does not list as an export.

    Feed rows and rows without a source are never withdrawn.
    """
    listed = list_export_files(objects).select(F.col("key").alias("_listed")).distinct()
    marked = table.join(bounded_broadcast(listed), F.col("source_file") == F.col("_listed"), "left")
    from_file = F.col("source_file").isNotNull() & ~is_feed_source(F.col("source_file"))
    return marked.withColumn("withdrawn", from_file & F.col("_listed").isNull()).drop("_listed")


def replacement_rows(marked: DataFrame, clean: DataFrame) -> DataFrame:
    """The best remaining export row of every date and clean code that loses a row, where there is one.

    ``clean`` holds the cleaned rows of all listed files; only those of the keys concerned are ranked.
    """
    lost = with_clean_code(marked.filter("withdrawn")).select("date", F.col("clean_code").alias("share_code")).distinct()
    return rebuild_history(clean.join(lost, KEY, "left_semi"))


def without_withdrawn(marked: DataFrame, replacements: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The table with clean codes, without withdrawn rows, and with ``replacements`` in place of any row of their key."""
    left = repair_share_codes(marked.filter("NOT withdrawn"))
    return upsert_authoritative(left, replacements, run_time).select(*S.TABLE_COLUMNS)
