"""Share-code repair of the stored table: preview, collision resolution, rewrite and verification.

Rows sharing a date and a normal-form code collide once codes are rewritten. One survives: the
highest traded value with NULL counted as 0, then a row whose stored code is dirty, then the
smaller stored code. The survivor keeps all its values and ``loaded_at`` and takes the clean code.
Groups hold one row per stored spelling of a code on a date, so they stay small whatever the skew
of codes or dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import has_residual_dirt, is_dirty_code, normalize_code
from .exports import keep_first


def with_clean_code(table: DataFrame) -> DataFrame:
    return table.withColumn("clean_code", normalize_code(F.col("share_code")))


def dirty_code_rows(table: DataFrame) -> DataFrame:
    """Stored rows whose code differs from its normal form, with that normal form."""
    return with_clean_code(table).filter(is_dirty_code(F.col("share_code"))).select(
        "id", "date", "share_code", "clean_code"
    )


def dirty_code_preview(table: DataFrame) -> DataFrame:
    """Rows per dirty raw spelling and its normal form, ordered by raw spelling."""
    dirty = with_clean_code(table).filter(is_dirty_code(F.col("share_code")))
    return (
        dirty.groupBy(F.col("share_code").alias("raw_code"), "clean_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("raw_code")
    )


def survivor_order() -> list[Column]:
    value = F.coalesce(F.col("total_value_traded"), F.lit(0).cast(S.VOLUME_TYPE))
    dirty_first = F.when(F.col("share_code") != F.col("clean_code"), F.lit(0)).otherwise(F.lit(1))
    return [value.desc(), dirty_first.asc(), F.col("share_code").asc()]


def find_code_collisions(table: DataFrame) -> DataFrame:
    """Members of (date, normal form) groups with two or more rows, and which one survives."""
    rows = with_clean_code(table)
    group = Window.partitionBy("date", "clean_code")
    ranked = rows.withColumn("_members", F.count(F.lit(1)).over(group)).withColumn(
        "_rank", F.row_number().over(group.orderBy(*survivor_order()))
    )
    return ranked.filter(F.col("_members") > 1).select(
        "id", "date", "share_code", "clean_code", "total_value_traded", (F.col("_rank") == 1).alias("survives")
    )


def repair_share_codes(table: DataFrame) -> DataFrame:
    """One row per (date, normal-form code): the survivor, renamed to the clean code; id not carried."""
    rows = with_clean_code(table)
    survivors = keep_first(rows, ["date", "clean_code"], survivor_order())
    return survivors.withColumn("share_code", F.col("clean_code")).select(*S.TABLE_COLUMNS)


def residual_dirty_codes(table: DataFrame) -> DataFrame:
    """Codes still holding '*', a space or a lower-case letter, with their row counts."""
    return (
        table.filter(has_residual_dirt(F.col("share_code")))
        .groupBy("share_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("share_code")
    )
