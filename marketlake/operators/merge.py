"""Upserts into the trading table as pure DataFrame functions, plus their previews and counts.

Two precedence rules coexist:
* authoritative (history load): an incoming export row replaces the stored row of its key entirely,
  NULLs included, and stamps ``loaded_at``;
* provisional (quote feed): a record inserts a new key, or updates the four feed measures of a stored
  row that the feed itself wrote; rows from files or without a source are never touched.

Keys are ``(date, share_code)`` compared exactly as stored. Only the dates (feed) or years (load)
that the incoming rows touch take part in a join; other rows pass through untouched, and a writer
needs to rewrite only their partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import is_feed_source
from .joins import bounded_broadcast

KEY = ["date", "share_code"]
COMPARED = [*S.MEASURES, "source_file"]


def _ts(run_time: dt.datetime | Column) -> Column:
    return run_time if isinstance(run_time, Column) else F.lit(run_time).cast("timestamp")


def _carried(table: DataFrame) -> list[str]:
    """Table columns plus ``id`` when the table has one (new rows get a NULL id)."""
    return (["id"] if "id" in table.columns else []) + S.TABLE_COLUMNS


def upsert_authoritative(table: DataFrame, incoming: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Stored rows whose key is not incoming, plus every incoming row stamped ``loaded_at = run_time``."""
    kept = table.select(*_carried(table)).join(incoming.select(*KEY), KEY, "left_anti")
    fresh = incoming.select(*S.HISTORY_COLUMNS, _ts(run_time).alias("loaded_at"))
    return kept.unionByName(fresh, allowMissingColumns=True)


def provisional_merge(touched: DataFrame, records: DataFrame) -> DataFrame:
    """Full outer join of the stored rows of the touched dates with one record per key.

    ``records`` carries the four feed measures, ``source_file`` and ``loaded_at``.
    """
    carried = _carried(touched)
    stored = touched.select(*carried).withColumn("_stored", F.lit(True))
    rec = records.select(
        *KEY,
        *[F.col(c).alias(f"_new_{c}") for c in S.FEED_MEASURES],
        F.col("source_file").alias("_new_source_file"),
        F.col("loaded_at").alias("_new_loaded_at"),
        F.lit(True).alias("_incoming"),
    )
    joined = stored.join(rec, KEY, "full_outer")
    is_new = F.col("_stored").isNull()
    takes = F.coalesce(F.col("_incoming"), F.lit(False)) & (is_new | is_feed_source(F.col("source_file")))
    out = []
    for c in carried:
        if c in KEY or c == "id":
            out.append(F.col(c))
        elif c in S.FEED_MEASURES or c in ("source_file", "loaded_at"):
            out.append(F.when(takes, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(is_new, F.lit(None).cast(S.measure_type(c))).otherwise(F.col(c)).alias(c))
    return joined.select(*out)


def upsert_provisional(table: DataFrame, records: DataFrame) -> DataFrame:
    """The whole table after applying one record per key under the provisional rule."""
    dates = bounded_broadcast(records.select("date").distinct())
    touched = table.join(dates, "date", "left_semi")
    untouched = table.join(dates, "date", "left_anti").select(*_carried(table))
    return untouched.unionByName(provisional_merge(touched, records))


def not_yet_applied(table: DataFrame, records: DataFrame) -> DataFrame:
    """Records that the stored row of their key does not already hold, arrival time included."""
    columns = [*S.FEED_MEASURES, "source_file", "loaded_at"]
    stored = table.select(*KEY, *[F.col(c).alias(f"_held_{c}") for c in columns])
    same = (records["date"] == stored["date"]) & (records["share_code"] == stored["share_code"])
    for c in columns:
        same &= records[c].eqNullSafe(stored[f"_held_{c}"])
    return records.join(stored, same, "left_anti")


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The inserts, updates and deletes that turn the rows of ``before`` into those of ``after``, keys as stored.

    Inserts and updates carry all measures and the source of the new row, deletes only the key.
    """
    side = lambda rows, name: rows.select(*KEY, F.struct(*COMPARED).alias(name))
    both = side(before, "old").join(side(after, "new"), KEY, "full_outer")
    op = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    return both.withColumn("op", op).filter(F.col("op").isNotNull()).select(*KEY, "op", "new.*")


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def load_change_preview(table: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per incoming key: 'insert', 'update' (some measure or source differs, NULL equal to NULL) or 'same'."""
    stored = table.select(*KEY, *[F.col(c).alias(f"_old_{c}") for c in COMPARED], F.lit(True).alias("_stored"))
    joined = incoming.select(*KEY, *COMPARED).join(stored, KEY, "left")
    changed = sum((_differs(c, f"_old_{c}").cast("int") for c in COMPARED), F.lit(0))
    is_stored = F.col("_stored").isNotNull()
    changed = F.when(is_stored, changed).otherwise(F.lit(0)).cast("int")
    action = F.when(~is_stored, F.lit("insert")).when(changed > 0, F.lit("update")).otherwise(F.lit("same"))
    return joined.select(
        *KEY,
        action.alias("action"),
        F.col("_old_source_file").alias("stored_source"),
        F.coalesce(is_feed_source(F.col("_old_source_file")), F.lit(False)).alias("was_feed"),
        changed.alias("changed"),
    )


def load_outcome_counts(table: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows a history load would insert, update, leave unchanged, and keep untouched."""
    stored = table.select(*KEY, *[F.col(c).alias(f"_old_{c}") for c in COMPARED], F.lit(True).alias("_stored"))
    fresh = incoming.select(*KEY, *COMPARED, F.lit(True).alias("_incoming"))
    joined = fresh.join(stored, KEY, "full_outer")
    any_diff = F.lit(False)
    for c in COMPARED:
        any_diff = any_diff | _differs(c, f"_old_{c}")
    action = (
        F.when(F.col("_incoming").isNull(), F.lit("kept"))
        .when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(any_diff, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.groupBy(action.alias("action")).agg(F.count(F.lit(1)).alias("rows"))


def feed_outcomes(table: DataFrame, last_records: DataFrame) -> DataFrame:
    """Per record key: 'inserted' (not stored), 'updated' (stored feed row) or 'blocked' (other row)."""
    stored = table.select(*KEY, F.col("source_file").alias("_stored_source"), F.lit(True).alias("_stored"))
    joined = last_records.join(stored, KEY, "left")
    outcome = (
        F.when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(is_feed_source(F.col("_stored_source")), F.lit("updated"))
        .otherwise(F.lit("blocked"))
    )
    return joined.withColumn("outcome", outcome)


def blocked_quote_records(table: DataFrame, last_records: DataFrame) -> DataFrame:
    """Quotes a file-sourced or unsourced stored row blocks, with the stored price and source."""
    stored = table.select(
        *KEY,
        F.col("closing_vwap").alias("stored_price"),
        F.col("source_file").alias("stored_source"),
    )
    joined = last_records.join(stored, KEY, "inner").filter(~is_feed_source(F.col("stored_source")))
    return joined.select(*KEY, "path", F.col("closing_vwap").alias("quote_price"), "stored_price", "stored_source")


def feed_outcome_counts(table: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per valid trade date, also one whose bodies are all broken: records mapped and skipped, and how the last
    record per code would change the table (inserted, updated, blocked); 0 where none."""
    from . import quotes

    mapped = quotes.map_quote_records(tokens)
    per_date = mapped.groupBy("date").agg(F.count(F.lit(1)).alias("mapped"))
    skipped = quotes.skipped_records(tokens).groupBy("date").agg(F.count(F.lit(1)).alias("skipped"))
    outcomes = feed_outcomes(table, quotes.last_quote_per_code(mapped)).groupBy("date").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("inserted", "updated", "blocked")]
    )
    dates = quotes.dated_snapshots(tokens).select("date").distinct()
    zero = F.lit(0).cast("long")
    joined = dates.join(per_date, "date", "left").join(skipped, "date", "left").join(outcomes, "date", "left")
    return joined.select(
        F.col("date").alias("trade_date"),
        *[F.coalesce(c, zero).alias(c) for c in ("mapped", "skipped", "inserted", "updated", "blocked")],
    )
