"""Jobs that change the stored trading table: history load, quote ingest and key repair.

Each checks its input before writing, rewrites only the year partitions its rows touch (or, for key
repair, publishes a whole new version atomically) and reports what it did as DataFrames.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import catalog, merge, quality, quotes, repair, reports, withdrawn
from ..sinks.storage import stage
from ..sinks.trading_table import TradingTableStore
from .history import ManifestStore
from .year_totals import stored_yearly_summary

log = logging.getLogger(__name__)


class ConstraintViolation(RuntimeError):
    """Rows about to be loaded break the table's constraints; nothing was written."""


@dataclass
class LoadResult:
    table: DataFrame
    violations: DataFrame
    row_count: DataFrame
    yearly: DataFrame
    years: list[int]


def _years_of(df: DataFrame) -> list[int]:
    return sorted(r[0] for r in df.select(F.year("date").alias("y")).distinct().collect() if r[0] is not None)


def load_history(
    store: TradingTableStore,
    history: DataFrame,
    candidates: DataFrame,
    run_time: dt.datetime,
    stage_dir: str,
    violations_path: str,
    fail_on_violation: bool = True,
) -> LoadResult:
    """Load history into the table: export rows replace stored rows of their key, NULLs included.

    ``candidates`` is the same history with measures parsed without the table bounds; its
    constraint violations are written to ``violations_path`` first. With ``fail_on_violation`` any
    violation stops the load before anything is written to the table.
    """
    violations = stage(quality.constraint_violations(candidates), violations_path)
    if fail_on_violation and violations.limit(1).count() > 0:
        raise ConstraintViolation(f"history breaks the table constraints; see {violations_path}")
    history = stage(history, f"{stage_dir}-incoming")
    years = _years_of(history)
    merged = merge.upsert_authoritative(store.read(years), history, run_time)
    store.replace_years(merged)
    final = store.read()
    return LoadResult(final, violations, reports.table_row_count(final), stored_yearly_summary(store), years)


_TRADE_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def validate_trade_date(text: str) -> dt.date:
    """The trade date of a run, written exactly as yyyy-MM-dd; anything else is refused."""
    if not isinstance(text, str) or not _TRADE_DATE.match(text):
        raise ValueError(f"trade date must be yyyy-MM-dd, got {text!r}")
    return dt.date.fromisoformat(text)


@dataclass
class IngestResult:
    rows: DataFrame
    outcomes: DataFrame
    quarantine: DataFrame
    unknown: DataFrame
    feed_rows: DataFrame


def apply_snapshots(
    store: TradingTableStore,
    snapshots: DataFrame,
    stage_dir: str,
    loaded_at: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply snapshots (any dates) to the table under the provisional rule.

    The last record per (date, code) counts (landed_at, then path, then position). ``loaded_at`` is
    the run time, or each record's own ``landed_at`` when None. Returns (outcomes per key,
    quarantined snapshots, mapped records); writes nothing when no record maps.
    """
    # Tokenising runs Python; it is done once and staged for the quarantine and the records.
    tokens = stage(quotes.tokenised_snapshots(snapshots), f"{stage_dir}-tokens")
    quarantine = quotes.snapshot_quarantine(snapshots, tokens)
    mapped = quotes.map_quote_records(tokens)
    last = quotes.last_quote_per_code(mapped)
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.col("landed_at")
    records = stage(last.withColumn("loaded_at", stamp), f"{stage_dir}-records")
    return apply_records(store, records, stage_dir), quarantine, mapped


def apply_records(store: TradingTableStore, records: DataFrame, stage_dir: str) -> DataFrame:
    """Apply one record per key, with its ``loaded_at``, under the provisional rule; returns each key's outcome."""
    if records.isEmpty():
        return store.spark.createDataFrame([], "date date, share_code string, outcome string")
    table = store.read(_years_of(records))
    outcomes = stage(
        merge.feed_outcomes(table, records).select("date", "share_code", "outcome"), f"{stage_dir}-outcomes"
    )
    store.replace_years(merge.upsert_provisional(table.drop("yr"), records))
    return outcomes


def ingest_quote_snapshot(
    store: TradingTableStore,
    snapshots: DataFrame,
    trade_date: str,
    run_time: dt.datetime,
    stage_dir: str,
    known: DataFrame | None = None,
) -> IngestResult:
    """Apply the snapshots of one trade date as provisional rows; only that date's year is rewritten."""
    day = validate_trade_date(trade_date)
    todays = snapshots.filter(F.col("trade_date") == trade_date)
    outcomes, quarantine, mapped = apply_snapshots(store, todays, stage_dir, loaded_at=run_time)
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    unknown = mapped.select("share_code").distinct()
    if known is not None:
        unknown = unknown.join(known.select("share_code"), "share_code", "left_anti")
    table = store.read([day.year])
    rows = table.filter(F.col("date") == F.lit(day))
    return IngestResult(
        rows.select(*S.TABLE_COLUMNS), counts, quarantine, unknown, reports.feed_rows_for_date(table, day)
    )


@dataclass
class RepairResult:
    table: DataFrame
    preview: DataFrame
    residual: DataFrame
    per_stock: DataFrame
    version: str


def repair_codes(store: TradingTableStore, preview_path: str) -> RepairResult:
    """Preview dirty spellings, resolve collisions, rewrite codes and verify, as one new version.

    The preview is written before anything changes; readers switch to the repaired table only when
    its version is fully committed. Repairing a repaired table changes nothing.
    """
    current = store.read()
    repair.dirty_code_preview(current).write.parquet(preview_path)
    repaired = repair.repair_share_codes(current.drop("yr"))
    version = store.publish(repaired)
    table = store.read()
    residual = repair.residual_dirty_codes(table)
    if residual.limit(1).count() > 0:
        log.warning("codes still dirty after repair; see residual report")
    return RepairResult(
        table,
        store.spark.read.parquet(preview_path),
        residual,
        reports.trading_days_per_stock(table),
        version,
    )


@dataclass
class RetractResult:
    table: DataFrame
    retracted: DataFrame
    manifest: DataFrame


def retract_withdrawn_files(
    store: TradingTableStore,
    manifest_store: ManifestStore,
    objects: DataFrame,
    manifest: DataFrame,
    clean: DataFrame,
    run_time: dt.datetime,
    stage_dir: str,
) -> RetractResult:
    """Take rows of export files that are no longer listed out of the table, as one new version.

    ``clean`` holds the cleaned rows of all listed files, the best of which replace what goes. The manifest is
    written first, without unlisted files: should the run stop before the table is published, a file that returns
    is still read again, and the next run finds the same rows to take out. ``retracted`` counts them by file.
    """
    marked = withdrawn.mark_withdrawn(store.read().drop("yr"), objects)
    retracted = stage(marked.filter("withdrawn").groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")), f"{stage_dir}-retracted")
    replacements = stage(withdrawn.replacement_rows(marked, clean), f"{stage_dir}-replacements")
    listed = catalog.list_export_files(objects).select("key").distinct()
    manifest_store.publish(manifest.join(listed, "key", "left_semi"))
    store.publish(withdrawn.without_withdrawn(marked, replacements, run_time))
    return RetractResult(store.read(), retracted, manifest_store.read())
