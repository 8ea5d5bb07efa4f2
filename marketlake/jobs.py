"""Named jobs over a data folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the market tables as ``<name>.parquet`` (see ``sources.tables.MarketTables``).
Jobs that write (history, manifest, trading table) do so under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schema as S
from .functions import is_feed_source, normalize_code, parse_trade_date
from .operators import catalog, exports, merge, prices, quality, quotes, repair, reports
from .plans import history as history_plans
from .plans import landed, table_jobs
from .session import new_work_dir
from .sinks import TradingTableStore, documents
from .sinks.storage import stage
from .sources import MarketTables
from .streaming import exports as export_stream
from .streaming import quotes as quote_stream

log = logging.getLogger(__name__)

# Clock used by jobs that stamp rows (loaded_at, processed_at) when the caller gives none.
DEFAULT_RUN_TIME = dt.datetime(2027, 1, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, base_dir: str) -> MarketTables:
    return MarketTables(spark, base_dir)


# --- export catalog -----------------------------------------------------------------------------


def list_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files of the bucket listing: key, etag, size."""
    t = _tables(spark, base_dir)
    return catalog.list_export_files(t.bucket_objects()).select("key", "etag", "size")


def header_gate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed export file: accepted, and why not."""
    t = _tables(spark, base_dir)
    return catalog.header_gate(catalog.list_export_files(t.bucket_objects()))


def header_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct header layouts among export files, with missing and extra names."""
    return catalog.header_variants(_tables(spark, base_dir).bucket_objects())


def detect_changed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed export files classified against the manifest: new, changed or unchanged."""
    t = _tables(spark, base_dir)
    return catalog.detect_changed_files(t.bucket_objects(), t.manifest_entries())


def stale_manifest_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest entries of files no longer listed."""
    t = _tables(spark, base_dir)
    return catalog.stale_manifest_entries(t.bucket_objects(), t.manifest_entries())


def plan_file_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload or skip for each local export file; how many of each is reported under the run's folder."""
    t = _tables(spark, base_dir)
    plan = catalog.plan_file_sync(t.local_files(), t.bucket_objects())
    _report(new_work_dir(spark, "sync"), action_counts=plan.groupBy("action").count())
    return plan


def sync_upload_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes a sync would upload per year folder."""
    t = _tables(spark, base_dir)
    return catalog.sync_upload_bytes(t.local_files(), t.bucket_objects())


def file_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """File counts of a combine run and of a sync."""
    t = _tables(spark, base_dir)
    return catalog.file_outcome_counts(t.bucket_objects(), t.manifest_entries(), t.local_files())


# --- raw export files ---------------------------------------------------------------------------


def read_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the raw CSV and workbook exports as the 13 canonical text columns.

    Files without rows are reported with the reason under the run's folder.
    """
    work = new_work_dir(spark, "read-exports")
    listing, lines = landed.parsed_exports(_tables(spark, base_dir).export_files(), f"{work}/records")
    _report(work, rejected_files=landed.rejected_files(listing))
    return exports.canonical_export_cells(listing, lines)


def combine_landed_files(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """History after one combine run over a bucket's raw files, from the history and manifest stored among them.

    Publishes both again as files for the next run, unless no new or changed file is accepted, and reports
    rejected files, unknown codes and a summary.
    """
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "combine-landed")
    result = landed.combine_landed(t.export_files(), t.known_codes(), f"{work}/bucket", work, run_time)
    _report(work, rejected_files=result.rejected, unknown_codes=result.unknown, summary=result.summary)
    return result.history


def audit_landed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a bucket's stored history differs from what its export files yield today."""
    return landed.audit_history(_tables(spark, base_dir).export_files(), new_work_dir(spark, "audit-landed"))


# --- export lines and history -------------------------------------------------------------------


def _cells(t: MarketTables) -> DataFrame:
    return exports.canonical_export_cells(t.bucket_objects(), t.export_lines())


def canonical_export_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of accepted export files as the 13 canonical text columns."""
    return _cells(_tables(spark, base_dir))


def clean_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, cleaned export rows."""
    return exports.clean_export_rows(_cells(_tables(spark, base_dir)))


def rejected_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that cleaning drops, with the reason."""
    return exports.rejected_export_lines(_cells(_tables(spark, base_dir)))


def dedup_within_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best row per date and stock inside each export file."""
    return exports.dedup_within_file(exports.clean_export_rows(_cells(_tables(spark, base_dir))))


def _history(t: MarketTables) -> DataFrame:
    return exports.rebuild_history(exports.clean_export_rows(_cells(t)))


def rebuild_history_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """History combined from every accepted export file, best row per date and stock.

    Written as a table and as CSV, with the files that the header gate rejects, under the run's folder.
    """
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "history")
    history = stage(_history(t), f"{work}/history")
    documents.write_history_csv(history, f"{work}/complete_data")
    _report(work, rejected_files=catalog.header_gate(catalog.list_export_files(t.bucket_objects())).filter("NOT accepted"))
    return history


def history_yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly summary of the history rebuilt from the raw export lines."""
    return reports.yearly_summary(_history(_tables(spark, base_dir)))


def history_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of a full combine."""
    return reports.history_profile(exports.clean_export_rows(_cells(_tables(spark, base_dir))))


def rows_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted file, its rows after cleaning and per-file dedup (0 included)."""
    t = _tables(spark, base_dir)
    files = catalog.accepted_layouts(t.bucket_objects()).select("source_file")
    return reports.rows_per_file(files, exports.clean_export_rows(_cells(t)))


# --- stored table reports -----------------------------------------------------------------------


def yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly summary of the stored table, codes as stored."""
    return reports.yearly_summary(_tables(spark, base_dir).eod_prices())


def approx_yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly summary with sketch-based distinct counts."""
    return reports.approx_yearly_summary(_tables(spark, base_dir).eod_prices())


def yearly_provenance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: rows and value from files, from the feed, and without source."""
    return reports.yearly_provenance_summary(_tables(spark, base_dir).eod_prices())


def table_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in the stored table."""
    return reports.table_row_count(_tables(spark, base_dir).eod_prices())


def latest_feed_date(table: DataFrame) -> dt.date | None:
    """The latest date holding a feed row, else the latest date of the table (one scalar)."""
    row = table.agg(
        F.max(F.when(is_feed_source(F.col("source_file")), F.col("date"))).alias("feed"),
        F.max("date").alias("any"),
    ).first()
    return row["feed"] or row["any"]


def feed_rows_for_date(spark: SparkSession, base_dir: str, trade_date: dt.date | None = None) -> DataFrame:
    """Feed rows stored for one date; by default the latest date that has any."""
    table = _tables(spark, base_dir).eod_prices()
    day = trade_date or latest_feed_date(table) or dt.date(1970, 1, 1)
    return reports.feed_rows_for_date(table, day)


def daily_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date of the stored table: listed and traded stocks, volume, value, feed rows."""
    return reports.daily_market_summary(_tables(spark, base_dir).eod_prices())


def provisional_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored feed rows."""
    return reports.provisional_rows(_tables(spark, base_dir).eod_prices())


# Default window of a date-range lookup: the last quarter of the table.
LOOKUP_WINDOW_DAYS = 91


def lookup_by_date_range(
    spark: SparkSession, base_dir: str, from_date: dt.date | None = None, to_date: dt.date | None = None
) -> DataFrame:
    """Stored rows in an inclusive date range, newest first; by default the table's last quarter."""
    table = _tables(spark, base_dir).eod_prices()
    if to_date is None:
        to_date = table.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    if from_date is None:
        from_date = to_date - dt.timedelta(days=LOOKUP_WINDOW_DAYS - 1)
    return reports.lookup_by_date_range(table, from_date, to_date)


def most_traded_code(spellings: DataFrame) -> str:
    """The normal-form code with the most stored rows (ties to the smaller code), from the table's spellings."""
    row = spellings.groupBy("code").agg(F.sum("rows").alias("rows")).orderBy(F.col("rows").desc(), "code").first()
    return row["code"] if row else ""


def lookup_by_stock(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    """One stock's stored rows under any spelling, newest first; by default the busiest stock."""
    table = _tables(spark, base_dir).eod_prices()
    spellings = stage(reports.code_spellings(table), f"{new_work_dir(spark, 'lookup')}/spellings")
    return reports.lookup_by_stock(table, code if code is not None else most_traded_code(spellings), spellings=spellings)


# --- quote feed ---------------------------------------------------------------------------------


def _tokens(t: MarketTables) -> DataFrame:
    return quotes.tokenised_snapshots(t.quote_snapshots())


def parse_quote_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every snapshot body that is a JSON array, raw field texts."""
    return quotes.parse_quote_snapshots(_tokens(_tables(spark, base_dir)))


def snapshot_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots that cannot be applied, with the fault."""
    t = _tables(spark, base_dir)
    return quotes.snapshot_quarantine(t.quote_snapshots(), _tokens(t))


def _mapped(t: MarketTables) -> DataFrame:
    return quotes.map_quote_records(_tokens(t))


def map_quote_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote records mapped to table rows with feed provenance."""
    return _mapped(_tables(spark, base_dir)).select(*quotes.MAPPED_COLUMNS)


def last_quote_per_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record that counts per trade date and stock."""
    last = quotes.last_quote_per_code(_mapped(_tables(spark, base_dir)))
    return last.select("date", "share_code", "path", "pos", *S.FEED_MEASURES)


def snapshot_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trade date, how long after the close its snapshots landed."""
    return quotes.snapshot_arrival_delay(_tables(spark, base_dir).quote_snapshots())


def preview_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First three mapped quotes of each snapshot."""
    return quotes.preview_quotes(_mapped(_tables(spark, base_dir)))


def blocked_quote_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes that a file-sourced or unsourced stored row blocks."""
    t = _tables(spark, base_dir)
    return merge.blocked_quote_records(t.eod_prices(), quotes.last_quote_per_code(_mapped(t)))


def feed_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid trade date: records mapped, skipped, inserted, updated and blocked."""
    t = _tables(spark, base_dir)
    return merge.feed_outcome_counts(t.eod_prices(), _tokens(t))


# --- loading history into the table -------------------------------------------------------------


def load_change_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per incoming history key: insert, update or same, against the stored table."""
    t = _tables(spark, base_dir)
    return merge.load_change_preview(t.eod_prices(), _history(t))


def load_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a history load inserts, updates, leaves unchanged and keeps."""
    t = _tables(spark, base_dir)
    return merge.load_outcome_counts(t.eod_prices(), _history(t))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table rules broken by the history about to be loaded, measures parsed without bounds."""
    t = _tables(spark, base_dir)
    candidates = exports.rebuild_history(exports.clean_export_rows(_cells(t), bounded=False))
    return quality.constraint_violations(candidates)


# --- key repair ---------------------------------------------------------------------------------


def dirty_code_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows whose code is not in normal form."""
    return repair.dirty_code_rows(_tables(spark, base_dir).eod_prices())


def dirty_code_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per dirty spelling, before repair."""
    return repair.dirty_code_preview(_tables(spark, base_dir).eod_prices())


def find_code_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows colliding on date and normal-form code, with the survivor of each group."""
    return repair.find_code_collisions(_tables(spark, base_dir).eod_prices())


def _repaired(t: MarketTables) -> DataFrame:
    return repair.repair_share_codes(t.eod_prices())


def residual_dirty_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes still dirty after repair (expected empty)."""
    return repair.residual_dirty_codes(_repaired(_tables(spark, base_dir)))


def trading_days_per_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per stock after repair."""
    return reports.trading_days_per_stock(_repaired(_tables(spark, base_dir)))


def per_stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock after repair: span, rows, traded days, volume, value, last close, feed rows."""
    return reports.per_stock_report(_repaired(_tables(spark, base_dir)))


# --- price series ---------------------------------------------------------------------------------


def stock_price_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and date after repair: return, moving average and trailing-year range of the close."""
    return prices.stock_price_trends(_repaired(_tables(spark, base_dir)))


def monthly_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and month after repair: opening, highest, lowest and closing price, volume and value."""
    return prices.monthly_price_bars(_repaired(_tables(spark, base_dir)))


def daily_price_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock and market date after repair: its last known close, carried over dates without a row."""
    return prices.daily_price_panel(stage(_repaired(_tables(spark, base_dir)), f"{new_work_dir(spark, 'panel')}/table"))


def daily_top_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date after repair: the five stocks that rose and the five that fell most."""
    return prices.daily_top_movers(_repaired(_tables(spark, base_dir)))


def closing_price_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose stated previous close is not the one recorded."""
    t = _tables(spark, base_dir)
    return prices.closing_price_breaks(stage(_history(t), f"{new_work_dir(spark, 'breaks')}/history"))


# --- quality --------------------------------------------------------------------------------------


def data_quality_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted export file: lines, drops, unparseable numbers, duplicates and unknown codes."""
    t = _tables(spark, base_dir)
    parsed = exports.parsed_export_cells(_cells(t), keep_raw=True)
    files = catalog.accepted_layouts(t.bucket_objects()).select("source_file")
    return quality.data_quality_by_file(files, parsed, t.known_codes())


def duplicate_key_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (date, stock) keys across export lines."""
    return quality.duplicate_key_census(exports.clean_export_rows(_cells(_tables(spark, base_dir))))


def late_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows filed under another month than their trade date."""
    return quality.late_export_rows(exports.clean_export_rows(_cells(_tables(spark, base_dir))))


def ignored_downward_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restatements the keep-highest rule ignored."""
    t = _tables(spark, base_dir)
    per_file = exports.dedup_within_file(exports.clean_export_rows(_cells(t)))
    files = catalog.accepted_layouts(t.bucket_objects())
    return quality.ignored_downward_corrections(per_file, files, exports.best_row_per_key(per_file))


def history_gaps_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted export file: the market dates of its month that it lacks."""
    t = _tables(spark, base_dir)
    clean = stage(exports.clean_export_rows(_cells(t)).select("source_file", "date"), f"{new_work_dir(spark, 'gaps')}/dates")
    return quality.history_gaps_by_file(catalog.accepted_layouts(t.bucket_objects()), clean)


def history_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every revision of each history row, by the arrival of the export files."""
    t = _tables(spark, base_dir)
    per_file = exports.dedup_within_file(exports.clean_export_rows(_cells(t)))
    return exports.history_revisions(per_file, catalog.accepted_layouts(t.bucket_objects()))


def unknown_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned codes outside the known list, per source."""
    t = _tables(spark, base_dir)
    return quality.unknown_codes(_cells(t), _mapped(t), t.known_codes())


def normalize_code_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw code spelling per source with its normal form."""
    t = _tables(spark, base_dir)
    parsed = quotes.parse_quote_snapshots(_tokens(t))
    return quality.normalize_code_map(_cells(t), parsed, t.eod_prices())


def feed_vs_export_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed quotes against export history rows of the same date and stock."""
    t = _tables(spark, base_dir)
    return quality.feed_vs_export_reconciliation(quotes.last_quote_per_code(_mapped(t)), _history(t))


def provisional_rows_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored feed rows no export row would replace yet, with their age in days."""
    t = _tables(spark, base_dir)
    table = t.eod_prices()
    latest = table.agg(F.max("date")).first()[0]
    feed = reports.provisional_rows(table).join(_history(t).select("date", "share_code"), ["date", "share_code"], "left_anti")
    return feed.select(
        "id", "date", "share_code", "source_file", "loaded_at", F.datediff(F.lit(latest), "date").alias("age_days")
    )


# --- jobs that write ----------------------------------------------------------------------------


def _store(spark: SparkSession, t: MarketTables, work: str) -> TradingTableStore:
    """A trading-table store under ``work`` on top of the stored rows, which are copied only where a job changes them."""
    return TradingTableStore(spark, f"{work}/table", t.eod_prices())


def _report(work: str, **reports_by_name: DataFrame) -> None:
    """Store what a run reports as small tables ``<work>/reports/<name>``, readable after the run."""
    for name, report in reports_by_name.items():
        report.write.mode("overwrite").parquet(f"{work}/reports/{name}")
    log.info("reports %s are under %s/reports", ", ".join(reports_by_name), work)


def write_trading_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the table partitioned by year, sorted by date and code in each file; rows read back."""
    t = _tables(spark, base_dir)
    store = TradingTableStore(spark, f"{new_work_dir(spark, 'trading-table')}/table")
    store.publish(t.eod_prices())
    return store.read().select(*S.STORED_COLUMNS, "yr")


def compact_trading_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table after many small loads, one per quarter in which its rows were loaded, and a compaction.

    Versions that neither the compacted table nor the state before it uses are removed; their names are reported.
    """
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "compact")
    # The quarter in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    t.eod_prices().withColumn("quarter", F.trunc(day, "quarter")).write.partitionBy("quarter").parquet(f"{work}/loads")
    loads = spark.read.parquet(f"{work}/loads")
    quarters = [r.quarter for r in loads.select("quarter").distinct().orderBy(F.col("quarter").asc_nulls_last()).collect()]
    store = TradingTableStore(spark, f"{work}/table")
    for quarter in quarters:
        store.append(loads.filter(F.col("quarter").eqNullSafe(F.lit(quarter))).drop("quarter"))
    if not quarters:
        store.append(t.eod_prices())
    store.compact()
    expired = [(name,) for name in store.expire()]
    _report(work, expired_versions=spark.createDataFrame(expired, "version string"))
    return store.read().select(*S.STORED_COLUMNS)


def _load(
    spark: SparkSession, t: MarketTables, work: str, run_time: dt.datetime, fail_on_violation: bool = False
) -> table_jobs.LoadResult:
    store = _store(spark, t, work)
    # One parse serves both the unbounded constraint check and the bounded history.
    clean = stage(exports.clean_export_rows(_cells(t), bounded=False), f"{work}/clean")
    history = exports.rebuild_history(exports.bound_measures(clean))
    candidates = exports.rebuild_history(clean)
    result = table_jobs.load_history(
        store,
        history,
        candidates,
        run_time,
        stage_dir=f"{work}/stage-load",
        violations_path=f"{work}/violations",
        fail_on_violation=fail_on_violation,
    )
    _report(work, row_count=result.row_count, yearly_summary=result.yearly)
    return result


def load_history_upsert(
    spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME, fail_on_violation: bool = False
) -> DataFrame:
    """The whole table after loading the rebuilt history; export rows win over stored rows.

    Rows that break the table's constraints are reported and loaded, unless ``fail_on_violation`` stops the
    load before it writes.
    """
    t = _tables(spark, base_dir)
    result = _load(spark, t, new_work_dir(spark, "load"), run_time, fail_on_violation)
    return result.table.select(*S.TABLE_COLUMNS)


def latest_trade_date(snapshots: DataFrame) -> str | None:
    """The latest well-formed trade date among snapshots (one scalar)."""
    row = snapshots.agg(F.max(F.when(parse_trade_date(F.col("trade_date")).isNotNull(), F.col("trade_date")))).first()
    return row[0]


def ingest_quote_snapshot(
    spark: SparkSession,
    base_dir: str,
    trade_date: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rows of one trade date after applying its snapshots; by default the latest trade date."""
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "ingest")
    snapshots = t.quote_snapshots()
    day = trade_date or latest_trade_date(snapshots)
    if day is None:
        return t.eod_prices().select(*S.TABLE_COLUMNS).limit(0)
    store = _store(spark, t, work)
    result = table_jobs.ingest_quote_snapshot(
        store, snapshots, day, run_time, stage_dir=f"{work}/stage", known=t.known_codes()
    )
    _report(work, outcomes=result.outcomes, quarantine=result.quarantine, unknown_codes=result.unknown, feed_rows=result.feed_rows)
    return result.rows


def _stream_quotes(spark: SparkSession, t: MarketTables, store: TradingTableStore, work: str) -> None:
    source = quote_stream.snapshot_stream(spark, t.stream_path("quote_snapshots"))
    query = quote_stream.start_quote_stream(spark, source, store, f"{work}/checkpoint", work)
    query.awaitTermination()
    _report(work, feed_counts=quote_stream.feed_counts(spark, work))


def stream_quote_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole table after streaming every landed snapshot through the provisional upsert."""
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "quote-stream")
    store = _store(spark, t, work)
    _stream_quotes(spark, t, store, work)
    return store.read().select(*S.TABLE_COLUMNS)


def repair_share_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table after code repair, published as a new version."""
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "repair")
    store = _store(spark, t, work)
    result = table_jobs.repair_codes(store, f"{work}/preview")
    _report(work, rows_per_stock=result.per_stock, residual_codes=result.residual)
    return result.table.select(*S.TABLE_COLUMNS)


def retract_withdrawn_files(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The table with clean codes and without the rows of export files that are no longer listed.

    The best row of the remaining files takes the place of each, if they have one. The manifest is stored again
    without those files, so that one which returns is read again; the rows taken out are reported by file.
    """
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "retract")
    result = table_jobs.retract_withdrawn_files(
        _store(spark, t, work),
        history_plans.ManifestStore(spark, f"{work}/manifest"),
        t.bucket_objects(),
        t.manifest_entries(),
        exports.clean_export_rows(_cells(t)),
        run_time,
        stage_dir=f"{work}/stage",
    )
    _report(work, retracted_rows=result.retracted)
    return result.table.select(*S.TABLE_COLUMNS)


def _refresh(spark: SparkSession, t: MarketTables, work: str, run_time: dt.datetime) -> DataFrame:
    """The table after loading the history, applying all snapshots and repairing codes."""
    _load(spark, t, work, run_time)
    store = _store(spark, t, work)
    _stream_quotes(spark, t, store, work)
    repaired = table_jobs.repair_codes(store, f"{work}/preview")
    _report(work, rows_per_stock=repaired.per_stock, residual_codes=repaired.residual)
    return repaired.table


def refresh_all(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load history, stream all snapshots, repair codes, then the yearly summary of the final table."""
    return reports.yearly_summary(_refresh(spark, _tables(spark, base_dir), new_work_dir(spark, "refresh"), run_time))


def publish_table_changes(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The row changes of a full refresh, to bring a copy of the table elsewhere up to date.

    They are stored with the run, as are the numbers of inserts, updates and deletes.
    """
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "publish")
    changes = stage(merge.table_changes(t.eod_prices(), _refresh(spark, t, work, run_time)), f"{work}/changes")
    _report(work, change_counts=changes.groupBy("op").count())
    return changes


def refresh_run_report(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """What each stage of a full refresh counts and warns of: combine, load, quote feed and code repair.

    Returns ``stage, metric, value``, zeros included. The report and the unknown codes by name are stored
    with the run.
    """
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "refresh-report")
    # One parse serves the history, its profile and the unbounded constraint check.
    clean = stage(exports.clean_export_rows(_cells(t), bounded=False), f"{work}/clean")
    history = stage(exports.rebuild_history(exports.bound_measures(clean)), f"{work}/history")
    table = t.eod_prices()
    loaded = stage(merge.upsert_authoritative(table, history, run_time), f"{work}/loaded")
    tokens = stage(_tokens(t), f"{work}/tokens")
    mapped = quotes.map_quote_records(tokens)
    last = stage(quotes.last_quote_per_code(mapped).withColumn("loaded_at", F.col("landed_at")), f"{work}/quotes")
    fed = stage(merge.upsert_provisional(loaded, last), f"{work}/fed")
    unknown = stage(quality.unknown_codes(_cells(t), mapped, t.known_codes()), f"{work}/reports/unknown_codes")

    profile = reports.history_profile(clean).first().asDict()
    load = {r.action: r.rows for r in merge.load_outcome_counts(table, history).collect()}
    feed = {r.outcome: r["count"] for r in merge.feed_outcomes(loaded, last).groupBy("outcome").count().collect()}
    unnamed = {r.source: r["count"] for r in unknown.groupBy("source").count().collect()}
    candidates = exports.rebuild_history(clean)
    before, after = fed.count(), repair.repair_share_codes(fed).count()
    metrics = {
        "combine": {k: profile[k] for k in ("new_rows", "dupes_removed", "total_rows", "stocks", "dates")}
        | {
            "rejected_files": catalog.header_gate(catalog.list_export_files(t.bucket_objects())).filter("NOT accepted").count(),
            "unknown_codes": unnamed.get("export", 0),
        },
        "load": {"violations": quality.constraint_violations(candidates).count()}
        | {k: load.get(k, 0) for k in ("inserted", "updated", "unchanged", "kept")},
        "feed": {
            "mapped": mapped.count(),
            "skipped": quotes.skipped_records(tokens).count(),
            "quarantined": quotes.snapshot_quarantine(t.quote_snapshots(), tokens).count(),
            "unknown_codes": unnamed.get("quote", 0),
        }
        | {k: feed.get(k, 0) for k in ("inserted", "updated", "blocked")},
        "repair": {"dirty_rows": repair.dirty_code_rows(fed).count(), "removed": before - after, "total_rows": after},
    }
    rows = [(name, metric, int(value)) for name, found in metrics.items() for metric, value in found.items()]
    return stage(spark.createDataFrame(rows, "stage string, metric string, value long"), f"{work}/reports/metrics")


def combine_exports_incremental(
    spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Manifest after one incremental combine run against the stored manifest."""
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "combine")
    result = history_plans.combine_incremental(
        t.bucket_objects(),
        t.export_lines(),
        history_plans.HistoryStore(spark, f"{work}/history"),
        history_plans.ManifestStore(spark, f"{work}/manifest"),
        run_time,
        manifest=t.manifest_entries(),
    )
    _report(work, rejected_files=result.rejected, **({"summary": result.summary} if result.summary else {}))
    return result.manifest


def replay_incremental_combines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of one combine run per month of file arrival."""
    t = _tables(spark, base_dir)
    return history_plans.replay_monthly_runs(t.bucket_objects(), t.export_lines())


def stream_combine_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """History after streaming the bucket listing through the incremental combine."""
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "combine-stream")
    history = history_plans.HistoryStore(spark, f"{work}/history")
    manifest = history_plans.ManifestStore(spark, f"{work}/manifest")
    source = export_stream.listing_stream(spark, t.stream_path("bucket_objects"))
    query = export_stream.start_combine_stream(
        spark, source, t.export_lines(), history, manifest, f"{work}/checkpoint", work
    )
    query.awaitTermination()
    return history.read()


def _export_csv(spark: SparkSession, t: MarketTables) -> str:
    path = f"{new_work_dir(spark, 'history-csv')}/complete_data"
    documents.write_history_csv(_history(t), path)
    return path


def export_history_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history CSV written with dd/MM/yyyy dates, read back as text in file order."""
    t = _tables(spark, base_dir)
    text = documents.read_history_csv(spark, _export_csv(spark, t))
    return text.orderBy(F.to_date("date", "dd/MM/yyyy"), "share_code")


def prepare_history_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """History read back from its CSV and re-cleaned for loading."""
    t = _tables(spark, base_dir)
    return exports.prepare_history(documents.read_history_csv(spark, _export_csv(spark, t)))


def manifest_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest saved as its JSON document and read back."""
    t = _tables(spark, base_dir)
    path = f"{new_work_dir(spark, 'manifest')}/manifest.json"
    documents.write_manifest_json(t.manifest_entries(), path)
    return documents.read_manifest_json(spark, path)


# --- further data-quality reports ---------------------------------------------------------------


def missing_trading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock after key repair: market dates in its span on which it has no row."""
    return quality.missing_trading_days(_repaired(_tables(spark, base_dir)))


def measure_consistency_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows whose measures contradict each other, with the broken rule."""
    return quality.measure_consistency_checks(_tables(spark, base_dir).eod_prices())
