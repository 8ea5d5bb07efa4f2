"""Combining export files into history: incremental runs with a processed-file manifest, and a replay
of the monthly runs.

History and manifest are each stored in versions (``v=<n>``), visible once Spark has committed the
version's ``_SUCCESS`` marker. A run writes history first and the manifest second; if it stops
between the two writes, the next run finds the same candidates and merges them again into a
history that already holds them, which changes nothing (incoming rows win exact ties).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import catalog, exports
from ..operators.joins import bounded_broadcast
from ..sinks.documents import read_manifest_json, write_manifest_json
from ..sinks.storage import committed_versions, next_version, stage

HISTORY_SCHEMA = (
    "date date, share_code string, "
    + ", ".join(f"{c} {S.measure_type(c).simpleString()}" for c in S.MEASURES)
    + ", source_file string"
)


@dataclass
class VersionedFolder:
    """Versions ``<root>/v=<n>`` of one dataset; the highest committed version is current."""

    spark: SparkSession
    root: str

    def versions(self) -> list[int]:
        return [int(name[2:]) for name in committed_versions(self.spark, self.root)]

    def current(self) -> str | None:
        v = self.versions()
        return f"{self.root}/v={v[-1]}" if v else None

    def next(self) -> str:
        return next_version(self.spark, self.root)


class HistoryStore(VersionedFolder):
    """Combined history as Parquet versions. No committed version means empty history."""

    def read(self) -> DataFrame:
        path = self.current()
        if path is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.parquet(path).select(*S.HISTORY_COLUMNS)

    def publish(self, history: DataFrame) -> str:
        path = self.next()
        history.select(*S.HISTORY_COLUMNS).write.parquet(path)
        return path


class ManifestStore(VersionedFolder):
    """The processed-file manifest as JSON document versions. No version means an empty manifest."""

    def read(self) -> DataFrame:
        path = self.current()
        if path is None:
            return self.spark.createDataFrame([], "key string, etag string, rows bigint, processed_at timestamp_ntz")
        return read_manifest_json(self.spark, path)

    def publish(self, manifest: DataFrame) -> str:
        path = self.next()
        write_manifest_json(manifest, path)
        return path


@dataclass
class CombineResult:
    manifest: DataFrame
    summary: DataFrame | None
    rejected: DataFrame
    wrote: bool


def accepted_candidates(
    objects: DataFrame, manifest: DataFrame, stage_at: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) new or changed export files. Rejected files are never recorded, so they
    stay candidates on every run. With ``stage_at`` the classification is computed once and staged,
    since a run uses it several times."""
    changes = catalog.detect_changed_files(objects, manifest).filter(F.col("status") != "unchanged")
    gate = catalog.header_gate(catalog.list_export_files(objects))
    classified = changes.join(gate, "key").select("key", "etag", "accepted", "reason")
    if stage_at is not None:
        classified = stage(classified, stage_at)
    return classified.filter("accepted").select("key", "etag"), classified.filter(~F.col("accepted")).select(
        "key", "reason"
    )


def recorded_history(objects: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """History of the files a manifest records, as far as they are still listed and unchanged.

    It stands in for a history that is not there, which would otherwise stay incomplete for good:
    files that the manifest holds are never candidates again.
    """
    known = catalog.detect_changed_files(objects, manifest).filter(F.col("status") == "unchanged").select("key")
    recorded = objects.join(bounded_broadcast(known), "key", "left_semi")
    return exports.rebuild_history(exports.clean_export_rows(exports.canonical_export_cells(recorded, lines)))


def combine_incremental(
    objects: DataFrame,
    lines: DataFrame,
    history_store: HistoryStore,
    manifest_store: ManifestStore,
    run_time: dt.datetime,
    manifest: DataFrame | None = None,
) -> CombineResult:
    """One combine run: merge new or changed accepted files into history, then record them.

    Writes nothing when no candidate is accepted. ``manifest`` defaults to the store's current one. Without
    a stored history, that of the manifest's files is rebuilt first.
    """
    manifest = manifest if manifest is not None else manifest_store.read()
    staged_at = f"{history_store.root}-stage/{uuid.uuid4().hex}"
    accepted, rejected = accepted_candidates(objects, manifest, f"{staged_at}/candidates")
    if accepted.limit(1).count() == 0:
        return CombineResult(manifest, None, rejected, wrote=False)
    candidate_objects = objects.join(bounded_broadcast(accepted.select("key")), "key", "left_semi")
    cells = exports.canonical_export_cells(candidate_objects, lines)
    per_file = stage(exports.dedup_within_file(exports.clean_export_rows(cells)), f"{staged_at}/per_file")
    old = history_store.read()
    if history_store.current() is None and not manifest.isEmpty():
        old = stage(recorded_history(objects, lines, manifest), f"{staged_at}/recorded")
    merged = exports.merge_into_history(old, per_file)
    history_store.publish(merged)
    history = history_store.read()

    counts = per_file.groupBy(F.col("source_file").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    recorded = accepted.join(counts, "key", "left").select(
        "key",
        "etag",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.to_timestamp_ntz(F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S"))).alias("processed_at"),
    )
    kept = manifest.join(accepted.select("key"), "key", "left_anti")
    updated = kept.unionByName(recorded)
    manifest_store.publish(updated)

    tagged = (
        per_file.select(F.lit("new").alias("_part"), "date", "share_code")
        .unionByName(old.select(F.lit("old").alias("_part"), "date", "share_code"))
        .unionByName(history.select(F.lit("after").alias("_part"), "date", "share_code"))
    )
    after = F.col("_part") == "after"
    summary = tagged.agg(
        F.count_if(F.col("_part") == "new").alias("new_rows"),
        (F.count_if(F.col("_part") != "after") - F.count_if(after)).alias("dupes_removed"),
        F.count_if(after).alias("total_rows"),
        F.min(F.when(after, F.col("date"))).alias("first_date"),
        F.max(F.when(after, F.col("date"))).alias("last_date"),
        F.count_distinct(F.when(after, F.col("share_code"))).alias("stocks"),
        F.count_distinct(F.when(after, F.col("date"))).alias("dates"),
    )
    # The stored document keeps whole seconds; the returned table keeps untouched entries exactly.
    return CombineResult(updated, summary, rejected, wrote=True)


def replay_monthly_runs(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Profiles of one incremental run per month of file arrival (``last_modified``, UTC), from empty
    history and manifest.

    History after run m holds exactly one row per (date, code) seen in files of months <= m, so
    every figure follows from the month in which each key, code and date first appears; cumulative
    sums over the (small) per-month table then give the running totals without re-running anything.
    """
    # The UTC calendar day of last_modified, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("last_modified") / 86_400_000_000).cast("int"))
    files = catalog.accepted_layouts(objects).select("source_file", F.trunc(utc_day, "month").alias("run_month"))
    cells = exports.canonical_export_cells(objects, lines)
    # Only keys matter here: the per-file rule keeps one row per distinct (file, date, code).
    per_file = exports.clean_export_rows(cells).select("source_file", "date", "share_code").distinct().join(
        files, "source_file"
    )
    keys = per_file.groupBy("date", "share_code").agg(F.min("run_month").alias("run_month"))
    runs = files.groupBy("run_month").agg(F.count(F.lit(1)).alias("files"))
    new_rows = per_file.groupBy("run_month").agg(
        F.count(F.lit(1)).alias("new_rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date")
    )
    first_keys = keys.groupBy("run_month").agg(F.count(F.lit(1)).alias("added_keys"))
    first_codes = keys.groupBy("share_code").agg(F.min("run_month").alias("run_month")).groupBy("run_month").agg(
        F.count(F.lit(1)).alias("added_codes")
    )
    first_dates = keys.groupBy("date").agg(F.min("run_month").alias("run_month")).groupBy("run_month").agg(
        F.count(F.lit(1)).alias("added_dates")
    )
    monthly = (
        runs.join(new_rows, "run_month", "left")
        .join(first_keys, "run_month", "left")
        .join(first_codes, "run_month", "left")
        .join(first_dates, "run_month", "left")
        .fillna(0, ["new_rows", "added_keys", "added_codes", "added_dates"])
    )
    upto = Window.orderBy("run_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("added_keys").over(upto)
    before = F.coalesce(F.sum("added_keys").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return monthly.select(
        "run_month",
        F.col("files").cast("long"),
        F.col("new_rows").cast("long"),
        (before + F.col("new_rows") - total).cast("long").alias("dupes_removed"),
        total.cast("long").alias("total_rows"),
        F.sum("added_codes").over(upto).cast("long").alias("stocks"),
        F.sum("added_dates").over(upto).cast("long").alias("dates"),
        F.min("min_date").over(upto).alias("first_date"),
        F.max("max_date").over(upto).alias("last_date"),
    )
