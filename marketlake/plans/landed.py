"""Combining and auditing a bucket of raw export files that holds its own state.

Beside the exports lie the files that earlier runs published: the history so far, ``complete_data.csv``, and the
manifest of files it contains, ``.processed_manifest.json``. A run reads both, adds new or changed exports, and
publishes them again. State that cannot be read fails the run, since rows would be lost without it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import catalog, exports
from ..operators.joins import bounded_broadcast
from ..sinks import documents
from ..sinks.storage import copy_file, path_exists, stage
from ..sources import files as raw_files

MANIFEST_NAME = ".processed_manifest.json"


def parsed_exports(files: DataFrame, stage_at: str) -> tuple[DataFrame, DataFrame]:
    """(listing with headers, lines) of raw export files, parsed once; a file with a fault has no header."""
    chosen = catalog.list_export_files(files)
    records = stage(raw_files.file_records(chosen), stage_at)
    headers = records.filter("line_no = 0 OR fault IS NOT NULL").select(
        F.col("file_key").alias("key"), F.when(F.col("fault").isNull(), raw_files.header_of(F.col("cells"))).alias("header"), "fault"
    )
    named = chosen.select("key", "etag", "last_modified", F.octet_length("content").cast("long").alias("size"))
    return named.join(headers, "key", "left"), records.filter("line_no > 0").select("file_key", "line_no", "cells")


def rejected_files(listing: DataFrame) -> DataFrame:
    """Files that give no rows and why: the reader's fault, else the header gate's reason."""
    gate = catalog.header_gate(listing).filter("NOT accepted")
    return gate.join(listing.select("key", "fault"), "key").select("key", F.coalesce("fault", "reason").alias("reason"))


def stored_state(files: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """(manifest, history) that earlier runs left among raw files, of all folders together; unreadable state fails."""
    name = catalog.file_name(F.col("key"))
    # Guarded by the name itself: Spark may parse before it applies a filter on other columns.
    document = F.when(name == MANIFEST_NAME, F.decode("content", "UTF-8"))
    manifest = stage(documents.manifest_entries(files.select(document.alias("value"))), f"{work}/old-manifest")
    records = stage(raw_files.file_records(files.filter(name == S.COMBINED_OUTPUT_NAME)), f"{work}/old-records")
    headers = records.filter("line_no = 0").select("file_key", F.col("cells").alias("names"))
    lacks_columns = F.size(F.array_except(F.array(*map(F.lit, S.HISTORY_COLUMNS)), "names")) > 0
    damaged = records.filter("fault IS NOT NULL").select("file_key", "fault")
    damaged = damaged.unionByName(headers.filter(lacks_columns).select("file_key", F.lit("columns are missing").alias("fault"))).first()
    if damaged:
        raise ValueError(f"stored history {damaged.file_key} cannot be read: {damaged.fault}")
    lines = records.filter("line_no > 0").join(bounded_broadcast(headers), "file_key")
    text = lines.select(*[F.get("cells", F.array_position("names", c).cast("int") - 1).alias(c) for c in S.HISTORY_COLUMNS])
    return manifest, exports.prepare_history(text)


def published_files(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """The state that a run published in ``folder``, as raw files (``key, etag, last_modified, content``).

    Spark's readers pass over names that begin with a dot, so the manifest is read from a copy under ``work``.
    """
    found = spark.createDataFrame([], "key string, etag string, last_modified timestamp, content binary")
    for name in (S.COMBINED_OUTPUT_NAME, MANIFEST_NAME):
        path, copy = f"{folder}/{name}", f"{work}/{name.lstrip('.')}"
        if path_exists(spark, path):
            copy_file(spark, path, copy)
            etag = F.concat_ws("-", "length", F.unix_micros("modificationTime"))
            file = spark.read.format("binaryFile").load(copy)
            found = found.unionByName(file.select(F.lit(path).alias("key"), etag.alias("etag"), F.col("modificationTime").alias("last_modified"), "content"))
    return found


@dataclass
class LandedResult:
    history: DataFrame
    rejected: DataFrame
    unknown: DataFrame
    summary: DataFrame
    published: bool


def combine_landed(files: DataFrame, known_codes: DataFrame, publish_to: str, work: str, run_time: dt.datetime) -> LandedResult:
    """One combine run over raw files (``key, etag, last_modified, content``) and the state among them.

    History and then manifest are published in the folder ``publish_to``, under the names that the next run looks
    for, unless no new or changed file is accepted. Intermediate tables go to ``work``.
    """
    manifest, stored = stored_state(files, work)
    stored = stage(stored, f"{work}/old-history")
    done = bounded_broadcast(manifest.select("key", "etag").distinct())
    listing, lines = parsed_exports(files.join(done, ["key", "etag"], "left_anti"), f"{work}/records")
    per_file = exports.dedup_within_file(exports.clean_export_rows(exports.canonical_export_cells(listing, lines)))
    per_file = stage(per_file, f"{work}/new-rows")
    history = stage(exports.merge_into_history(stored, per_file), f"{work}/history")
    rejected = rejected_files(listing)
    accepted = listing.select("key", "etag").join(rejected, "key", "left_anti")
    publishes = not accepted.isEmpty()
    if publishes:
        documents.publish_history_csv(history, f"{publish_to}/{S.COMBINED_OUTPUT_NAME}")
        rows = per_file.groupBy(F.col("source_file").alias("key")).agg(F.count("*").alias("rows"))
        at = F.to_timestamp_ntz(F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S")))
        recorded = accepted.join(rows, "key", "left").select("key", "etag", F.coalesce("rows", F.lit(0)).alias("rows"), at.alias("processed_at"))
        kept = manifest.join(accepted, "key", "left_anti").dropDuplicates(["key"])
        documents.publish_manifest_json(kept.unionByName(recorded), f"{publish_to}/{MANIFEST_NAME}")
    totals = history.agg(F.count("*").alias("total_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    read = per_file.agg(F.count("*").alias("new_rows")).crossJoin(stored.agg(F.count("*").alias("stored_rows"))).crossJoin(totals)
    return LandedResult(
        history,
        rejected,
        per_file.select("share_code").distinct().join(known_codes.select("share_code"), "share_code", "left_anti"),
        read.withColumn("dupes_removed", F.expr("new_rows + stored_rows - total_rows")),
        publishes,
    )


def audit_history(files: DataFrame, work: str) -> DataFrame:
    """Keys on which the stored history among raw files differs from what all export files yield today.

    ``finding`` is 'missing' for a key that only the files have, 'unbacked' for one that only the history has, and
    'changed' where a measure differs. Traded values and sources of both sides stand beside it.
    """
    listing, lines = parsed_exports(files, f"{work}/records")
    expected = exports.rebuild_history(exports.clean_export_rows(exports.canonical_export_cells(listing, lines)))
    stored = exports.best_row_per_key(stored_state(files, work)[1].select(*S.HISTORY_COLUMNS))
    side = lambda rows, name: rows.select(
        "date", "share_code", F.struct(*S.MEASURES).alias(f"{name}_measures"), F.col("total_value_traded").alias(f"{name}_value"), F.col("source_file").alias(f"{name}_file")
    )
    both = side(stored, "stored").join(side(expected, "expected"), ["date", "share_code"], "full_outer")
    finding = (
        F.when(F.col("stored_measures").isNull(), "missing")
        .when(F.col("expected_measures").isNull(), "unbacked")
        .when(~F.col("stored_measures").eqNullSafe(F.col("expected_measures")), "changed")
    )
    found = both.withColumn("finding", finding).filter(F.col("finding").isNotNull())
    return found.select("date", "share_code", "finding", "stored_value", "expected_value", "stored_file", "expected_file")
