"""Export files combined into history continuously as they appear in the bucket listing.

Listing rows (``key, etag, size, last_modified, header``) arrive from a file source. Each micro-batch
takes the accepted export files it lists, skips those the manifest already holds with the same
etag (so a batch replayed after a failure reprocesses nothing), cleans and deduplicates their lines,
merges them into history with the across-file rule, then records them in the manifest. Rejected
files are appended to a report. Late files are merged, never dropped; rows are never retracted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.history import HistoryStore, ManifestStore, combine_incremental

LISTING_SCHEMA = "key string, etag string, size bigint, last_modified timestamp, header array<string>"


def listing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bucket listing rows (Parquet files under ``path``) as a stream, oldest files first."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_combine_stream(
    spark: SparkSession,
    source: DataFrame,
    lines: DataFrame,
    history: HistoryStore,
    manifest: ManifestStore,
    checkpoint: str,
    work_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging listed export files into ``history``; returns the running query."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        run_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        result = combine_incremental(batch, lines, history, manifest, run_time)
        result.rejected.write.mode("overwrite").parquet(f"{work_dir}/rejected/batch={batch_id}")

    writer = source.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
