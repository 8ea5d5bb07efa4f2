"""Streams: restart from the checkpoint neither skips nor repeats work, and equals the batch result."""

from __future__ import annotations

import datetime as dt
import json
from marketlake.plans import history as history_plans
from marketlake.sources import MarketTables
from marketlake.streaming import exports as export_stream
from marketlake.streaming import quotes as quote_stream


def _snapshot(day: str, seq: int, records: list[dict]) -> tuple:
    landed = dt.datetime.fromisoformat(day) + dt.timedelta(hours=16, minutes=seq)
    return (f"quotes/trade_date={day}/{seq:04d}.json", day, landed, json.dumps(records))


def _land(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, quote_stream.SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_combine_stream_restart_reprocesses_nothing(spark, work_dir, small_dir):
    t = MarketTables(spark, small_dir)
    objects = t.bucket_objects().orderBy("last_modified", "key").collect()
    half = len(objects) // 2
    landing = f"{work_dir}/listing"
    schema = export_stream.LISTING_SCHEMA
    spark.createDataFrame(objects[:half], schema).coalesce(1).write.mode("append").parquet(landing)
    history = history_plans.HistoryStore(spark, f"{work_dir}/history")
    manifest = history_plans.ManifestStore(spark, f"{work_dir}/manifest")

    def run():
        src = export_stream.listing_stream(spark, landing)
        export_stream.start_combine_stream(
            spark, src, t.export_lines(), history, manifest, f"{work_dir}/ckpt", work_dir
        ).awaitTermination()

    run()
    versions_after_first = history.versions()
    run()
    assert history.versions() == versions_after_first
    spark.createDataFrame(objects[half:], schema).coalesce(1).write.mode("append").parquet(landing)
    run()
    from marketlake import jobs

    assert sorted(history.read().collect()) == sorted(jobs._history(t).collect())
    recorded = {r.key for r in manifest.read().collect()}
    accepted = {r.source_file for r in jobs.catalog.accepted_layouts(t.bucket_objects()).collect()}
    assert recorded == accepted
