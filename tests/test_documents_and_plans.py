"""Manifest document, history CSV, the trading-table store, incremental combines and their laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import JAN, LATE, export_fixture
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators import exports, reports
from marketlake.plans import history as history_plans
from marketlake.sinks import documents
from marketlake.sources import MarketTables

RUN = dt.datetime(2024, 3, 1, 8, 30, tzinfo=dt.timezone.utc)


def test_manifest_round_trip(spark, work_dir, small_dir):
    manifest = MarketTables(spark, small_dir).manifest_entries()
    path = f"{work_dir}/manifest.json"
    documents.write_manifest_json(manifest, path)
    back = documents.read_manifest_json(spark, path)
    expected = manifest.withColumn("processed_at", F.date_trunc("second", "processed_at").cast("timestamp_ntz"))
    assert sorted(back.collect()) == sorted(expected.collect())


def test_manifest_single_object_document(spark, work_dir, small_dir):
    import json

    manifest = MarketTables(spark, small_dir).manifest_entries()
    path = f"{work_dir}/manifest.json"
    documents.write_manifest_json(manifest, path)
    texts = [open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-")]
    docs = [json.loads(t) for t in texts if t.strip()]
    assert len(docs) == 1 and len(docs[0]) == manifest.count()
    first = next(iter(docs[0].values()))
    assert set(first) == {"etag", "rows", "processed_at"} and "T" in first["processed_at"]


def test_indented_manifest(spark, work_dir):
    os.makedirs(f"{work_dir}/m.json")
    with open(f"{work_dir}/m.json/manifest.json", "w") as fh:
        fh.write('{\n  "a/b.csv": {\n    "etag": "x",\n    "rows": 3,\n    "processed_at": "2024-01-02T03:04:05.678"\n  }\n}')
    row = documents.read_manifest_json(spark, f"{work_dir}/m.json").first()
    assert (row.key, row.etag, row.rows) == ("a/b.csv", "x", 3)


def test_manifest_missing_is_empty_and_malformed_fails(spark, work_dir):
    assert documents.read_manifest_json(spark, f"{work_dir}/absent.json").count() == 0
    bad = f"{work_dir}/bad.json"
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.txt"), "w") as fh:
        fh.write('{"k": {"etag": "a", "rows": 1, ')
    with pytest.raises(Exception):
        documents.read_manifest_json(spark, bad).collect()


def test_history_csv_reads_back_to_history(spark, work_dir, small_dir):
    t = MarketTables(spark, small_dir)
    history = jobs._history(t)
    path = f"{work_dir}/history_csv"
    documents.write_history_csv(history, path)
    text = documents.read_history_csv(spark, path)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    dates = []
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0].startswith("date,share_code,year_high")
        dates += [(dt.datetime.strptime(x.split(",")[0], "%d/%m/%Y").date(), x.split(",")[1]) for x in lines[1:]]
    assert dates == sorted(dates)
    back = exports.prepare_history(text)
    assert sorted(back.collect()) == sorted(history.collect())


def test_incremental_combine_laws(spark, work_dir):
    objects, lines = export_fixture(spark)
    hs = history_plans.HistoryStore(spark, f"{work_dir}/history")
    ms = history_plans.ManifestStore(spark, f"{work_dir}/manifest")
    first = history_plans.combine_incremental(objects, lines, hs, ms, RUN)
    assert first.wrote
    manifest = {r.key: r.rows for r in first.manifest.collect()}
    assert manifest == {JAN: 4, LATE: 2}
    rejected = ["historical/2024/legacy.xls", "historical/2024/other.csv"]
    assert sorted(r.key for r in first.rejected.collect()) == rejected
    summary = first.summary.first()
    assert (summary.new_rows, summary.dupes_removed, summary.total_rows) == (6, 1, 5)
    second = history_plans.combine_incremental(objects, lines, hs, ms, RUN)
    assert not second.wrote and hs.versions() == [0]
    assert sorted(r.key for r in second.rejected.collect()) == rejected


def test_restart_between_history_and_manifest_is_safe(spark, work_dir):
    objects, lines = export_fixture(spark)
    hs = history_plans.HistoryStore(spark, f"{work_dir}/history")
    ms = history_plans.ManifestStore(spark, f"{work_dir}/manifest")
    cells = exports.canonical_export_cells(objects, lines)
    per_file = exports.dedup_within_file(exports.clean_export_rows(cells))
    hs.publish(exports.merge_into_history(hs.read(), per_file))
    history_plans.combine_incremental(objects, lines, hs, ms, RUN)
    full = exports.rebuild_history(exports.clean_export_rows(cells))
    assert sorted(hs.read().collect()) == sorted(full.collect())


def test_replay_ends_with_full_history(spark, small_dir):
    t = MarketTables(spark, small_dir)
    runs = jobs.replay_incremental_combines(spark, small_dir).orderBy("run_month").collect()
    history = jobs._history(t)
    last = runs[-1]
    assert last.total_rows == history.count()
    assert last.stocks == history.select("share_code").distinct().count()
    assert sum(r.new_rows for r in runs) - sum(r.dupes_removed for r in runs) == last.total_rows


def test_approx_summary_within_five_percent(spark, medium_dir):
    table = MarketTables(spark, medium_dir).eod_prices()
    exact = {r.yr: r for r in reports.yearly_summary(table).collect()}
    for r in reports.approx_yearly_summary(table).collect():
        e = exact[r.yr]
        assert abs(r.trading_days_est - e.trading_days) <= 0.05 * e.trading_days
        assert abs(r.stocks_est - e.stocks) <= 0.05 * e.stocks
        assert (r.volume, r.value) == (e.volume, e.value)


def test_combine_without_history_rebuilds_the_recorded_part(spark, work_dir):
    objects, lines = export_fixture(spark)
    recorded = spark.createDataFrame([(JAN, "aaa", 4, None)], documents.MANIFEST_SCHEMA)
    hs = history_plans.HistoryStore(spark, f"{work_dir}/history")
    ms = history_plans.ManifestStore(spark, f"{work_dir}/manifest")
    history_plans.combine_incremental(objects, lines, hs, ms, RUN, manifest=recorded)
    full = exports.rebuild_history(exports.clean_export_rows(exports.canonical_export_cells(objects, lines)))
    assert sorted(hs.read().collect()) == sorted(full.collect())
