"""Reports over the invented export files and quotes, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import JAN, LATE, export_fixture, snapshot_fixture, table_rows
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake import schema as S
from marketlake.operators import catalog, exports, merge, quality, quotes, repair, reports
from marketlake.sources import MarketTables


@pytest.fixture()
def cells(spark):
    return exports.canonical_export_cells(*export_fixture(spark))


def test_quality_of_each_file(spark, cells):
    objects, _ = export_fixture(spark)
    known = spark.createDataFrame([("MTNGH",), ("GCB",), ("SCBPREF",)], "share_code string")
    files = catalog.accepted_layouts(objects).select("source_file")
    parsed = exports.parsed_export_cells(cells, keep_raw=True)
    got = {r.source_file: tuple(r)[1:] for r in quality.data_quality_by_file(files, parsed, known).collect()}
    # lines, blank codes, bad dates, bad numbers, duplicates, unknown codes
    assert got == {JAN: (7, 1, 1, 2, 1, 1), LATE: (2, 0, 0, 0, 0, 0)}


def test_unknown_codes_per_source(spark, cells):
    known = spark.createDataFrame([("MTNGH",), ("CAL",)], "share_code string")
    mapped = quotes.map_quote_records(quotes.tokenised_snapshots(snapshot_fixture(spark)))
    got = [tuple(r) for r in quality.unknown_codes(cells, mapped, known).collect()]
    assert got == [("export", "GCB", 3), ("export", "NEWCO", 1), ("export", "SCBPREF", 1), ("quote", "GCB", 1), ("quote", "SCBPREF", 1)]


def test_repeated_and_late_rows(spark, cells):
    clean = exports.clean_export_rows(cells)
    census = {(r.date.day, r.share_code): tuple(r)[2:] for r in quality.duplicate_key_census(clean).collect()}
    assert census == {(2, "MTNGH"): (2, 1, 2, 0), (3, "GCB"): (2, 2, 2, 0)}
    files = {r.key: r.rows for r in reports.rows_per_file(clean.select("source_file").distinct(), clean).toDF("key", "rows").collect()}
    assert files == {JAN: 4, LATE: 2}


def test_restatement_that_lost_to_a_higher_value(spark):
    objects, _ = export_fixture(spark)
    history = table_rows(
        spark,
        [
            {"date": dt.date(2024, 1, 3), "share_code": "GCB", "source_file": JAN, "total_value_traded": 500},
            {"date": dt.date(2024, 1, 3), "share_code": "GCB", "source_file": LATE, "total_value_traded": 400},
            {"date": dt.date(2024, 1, 4), "share_code": "GCB", "source_file": LATE, "total_value_traded": 1},
        ],
    )
    best = exports.best_row_per_key(history)
    got = [(r.share_code, r.newest_file, r.kept_file) for r in quality.ignored_downward_corrections(history, catalog.accepted_layouts(objects), best).collect()]
    assert got == [("GCB", LATE, JAN)]


def test_dirty_codes_before_and_after_repair(spark):
    rows = [{"date": dt.date(2024, 1, d), "share_code": c} for d, c in ((2, "gcb"), (2, "GCB"), (3, "gcb"), (3, "*"), (4, "CAL"))]
    table = table_rows(spark, rows)
    assert {tuple(r)[::2] if len(r) == 3 else tuple(r) for r in repair.dirty_code_preview(table).collect()}
    assert sorted(r.share_code for r in repair.dirty_code_rows(table).collect()) == ["*", "gcb", "gcb"]
    assert {r.share_code for r in repair.residual_dirty_codes(table).collect()} == {"gcb", "*"}
    repaired = repair.repair_share_codes(table)
    assert repair.residual_dirty_codes(repaired).count() == 0
    assert {r[0]: r[1] for r in reports.trading_days_per_stock(repaired).collect()} == {"GCB": 2, "": 1, "CAL": 1}


def test_preview_of_a_load_names_feed_rows(spark):
    day = dt.date(2024, 1, 2)
    stored = table_rows(
        spark,
        [
            {"date": day, "share_code": "FEED", "source_file": "api:quotefeed:2024-01-02", "closing_vwap": 1},
            {"date": day, "share_code": "NONE", "closing_vwap": 1},
        ],
    )
    incoming = table_rows(spark, [{"date": day, "share_code": c, "closing_vwap": 1} for c in ("FEED", "NONE", "NEW")])
    got = {r.share_code: (r.action, r.was_feed, r.changed) for r in merge.load_change_preview(stored, incoming).collect()}
    assert got == {"FEED": ("update", True, 1), "NONE": ("same", False, 0), "NEW": ("insert", False, 0)}


def test_refresh_report_adds_up(spark, small_dir):
    got = {(r.stage, r.metric): r.value for r in jobs.refresh_run_report(spark, small_dir).collect()}
    assert len(got) == 7 + 5 + 7 + 3
    loaded = sum(got["load", k] for k in ("inserted", "updated", "unchanged", "kept"))
    assert loaded + got["feed", "inserted"] - got["repair", "removed"] == got["repair", "total_rows"]
    assert got["load", "inserted"] + got["load", "updated"] + got["load", "unchanged"] == got["combine", "total_rows"]


def test_revisions_of_history(spark, small_dir):
    """Files arrive in the order b and c together, a, d; equal values go to the smaller name."""
    arrivals = {"b": 1, "c": 1, "a": 2, "d": 3}
    rows = [("b", 5), ("c", 9), ("a", 9), ("d", 2)]
    at = lambda n: dt.datetime(2024, 1, n)
    per_file = spark.createDataFrame([(f, dt.date(2024, 1, 1), "X", v) for f, v in rows], "source_file string, date date, share_code string, total_value_traded int")
    per_file = per_file.select("*", *[F.lit(None).cast("decimal(12,4)").alias(c) for c in S.MEASURES if c != "total_value_traded"])
    files = spark.createDataFrame([(f, at(n)) for f, n in arrivals.items()], "source_file string, last_modified timestamp")
    got = exports.history_revisions(per_file, files).orderBy("valid_from").collect()
    assert [(r.source_file, r.valid_from, r.valid_to) for r in got] == [("c", at(1), at(2)), ("a", at(2), None)]
    current = jobs.history_revisions(spark, small_dir).filter("valid_to IS NULL").select(*S.HISTORY_COLUMNS)
    assert sorted(current.collect()) == sorted(jobs._history(MarketTables(spark, small_dir)).collect())


def test_gaps_of_a_month(spark):
    files = spark.createDataFrame([("historical/2024/jan.csv",), ("historical/2024/feb.csv",), ("other.csv",)], "source_file string")
    dates = [("historical/2024/jan.csv", 1, 2), ("historical/2024/jan.csv", 2, 1), ("other.csv", 1, 3), ("other.csv", 1, 2)]
    clean = spark.createDataFrame([(f, dt.date(2024, m, d)) for f, m, d in dates], "source_file string, date date")
    got = {r.month.month: tuple(r)[2:] for r in quality.history_gaps_by_file(files, clean).collect()}
    assert got == {1: (2, 1, [dt.date(2024, 1, 3)], dt.date(2024, 1, 2)), 2: (1, 1, [dt.date(2024, 2, 1)], None)}


def test_changes_turn_one_table_into_the_other(spark, small_dir):
    changes = jobs.publish_table_changes(spark, small_dir)
    table = MarketTables(spark, small_dir).eod_prices()
    after = table.join(changes, ["date", "share_code"], "left_anti").select(*S.HISTORY_COLUMNS)
    after = after.unionByName(changes.filter("op <> 'delete'").select(*S.HISTORY_COLUMNS))
    ops = {r.op: r["count"] for r in changes.groupBy("op").count().collect()}
    assert set(ops) == {"insert", "update", "delete"} and after.count() == table.count() + ops["insert"] - ops["delete"]
    assert sorted(reports.yearly_summary(after).collect()) == sorted(jobs.refresh_all(spark, small_dir).collect())


def test_refresh_report_parses_export_lines_once(spark, small_dir, monkeypatch):
    """History, profile and constraint check all read the stored parse."""
    parses, read = [], {}
    parse, profile, check = jobs.exports.clean_export_rows, jobs.reports.history_profile, jobs.quality.constraint_violations
    monkeypatch.setattr(jobs.exports, "clean_export_rows", lambda *a, **k: parses.append(k) or parse(*a, **k))
    monkeypatch.setattr(jobs.reports, "history_profile", lambda rows: read.update(profile=rows.inputFiles()) or profile(rows))
    monkeypatch.setattr(jobs.quality, "constraint_violations", lambda rows: read.update(check=rows.inputFiles()) or check(rows))
    jobs.refresh_run_report(spark, small_dir)
    assert len(parses) == 1
    assert read["profile"] and sorted(read["profile"]) == sorted(read["check"])
    assert all("/clean/" in path for path in read["profile"])
