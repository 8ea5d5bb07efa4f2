"""Export cleaning, per-file and cross-file keep-best, and the history reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import JAN, LATE, export_fixture
from pyspark.sql import functions as F

from marketlake.operators import catalog, exports, quality, reports


def test_header_gate(spark):
    objects, _ = export_fixture(spark)
    gate = {r.key: (r.accepted, r.reason) for r in catalog.header_gate(catalog.list_export_files(objects)).collect()}
    assert gate == {
        JAN: (True, None),
        LATE: (True, None),
        "historical/2024/other.csv": (False, "missing required column"),
        "historical/2024/legacy.xls": (False, "unreadable"),
    }


def test_canonical_cells_follow_each_header(spark):
    objects, lines = export_fixture(spark)
    cells = exports.canonical_export_cells(objects, lines)
    late = cells.filter(F.col("source_file") == LATE).orderBy("line_no").collect()
    assert late[0].share_code == "GCB" and late[0].daily_date == "03/01/2024"
    assert late[0].total_value_traded == "400.00" and late[0].year_high is None
    assert cells.count() == len(exports_lines_of_accepted(lines))


def exports_lines_of_accepted(lines):
    return [r for r in lines.collect() if r.file_key in (JAN, LATE)]


def test_clean_rows_and_rejections(spark):
    objects, lines = export_fixture(spark)
    cells = exports.canonical_export_cells(objects, lines)
    clean = exports.clean_export_rows(cells)
    assert clean.filter(F.col("source_file") == JAN).count() == 5
    rejected = {(r.line_no, r.reason) for r in exports.rejected_export_lines(cells).collect()}
    assert rejected == {(6, "blank_code"), (7, "bad_date")}
    assert clean.count() + len(rejected) == cells.count()


def test_history_keeps_the_best_row(spark):
    objects, lines = export_fixture(spark)
    clean = exports.clean_export_rows(exports.canonical_export_cells(objects, lines))
    history = {(r.date, r.share_code): r for r in exports.rebuild_history(clean).collect()}
    assert set(history) == {
        (dt.date(2023, 12, 29), "GCB"),
        (dt.date(2024, 1, 2), "MTNGH"),
        (dt.date(2024, 1, 2), "SCBPREF"),
        (dt.date(2024, 1, 3), "GCB"),
        (dt.date(2024, 1, 3), "NEWCO"),
    }
    gcb = history[(dt.date(2024, 1, 3), "GCB")]
    assert gcb.source_file == LATE and gcb.total_value_traded == Decimal("400") and gcb.closing_vwap is None
    mtn = history[(dt.date(2024, 1, 2), "MTNGH")]
    assert mtn.total_shares_traded == Decimal("1000") and mtn.total_value_traded == Decimal("1500")


def test_rebuild_equals_per_file_then_across_files(spark, medium_dir):
    from marketlake.jobs import _cells
    from marketlake.sources import MarketTables

    clean = exports.clean_export_rows(_cells(MarketTables(spark, medium_dir)))
    one_pass = exports.rebuild_history(clean)
    two_pass = exports.best_row_per_key(exports.dedup_within_file(clean))
    assert one_pass.exceptAll(two_pass).count() == 0 and two_pass.exceptAll(one_pass).count() == 0


def test_yearly_summary_and_profile(spark):
    objects, lines = export_fixture(spark)
    clean = exports.clean_export_rows(exports.canonical_export_cells(objects, lines))
    per_file = exports.dedup_within_file(clean)
    history = exports.best_row_per_key(per_file)
    yearly = [tuple(r) for r in reports.yearly_summary(history).collect()]
    assert yearly == [
        (2023, 1, 1, Decimal("10.0000"), Decimal("41.0000")),
        (2024, 2, 4, Decimal("1110.0000"), Decimal("1920.0000")),
    ]
    profile = reports.history_profile(clean).first()
    assert (profile.new_rows, profile.dupes_removed, profile.total_rows, profile.stocks, profile.dates) == (6, 1, 5, 4, 3)
    assert (profile.first_date, profile.last_date) == (dt.date(2023, 12, 29), dt.date(2024, 1, 3))


def test_history_ignores_file_and_line_order(spark):
    objects, lines = export_fixture(spark)
    shuffled = lines.repartition(7).orderBy(F.rand(3))
    a = exports.rebuild_history(exports.clean_export_rows(exports.canonical_export_cells(objects, lines)))
    b = exports.rebuild_history(exports.clean_export_rows(exports.canonical_export_cells(objects, shuffled)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_constraint_violations(spark):
    rows = spark.createDataFrame(
        [
            (dt.date(2024, 1, 2), "A" * 21, Decimal("123456789"), "f" * 101),
            (dt.date(2024, 1, 2), "B", Decimal("1"), "f"),
            (dt.date(2024, 1, 2), "B", Decimal("2"), "f"),
            (None, "C", None, "f"),
        ],
        "date date, share_code string, year_high decimal(38,4), source_file string",
    )
    from marketlake import schema as S

    for c in S.MEASURES:
        if c != "year_high":
            rows = rows.withColumn(c, F.lit(None).cast("decimal(38,4)"))
    got = {(r.share_code, r.rule, r.detail) for r in quality.constraint_violations(rows).collect()}
    assert got == {
        ("A" * 21, "code_too_long", "share_code"),
        ("A" * 21, "source_too_long", "source_file"),
        ("A" * 21, "measure_out_of_range", "year_high"),
        ("B", "duplicate_key", None),
        ("C", "null_key", None),
    }
