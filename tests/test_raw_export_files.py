"""Raw export files, invented for the tests: CSV and workbook records, odd files and a run over them."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from builders import CANONICAL
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import landed
from marketlake.sources import MarketTables
from marketlake.sources import files as raw_files
from marketlake.sources.export_documents import Unreadable, csv_records, file_records, read_records


def workbook(rows: str, shared: str = "") -> bytes:
    """A workbook whose second style shows dates; ``rows`` is the first sheet's XML."""
    out, space = io.BytesIO(), 'xmlns="s"'
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {space} xmlns:r="q"><sheets><sheet name="T" r:id="r7"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<R><Relationship Id="r7" Target="worksheets/first.xml"/></R>')
        book.writestr("xl/styles.xml", f'<styleSheet {space}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        book.writestr("xl/sharedStrings.xml", f"<sst {space}>{shared}</sst>")
        book.writestr("xl/worksheets/first.xml", f"<worksheet {space}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_csv_records():
    text = '﻿\r\na,b,,d\r\n"x, ""y""","two\nlines",, \r\n,,,\r\n1\r\n'
    assert csv_records(text.encode()) == [["a", "b", "", "d"], ['x, "y"', "two\nlines", "", " "], ["1"]]
    assert csv_records("a,b\r1,2\r".encode()) == [["a", "b"], ["1", "2"]]
    for bad in (b"a\n1,2", "GH¢".encode("latin-1")):
        with pytest.raises(Unreadable):
            csv_records(bad)


def test_long_files_are_not_held_as_records():
    import tracemalloc

    import pyarrow as pa

    content = b"a,b\n" + b"some text,1\n" * 200_000
    tracemalloc.start()
    frames = read_records(iter([pa.record_batch([["f/a.csv"], pa.array([content])], names=["key", "content"])]))
    lines = sum(frame.num_rows for frame in frames)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lines == 200_001 and peak < 20_000_000


def test_workbook_records():
    rows = (
        '<row/><row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>in</t></is></c></row>'
        '<row r="3"><c r="A3" s="1"><v>45385.5</v></c><c r="B3"><v>1.50</v></c><c r="C3"><v>1E3</v></c><c r="D3" t="b"><v>1</v></c></row>'
    )
    content = workbook(rows, "<si><r><t>ri</t></r><r><t>ch</t></r></si>")
    assert file_records("a.XLSX", content) == [["rich", "", "in"], ["2024-04-03 12:00:00", "1.5", "1000", "True"]]
    for key, bad in (("a.xlsx", content[:200]), ("a.xlsx", b"text"), ("a.xls", b"text"), ("a.csv", b"")):
        with pytest.raises(Unreadable):
            file_records(key, bad)


def test_wide_header_keeps_blank_names(spark):
    names = [*CANONICAL[:2], "", *[f"n{i}" for i in range(69)], CANONICAL[12]]
    cells = ["02/01/2024", "ABC", "", *["0"] * 69, "77.5"]
    content = "\n".join(",".join(r) for r in ([*names, "", ""], cells)).encode()
    files = spark.createDataFrame([("f/a.csv", content), ("f/b.xls", b"x")], "key string, content binary")
    rows = {(r.file_key, r.line_no): r for r in raw_files.file_records(files).select("*", raw_files.header_of("cells").alias("header")).collect()}
    assert rows["f/a.csv", 0].header == names and rows["f/a.csv", 1].cells[72] == "77.5"
    assert rows["f/b.xls", None].fault == "unsupported_format"


def test_combine_keeps_every_stored_and_incoming_key(spark, small_dir, work_dir):
    history = jobs.combine_landed_files(spark, small_dir)
    keys = {(r.date, r.share_code) for r in history.select("date", "share_code").collect()}
    assert len(keys) == history.count()
    manifest, stored = landed.stored_state(MarketTables(spark, small_dir).export_files(), work_dir)
    assert {(r.date, r.share_code) for r in stored.collect()} <= keys and manifest.count() > 0
    read = jobs.read_export_files(spark, small_dir)
    assert read.groupBy("source_file", "line_no").count().filter("count > 1").isEmpty() and read.count() > 0


RUN_TIME = dt.datetime(2027, 1, 1, 6)
EXPORT = f"{','.join(CANONICAL)}\n02/01/2024,ABC{',1' * 11}\n03/01/2024,abc{',2' * 11}\n".encode()


def landed_bucket(spark, *more: tuple[str, bytes]):
    """An invented bucket: one good export, one without the columns it needs, and ``more``."""
    files = [("landing/jan.csv", EXPORT), ("landing/odd.csv", b"Date\n1\n"), *more]
    rows = [(key, f"e{len(content)}", RUN_TIME, content) for key, content in files]
    return spark.createDataFrame(rows, "key string, etag string, last_modified timestamp, content binary")


def test_next_run_finds_what_the_last_one_published(spark, work_dir):
    known = spark.createDataFrame([("ABC",)], "share_code string")
    files = landed_bucket(spark)
    first = landed.combine_landed(files, known, f"{work_dir}/bucket", f"{work_dir}/first", RUN_TIME)
    assert first.published and first.history.count() == 2
    state = landed.published_files(spark, f"{work_dir}/bucket", f"{work_dir}/read")
    assert {r.key.rpartition("/")[2] for r in state.collect()} == {"complete_data.csv", ".processed_manifest.json"}
    again = landed.combine_landed(files.unionByName(state), known, f"{work_dir}/again", f"{work_dir}/second", RUN_TIME)
    assert not again.published and again.summary.first().new_rows == 0
    assert sorted(again.history.collect()) == sorted(first.history.collect())
    assert [r.key for r in again.rejected.collect()] == ["landing/odd.csv"]


def test_stored_state_that_cannot_be_read_fails_the_run(spark, work_dir):
    known = spark.createDataFrame([("ABC",)], "share_code string")
    damaged = [("h/complete_data.csv", b'date,share_code\n"02/01/2024,ABC,1'), ("h/complete_data.csv", b""), ("m/.processed_manifest.json", b""), ("m/.processed_manifest.json", b'{"a": {"etag"')]
    for n, state in enumerate(damaged):
        with pytest.raises(Exception, match="complete_data|manifest|MALFORMED"):
            landed.combine_landed(landed_bucket(spark, state), known, f"{work_dir}/{n}", f"{work_dir}/work-{n}", RUN_TIME)


def test_audit_names_each_kind_of_difference(spark, work_dir):
    known = spark.createDataFrame([("ABC",)], "share_code string")
    history = landed.combine_landed(landed_bucket(spark), known, f"{work_dir}/bucket", f"{work_dir}/first", RUN_TIME).history
    state = landed.published_files(spark, f"{work_dir}/bucket", f"{work_dir}/read")
    assert landed.audit_history(landed_bucket(spark).unionByName(state), f"{work_dir}/same").isEmpty()
    text = ",".join(history.columns) + "\n02/01/2024,ABC" + ",1" * 10 + ",7,old.csv\n04/01/2024,XYZ" + "," * 11 + ",old.csv\n"
    found = landed.audit_history(landed_bucket(spark, ("landing/complete_data.csv", text.encode())), f"{work_dir}/other")
    got = found.orderBy("date").select(F.dayofmonth("date"), "finding", F.col("stored_value").cast("double"), F.col("expected_value").cast("double"), "stored_file", "expected_file").collect()
    assert [tuple(r) for r in got] == [
        (2, "changed", 7.0, 1.0, "old.csv", "landing/jan.csv"),
        (3, "missing", None, 2.0, None, "landing/jan.csv"),
        (4, "unbacked", None, None, "old.csv", None),
    ]
