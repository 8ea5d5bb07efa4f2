"""Export workbooks read from .xlsx files into export lines."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from marketlake.operators import catalog, exports
from marketlake.sources import files
from marketlake.sources.workbooks import workbook_lines

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _write_workbook(path: str, sheet_rows: str, shared: list[str]) -> None:
    """A minimal invented workbook: one sheet, shared strings, and styles 1 (built-in date) and 2 (custom date)."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL_NS}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{sheet_rows}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
            '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )


def test_workbook_rows(spark, work_dir):
    root = f"{work_dir}/historical"
    shared = ["Daily Date", "Share Code", "Total Value Traded (GH¢)", "**gcb**"]
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    rows = (
        header
        + '<row r="2"><c r="A2" s="1"><v>45293</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>1500.5</v></c></row>'
        + '<row r="3"/>'
        + '<row r="4"><c r="A4" s="2"><v>45294.5</v></c><c r="B4" t="inlineStr"><is><t>MTNGH</t></is></c></row>'
        + '<row r="5"><c r="A5"><v>45295</v></c><c r="C5" t="b"><v>1</v></c></row>'
    )
    _write_workbook(f"{root}/2024/jan.xlsx", rows, shared)
    with open(f"{root}/2024/broken.xlsx", "wb") as fh:
        fh.write(b"not a zip file")
    lines = {r.line_no: r.cells for r in workbook_lines(spark, root).collect()}
    assert lines == {
        0: ["Daily Date", "Share Code", "Total Value Traded (GH¢)"],
        1: ["2024-01-02 00:00:00", "**gcb**", "1500.5"],
        2: ["2024-01-03 12:00:00", "MTNGH"],
        3: ["45295", None, "True"],
    }
    listing = files.export_listing(spark, root)
    gate = {r.key: (r.accepted, r.reason) for r in catalog.header_gate(catalog.list_export_files(listing)).collect()}
    assert gate == {"historical/2024/jan.xlsx": (True, None), "historical/2024/broken.xlsx": (False, "unreadable")}
    data = files.data_lines(workbook_lines(spark, root))
    clean = exports.clean_export_rows(exports.canonical_export_cells(listing, data)).collect()
    assert sorted((r.date, r.share_code) for r in clean) == [(dt.date(2024, 1, 2), "GCB"), (dt.date(2024, 1, 3), "MTNGH")]
